"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs rebuild their plans for every micro-batch; recording the Python call site
    # of each column would take longer than a small micro-batch itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There are many small batch folders, so list several per task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the cluster config, which overrides ``DEFAULTS``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    cluster_conf = SparkConf()
    missing_defaults = {
        key: value for key, value in DEFAULTS.items() if not cluster_conf.contains(key)
    }
    return builder.config(map={**missing_defaults, **(settings or {})}).getOrCreate()
