"""Streaming and batch enrichment of ``host_messages``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally import jobs
from tidetally.functions.messages import POSITION_COLUMNS
from tidetally.functions.periods import Timing, utc_day
from tidetally.operators import averages, changes
from tidetally.operators.messages import parse, valid_readings
from tidetally.sinks.tables import ReleaseTable, overwrite_day_partitions, write_table
from tidetally.sinks.topics import FolderTopic
from tidetally.sources.tables import read_table, stream_table, table_path
from tidetally.sources.topics import ALL_TOPICS, read_topic
from tidetally.storage import SharedPath, materialize, new_scratch_path
from tidetally.streaming.hosts import HostCounts, SlidingAverages, WindowCorrections
from tidetally.streaming.job import JobIdentity

OUTPUT_TOPIC = "enriched"
LOG_TOPIC = "batch_changes"
TIMING = Timing()


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_messages")


def batch_change_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Log each hourly version of the event-time batch aggregates and write the corrected messages."""
    output = output or new_scratch_path(spark, "change-log")
    job_args = (
        table_path(data_dir, "host_messages"),
        ALL_TOPICS,
        OUTPUT_TOPIC,
        LOG_TOPIC,
        f"{output}/job",
    )
    job = jobs.change_log_job(
        spark,
        *job_args,
        destination=output,
        strict=False,
        source_options=source_options,
    )
    corrected_path = (
        SharedPath(spark, output)
        / f"corrected/step={job.run_available().steps.progress().step}"
    )
    if not corrected_path.exists():
        jobs.apply_changes(spark, output, OUTPUT_TOPIC, LOG_TOPIC, str(corrected_path))
    change_log = read_topic(spark, output, LOG_TOPIC, changes.LOG_SCHEMA)
    return change_log.select(
        "batch_end",
        "version_no",
        "as_of",
        F.col("msg_value").alias("host_counts"),
        "avg_value",
    )


def parse_host_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid host messages as typed rows and quarantine invalid ones with a rejection reason."""
    output = output or new_scratch_path(spark, "parsed")
    parsed = parse(_read_messages(spark, data_dir))
    is_valid = F.col("reason").isNull()
    valid = parsed.filter(is_valid).select(
        *POSITION_COLUMNS, "ts", "host", "metric", "reading"
    )
    rejected = parsed.filter(~is_valid).select(
        *POSITION_COLUMNS, "ts", "msg_key", "msg_value", "reason"
    )
    stored = write_table(valid, f"{output}/valid").unionByName(
        write_table(rejected, f"{output}/quarantine"), allowMissingColumns=True
    )
    return stored.select(*POSITION_COLUMNS, "host", "metric", "reading", "reason")


def host_batch_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each host's streamed messages in every 2-second batch."""
    messages = stream_table(spark, data_dir, "host_messages")
    return (
        HostCounts(messages, output or new_scratch_path(spark, "host-counts"))
        .run_available()
        .result()
    )


def sliding_average(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the count, sum and mean of all readings over 30-second windows that slide every 10 seconds."""
    messages = stream_table(spark, data_dir, "host_messages")
    job = SlidingAverages(
        messages, output or new_scratch_path(spark, "sliding-average")
    )
    return job.run_available().result().select("window_end", "n", "total", "avg_value")


def carried_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each sliding average, forward-filled across empty windows."""
    window_stats = averages.sliding_statistics(
        valid_readings(_read_messages(spark, data_dir)), TIMING
    )
    return averages.average_periods(window_stats)


def late_window_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain event-time sliding averages and return the windows updated by late messages."""
    messages = stream_table(spark, data_dir, "host_messages")
    job = WindowCorrections(messages, output or new_scratch_path(spark, "corrections"))
    return job.run_available().result().filter(F.col("first_n") != F.col("final_n"))
