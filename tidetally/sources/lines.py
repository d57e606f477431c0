"""Batch and streaming readers for lines of text."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.sources.tables import LINES_SCHEMA, stream_parquet

SOCKET_SCHEME = "socket://"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as one row per line. Lines end at LF, CR or CRLF."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def socket_options(source: str) -> dict[str, str]:
    address = urlsplit(source)
    if not address.hostname or address.port is None:
        raise ValueError(f"expected {SOCKET_SCHEME}HOST:PORT, got {source!r}")
    return {
        "host": address.hostname,
        "port": str(address.port),
        "includeTimestamp": "true",
    }


def from_socket(socket_df: DataFrame) -> DataFrame:
    """Convert socket source rows to ``LINES_SCHEMA``. ``line_id`` is null because they were never stored."""
    return socket_df.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("timestamp").alias("ts"),
        F.col("value").alias("line"),
    )


def stream_lines(
    spark: SparkSession, source: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream (line_id, ts, line) from ``socket://HOST:PORT`` or from captured Parquet files.

    The socket source is not replayable, so a job that reads it cannot resume from a checkpoint.
    """
    if source.startswith(SOCKET_SCHEME):
        reader = spark.readStream.format("socket").options(**socket_options(source))
        return from_socket(reader.load())
    return stream_parquet(spark, source, LINES_SCHEMA, options)
