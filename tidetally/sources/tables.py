"""Schemas of the stored tables, with batch and streaming readers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_ENVELOPE_SCHEMA = "topic STRING, partition_no BIGINT, msg_offset BIGINT, ts TIMESTAMP, sent_at TIMESTAMP"
RAW_MESSAGES_SCHEMA = f"{_ENVELOPE_SCHEMA}, msg_key BINARY, msg_value BINARY"
MESSAGES_SCHEMA = f"{_ENVELOPE_SCHEMA}, msg_key STRING, msg_value STRING"
LINES_SCHEMA = "line_id BIGINT, ts TIMESTAMP, line STRING"
COMMITS_SCHEMA = "job_name STRING, topic STRING, partition_no BIGINT, next_offset BIGINT, committed_at TIMESTAMP"

SCHEMAS = {
    "host_messages": MESSAGES_SCHEMA,
    "feed_messages": MESSAGES_SCHEMA,
    "text_messages": RAW_MESSAGES_SCHEMA,
    "socket_lines": LINES_SCHEMA,
    "log_files": "file_id BIGINT, file_path STRING, file_text STRING",
    "consumer_commits": COMMITS_SCHEMA,
    "host_faults": "fault_id BIGINT, host STRING, started_at TIMESTAMP, ended_at TIMESTAMP",
    "watch_terms": "term_id BIGINT, term STRING",
}


# By default, Spark ignores files that are more than a week older than the newest file.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}
# Split a large backlog into several micro-batches, so that a failure reprocesses only one of them.
_BOUNDED_OPTIONS = {"maxBytesPerTrigger": str(64 << 30)}
# For file streams whose input size is already limited by the job.
UNBOUNDED_OPTIONS = {"maxFilesPerTrigger": str(2**31 - 1)}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], options)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Parquet files at or below ``path``, including files added later.

    Files are read regardless of age. ``options`` are passed to Spark's file source. Micro-batches are
    capped at 64 GiB unless ``options`` sets ``maxBytesPerTrigger`` or ``maxFilesPerTrigger``.
    """
    parent, slash, name = path.rstrip("/").rpartition("/")
    # The file source rejects a path to a single file but accepts a glob that matches it.
    pattern = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    has_file_limit = "maxfilespertrigger" in map(str.lower, options or {})
    return reader.options(
        **{
            **_NO_AGE_LIMIT_OPTIONS,
            **({} if has_file_limit else _BOUNDED_OPTIONS),
            **(options or {}),
        }
    ).parquet(pattern)
