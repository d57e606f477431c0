"""Per-host analysis of ``host_messages``, including correlation with log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetally.operators import activity, log_context, series
from tidetally.operators.clipping import clipped_means
from tidetally.operators.messages import cpu_readings, valid_readings, with_hosts
from tidetally.operators.text_files import repartition_file_lines
from tidetally.sources.tables import read_table, stream_table
from tidetally.storage import new_scratch_path
from tidetally.streaming.hosts import (
    ErrorContext,
    HostSessions,
    KeySlidingAverages,
    LatestValues,
    HostInactivityAlerts,
)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_messages")


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "host_messages")


def key_sliding_average(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the 30-second sliding average per host and metric."""
    job = KeySlidingAverages(
        _stream_messages(spark, data_dir),
        output or new_scratch_path(spark, "key-averages"),
    )
    return job.run_available().result().drop("total")


def latest_value_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest reading per host and metric, treating null values as tombstones."""
    job = LatestValues(
        _stream_messages(spark, data_dir),
        output or new_scratch_path(spark, "latest-values"),
    )
    return job.run_available().result()


def host_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each host's streamed messages, ending a session after a gap of over two minutes."""
    job = HostSessions(
        _stream_messages(spark, data_dir), output or new_scratch_path(spark, "sessions")
    )
    return job.run_available().result()


def silent_host_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a host is inactive for over five minutes, and record when it resumes."""
    job = HostInactivityAlerts(
        _stream_messages(spark, data_dir),
        output or new_scratch_path(spark, "silent-hosts"),
    )
    return job.run_available().result()


def error_lines_with_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each error line to host readings within 30 seconds using a stream-stream join."""
    lines = stream_table(spark, data_dir, "socket_lines")
    job = ErrorContext(
        lines,
        _stream_messages(spark, data_dir),
        output or new_scratch_path(spark, "error-context"),
    )
    return job.run_available().result()


def busiest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three hosts by message volume per minute, with their share of the traffic."""
    return activity.top_hosts_per_minute(_read_messages(spark, data_dir))


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings over four standard deviations from the mean of their key's previous 20 readings."""
    return series.detect_spikes(valid_readings(_read_messages(spark, data_dir)))


def high_cpu_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive CPU readings of at least 80."""
    return series.detect_episodes(cpu_readings(_read_messages(spark, data_dir)))


def smoothed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average (EWMA) of each key's per-minute means."""
    return series.with_ewma(
        series.minute_means(valid_readings(_read_messages(spark, data_dir)))
    )


def clipped_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's mean after iteratively removing all outliers, to exclude faulty probes."""
    return clipped_means(valid_readings(_read_messages(spark, data_dir)))


def lines_with_host_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each log line that mentions a host to that host's latest reading."""
    lines = read_table(spark, data_dir, "socket_lines")
    return log_context.join_latest_readings(
        lines, valid_readings(_read_messages(spark, data_dir))
    )


def host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of hosts linked by log lines, to show how far a fault can propagate."""
    hosts = log_context.get_known_hosts(with_hosts(_read_messages(spark, data_dir)))
    return log_context.group_linked_hosts(
        hosts, repartition_file_lines(read_table(spark, data_dir, "log_files"))
    )
