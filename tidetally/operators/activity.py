"""Host activity metrics: message counts, rankings, sessions and inactivity gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidetally.functions import messages as parts
from tidetally.functions.numbers import floor_div
from tidetally.functions.periods import (
    MICROS_PER_SECOND,
    MINUTE,
    period_end,
    period_start,
)
from tidetally.operators.messages import with_hosts
from tidetally.operators.ordering import top_per_group


def count_hosts(messages: DataFrame, batch_seconds: int) -> DataFrame:
    """Return message counts as (batch_end, host, n), ignoring messages without a host."""
    batch_end = period_end("ts", batch_seconds).alias("batch_end")
    return with_hosts(messages).groupBy(batch_end, "host").agg(F.count("*").alias("n"))


def top_hosts_per_minute(messages: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` hosts by message count per minute, with their ``share`` of that minute's total."""
    minute_start = period_start("ts", MINUTE).alias("minute_start")
    counts = (
        with_hosts(messages).groupBy(minute_start, "host").agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy("minute_start").agg(F.sum("n").alias("total"))
    top_hosts = top_per_group(
        counts, ["minute_start"], [F.desc("n"), F.asc("host")], k, "host_rank"
    )
    share = (F.col("n") / F.col("total")).alias("share")
    return top_hosts.join(totals, "minute_start").select(
        "minute_start", "host_rank", "host", "n", share
    )


def to_intervals(messages: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert each message that has a host to a zero-length interval (start_us, end_us, n)."""
    ts_us = F.unix_micros("ts")
    return with_hosts(messages).select(
        *keep_cols,
        ts_us.alias("start_us"),
        ts_us.alias("end_us"),
        F.lit(1).cast("bigint").alias("n"),
    )


def _time_bucket(gap_seconds: int) -> Column:
    return floor_div(F.col("start_us"), gap_seconds * MICROS_PER_SECOND).alias("cell")


def _sessionize_buckets(
    stretches: DataFrame, by: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Aggregate intervals into time buckets of ``gap_seconds`` and label each with its session start.

    Intervals that start in the same bucket always share a session. Pre-aggregating them limits the
    window input to one row per key and bucket, regardless of message volume.
    """
    buckets = stretches.groupBy(*by, _time_bucket(gap_seconds)).agg(
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.sum("n").alias("n"),
    )
    window = Window.partitionBy(*by).orderBy("cell")
    prev_max_end = F.max("end_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (
        F.col("start_us") - prev_max_end > gap_seconds * MICROS_PER_SECOND
    )
    with_session_starts = buckets.withColumn(
        "run_start_us", F.when(is_new_session, F.col("start_us"))
    )
    return with_session_starts.withColumn(
        "run_start_us", F.max("run_start_us").over(window)
    )


def link_stretches(
    stretches: DataFrame, by: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap_seconds`` apart."""
    return (
        _sessionize_buckets(stretches, by, gap_seconds)
        .groupBy(*by, F.col("run_start_us").alias("start_us"))
        .agg(F.max("end_us").alias("end_us"), F.sum("n").alias("n"))
    )


def sessions(key_intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Build each host's sessions of continuous activity from the intervals of its message keys."""
    intervals = key_intervals.withColumn("host", parts.host(F.col("msg_key")))
    session_starts = _sessionize_buckets(intervals, ["host"], gap_seconds).select(
        "host", "cell", "run_start_us"
    )
    return (
        intervals.select("*", _time_bucket(gap_seconds))
        .join(session_starts, ["host", "cell"])
        .groupBy("host", F.col("run_start_us").alias("start_us"))
        .agg(
            F.max("end_us").alias("end_us"),
            F.sum("n").alias("n"),
            F.count_distinct("msg_key").alias("n_keys"),
        )
    )


def find_closed_gaps(host_intervals: DataFrame) -> DataFrame:
    """Return (host, last_seen_us, back_us) for each gap between a host's consecutive merged intervals."""
    next_start_us = F.lead("start_us").over(
        Window.partitionBy("host").orderBy("start_us")
    )
    gaps = host_intervals.select(
        "host", F.col("end_us").alias("last_seen_us"), next_start_us.alias("back_us")
    )
    return gaps.filter(F.col("back_us").isNotNull())


def find_open_gaps(latest_intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Return (host, last_seen_us) for hosts last seen more than ``gap_seconds`` before the latest message overall."""
    max_end_us = latest_intervals.agg(F.max("end_us")).scalar()
    inactive_hosts = latest_intervals.filter(
        max_end_us - F.col("end_us") > gap_seconds * MICROS_PER_SECOND
    )
    return inactive_hosts.select("host", F.col("end_us").alias("last_seen_us"))
