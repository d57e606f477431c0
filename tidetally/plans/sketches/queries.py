"""Approximate aggregations for streams where exact counts would require too much state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidetally.operators import sketches
from tidetally.operators.messages import valid_readings
from tidetally.sinks.tables import build_once
from tidetally.sources.tables import read_table, stream_table
from tidetally.sources.topics import extract_value_lines
from tidetally.storage import new_scratch_path
from tidetally.streaming.hosts import ActiveHosts
from tidetally.streaming.words import HeavyHitterWords


def _load_or_build_summary(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    schema: str,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Load the summary from ``folder``, scanning the text topics to build it only if it is missing."""

    def build() -> DataFrame:
        return summarise(
            extract_value_lines(read_table(spark, data_dir, "text_messages"))
        )

    return build_once(
        spark, folder or new_scratch_path(spark, "word-sketches"), schema, build
    )


def approx_distinct_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each topic's distinct word count per minute, hour and day from stored per-minute sketches."""
    summary = _load_or_build_summary(
        spark,
        data_dir,
        output,
        sketches.MINUTE_SKETCH_SCHEMA,
        sketches.minute_word_sketches,
    )
    return sketches.distinct_words_per_period(summary)


def approx_word_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each watch term's frequency from a stored count-min sketch of the text topics."""
    summary = _load_or_build_summary(
        spark, data_dir, output, sketches.COUNT_MIN_SCHEMA, sketches.count_min_sketch
    )
    return sketches.estimate_counts(summary, read_table(spark, data_dir, "watch_terms"))


def approx_heavy_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the line stream's heavy-hitter words (0.2% frequency threshold) using a fixed-size summary."""
    lines = stream_table(spark, data_dir, "socket_lines")
    return (
        HeavyHitterWords(lines, output or new_scratch_path(spark, "heavy-words"))
        .run_available()
        .result()
    )


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's hourly median and tail percentiles, which the mean does not capture."""
    return sketches.hourly_percentiles(
        valid_readings(read_table(spark, data_dir, "host_messages"))
    )


def approx_active_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the approximate number of active hosts over one-hour windows that slide every ten minutes."""
    messages = stream_table(spark, data_dir, "host_messages")
    return (
        ActiveHosts(messages, output or new_scratch_path(spark, "active-hosts"))
        .run_available()
        .result()
    )
