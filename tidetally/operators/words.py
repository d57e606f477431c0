"""Word counts and derived statistics.

Counts are partially aggregated before the shuffle, so even a very frequent word shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidetally.functions import text
from tidetally.functions.numbers import floor_div, floor_to
from tidetally.functions.periods import DAY, HOUR, MINUTE, period_end, period_start
from tidetally.operators.ordering import SLICE, with_running_aggregates, top_per_group


def explode_words(lines: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode each line into one row per ``word``, retaining ``keep_cols``."""
    return (
        lines.select(*keep_cols, "line")
        .withColumn("word", F.explode(text.words(F.col("line"))))
        .drop("line")
    )


def explode_numbered_words(lines: DataFrame) -> DataFrame:
    """Return (line_id, word_no, word), where ``word_no`` is the 1-based position within the line."""
    exploded = lines.select(
        "line_id", F.posexplode(text.words(F.col("line"))).alias("index", "word")
    )
    return exploded.select("line_id", (F.col("index") + 1).alias("word_no"), "word")


def count_words(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the occurrence count ``n`` of each ``word``, grouped by ``keys``."""
    words = explode_words(lines, *keys)
    return words.groupBy(*words.columns).agg(F.count("*").alias("n"))


def count_per_batch(lines: DataFrame, batch_seconds: int) -> DataFrame:
    """Return (batch_end, word, n), counting each batch independently."""
    return count_words(lines, period_end("ts", batch_seconds).alias("batch_end"))


def count_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count each word per source, with one column named after each source and the total in ``n``."""
    tagged = [
        lines.select("line", F.lit(name).alias("source"))
        for name, lines in sources.items()
    ]
    counts = [F.count_if(F.col("source") == name).alias(name) for name in sources]
    words = explode_words(reduce(DataFrame.unionByName, tagged), "source")
    return words.groupBy("word").agg(*counts, F.count("*").alias("n"))


def top_words(batch_counts: DataFrame, k: int) -> DataFrame:
    """Return each batch's ``k`` most frequent words, breaking ties by word in ascending order."""
    ranked = top_per_group(
        batch_counts, ["batch_end"], [F.desc("n"), F.asc("word")], k, "word_rank"
    )
    return ranked.select("batch_end", "word_rank", "word", "n")


def hourly_counts(batch_counts: DataFrame, batch_seconds: int) -> DataFrame:
    """Roll up batch counts by the hour in which each batch starts."""
    hour_start = floor_to(F.col("batch_end") - batch_seconds, HOUR).alias("hour_start")
    return batch_counts.groupBy(hour_start, "word").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_batches")
    )


def find_trending_words(
    lines: DataFrame, min_count: int = 10, factor: int = 3
) -> DataFrame:
    """Return words whose count in a minute is at least ``min_count`` and ``factor`` times the prior minute's."""
    counts = count_words(lines, period_start("ts", MINUTE).alias("minute_start"))
    # Even a very frequent word has at most one row per minute here, which limits window skew.
    prior_minute = (
        Window.partitionBy("word").orderBy("minute_start").rangeBetween(-MINUTE, -1)
    )
    with_prior_counts = counts.withColumn(
        "n_before", F.coalesce(F.sum("n").over(prior_minute), F.lit(0))
    )
    return with_prior_counts.filter(
        (F.col("n") >= min_count) & (F.col("n") >= factor * F.col("n_before"))
    )


def vocabulary_growth(batch_counts: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Return each batch's total, distinct and new word counts, and the cumulative vocabulary size.

    ``first_seen`` maps each word to the ``batch_end`` of the first batch that contains it.
    """
    combined = batch_counts.select("batch_end", "n").unionByName(
        first_seen.select("batch_end"), allowMissingColumns=True
    )
    batch_stats = combined.groupBy("batch_end").agg(
        F.sum("n").alias("n_words"),
        F.count("n").alias("n_distinct"),
        F.count_if(F.col("n").isNull()).alias("n_new"),
    )
    sliced = batch_stats.withColumns(
        {"n_known": F.col("n_new"), SLICE: floor_div(F.col("batch_end"), DAY)}
    )
    return with_running_aggregates(sliced, [], ["batch_end"], {"n_known": F.sum}).drop(
        SLICE
    )
