"""Mergeable, bounded-size sketches for approximate counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidetally.functions.periods import HOUR, MINUTE, grain_periods, period_start
from tidetally.operators.words import count_words, explode_words

# A HyperLogLog sketch with 2^13 registers uses at most 8 kB and has a relative error of about 1.2%.
_REGISTER_BITS = 13

# At this width, the probability that a count-min sketch overcounts by more than 0.01% of the total
# word count is at most 0.15 per row, and therefore below 0.0001 across all five rows.
COUNT_MIN_WIDTH = 2**16
COUNT_MIN_DEPTH = 5

MINUTE_SKETCH_SCHEMA = (
    "topic STRING, minute_start BIGINT, n_words BIGINT, sketch BINARY"
)
COUNT_MIN_SCHEMA = "cell BIGINT, n BIGINT"


def distinct_sketch(value_col: str) -> Column:
    """Aggregate values into a HyperLogLog sketch, hashing them first so empty strings are not skipped."""
    return F.hll_sketch_agg(F.xxhash64(value_col), _REGISTER_BITS)


def minute_word_sketches(lines: DataFrame) -> DataFrame:
    """Return the exact ``n_words`` and a ``sketch`` of the distinct words per topic and minute."""
    words = explode_words(
        lines, "topic", period_start("ts", MINUTE).alias("minute_start")
    )
    return words.groupBy("topic", "minute_start").agg(
        F.count("*").alias("n_words"), distinct_sketch("word").alias("sketch")
    )


def distinct_words_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct words per minute, hour and day by merging ``minute_word_sketches``."""
    return (
        sketches.select("*", F.inline(grain_periods(F.col("minute_start"))))
        .groupBy("grain", "period_start", "topic")
        .agg(
            F.sum("n_words").alias("n_words"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words"),
        )
    )


def _count_min_cells(word_col: str, width: int, depth: int) -> Column:
    """Return a word's counter indices, one per row of the count-min sketch."""
    return F.array(
        *(
            F.pmod(F.xxhash64(F.lit(row), word_col), F.lit(width)) + row * width
            for row in range(depth)
        )
    )


def count_min_sketch(
    lines: DataFrame, width: int = COUNT_MIN_WIDTH, depth: int = COUNT_MIN_DEPTH
) -> DataFrame:
    """Build a sketch of at most ``width * depth`` counters (cell, n). Merge sketches by summing counters."""
    cells = explode_words(lines).select(
        F.explode(_count_min_cells("word", width, depth)).alias("cell")
    )
    return cells.groupBy("cell").agg(F.count("*").alias("n"))


def estimate_counts(
    sketch: DataFrame,
    terms: DataFrame,
    width: int = COUNT_MIN_WIDTH,
    depth: int = COUNT_MIN_DEPTH,
) -> DataFrame:
    """Return an upper-bound ``estimate`` of each term's count, along with the exact ``n_words``."""
    # Every word increments one counter in each sketch row, so any row sums to the total word count.
    n_words = sketch.filter(F.col("cell") < width).agg(F.sum("n")).scalar()
    term_cells = terms.filter(F.col("term").isNotNull()).select(
        "term_id", F.explode(_count_min_cells("term", width, depth)).alias("cell")
    )
    return (
        term_cells.join(sketch, "cell", "left")
        .groupBy("term_id")
        .agg(F.min(F.coalesce("n", F.lit(0))).alias("estimate"))
        .withColumn("n_words", F.coalesce(n_words, F.lit(0)))
    )


def word_weights(lines: DataFrame) -> DataFrame:
    """Return exact word counts in the schema of a Misra-Gries summary."""
    return count_words(lines).select(
        "word", F.col("n").alias("estimate"), F.col("n").alias("stands_for")
    )


def shrink_summary(weights: DataFrame, capacity: int) -> DataFrame:
    """Merge frequent-word summaries into one with at most ``capacity + 1`` words.

    This is the mergeable form of the Misra-Gries summary (Agarwal et al., PODS 2012): keep the top
    words by weight and subtract the weight at rank ``capacity + 1`` from each. Estimates undercount
    by at most 1 / (capacity + 1) of the total word count, regardless of merge order. ``stands_for``
    sums to the exact total word count.
    """
    merged = weights.groupBy("word").agg(
        F.sum("estimate").alias("estimate"), F.sum("stands_for").alias("stands_for")
    )
    n_words = weights.agg(F.sum("stands_for")).scalar()
    sort_order = [F.desc("estimate"), F.asc("word")]
    rank_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    top_words = merged.orderBy(*sort_order).limit(capacity + 1)
    decrement = F.coalesce(
        F.nth_value("estimate", capacity + 1).over(rank_window), F.lit(0)
    )
    is_heaviest = F.col("word") == F.first("word").over(rank_window)
    return top_words.select(
        "word",
        (F.col("estimate") - decrement).alias("estimate"),
        is_heaviest.alias("is_heaviest"),
    ).select(
        "word",
        "estimate",
        F.when(F.col("is_heaviest"), n_words).otherwise(0).alias("stands_for"),
    )


def hourly_percentiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate each metric's hourly percentiles with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "reading", [percentile / 100 for percentile in percentiles], accuracy
    )
    return readings.groupBy(period_start("ts", HOUR).alias("hour_start"), "metric").agg(
        F.count("*").alias("n"),
        *(
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )
