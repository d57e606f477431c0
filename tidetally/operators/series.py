"""Time series operations on each key's readings: spikes, episodes, smoothing and rollups."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidetally.functions.messages import ARRIVAL_ORDER, POSITION_COLUMNS
from tidetally.functions.periods import MINUTE, grain_periods, period_start
from tidetally.operators.averages import aggregate_readings
from tidetally.operators.messages import records
from tidetally.operators.ordering import (
    SLICE,
    assign_range_slices,
    with_lookback,
    with_running_aggregates,
)

_KEY = ["msg_key"]


def _slice_records(readings: DataFrame) -> DataFrame:
    return assign_range_slices(
        records(readings, "ts", "msg_key", "reading"), *_KEY, *ARRIVAL_ORDER
    )


def detect_spikes(
    readings: DataFrame, lookback: int = 20, deviations: int = 4
) -> DataFrame:
    """Return records more than ``deviations`` standard deviations from the mean of the prior ``lookback`` rows."""
    value = F.col("reading").cast("bigint")

    def build_prior_sums(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-lookback, -1)
        return {
            "complete": F.lag("reading", lookback).over(window).isNotNull(),
            "total": F.sum(value).over(trailing_window),
            "squares": F.sum((value * value).cast("decimal(19,0)")).over(
                trailing_window
            ),
        }

    with_sums = with_lookback(
        _slice_records(readings), _KEY, ARRIVAL_ORDER, lookback, build_prior_sums
    )
    # Both sides are scaled by lookback squared, which keeps the comparison in exact integers.
    total = F.col("total").cast("decimal(19,0)")
    scaled_diff = value * lookback - total
    scaled_variance = F.col("squares") * lookback - total * total
    return with_sums.filter(
        F.col("complete")
        & (scaled_diff * scaled_diff > scaled_variance * deviations**2)
    ).select(
        *POSITION_COLUMNS,
        "msg_key",
        "reading",
        (F.col("total") / lookback).alias("prior_mean"),
        (F.sqrt(scaled_variance) / lookback).alias("prior_sd"),
    )


def detect_episodes(
    readings: DataFrame, threshold: int = 80, min_length: int = 3
) -> DataFrame:
    """Return each key's maximal runs of at least ``min_length`` records at or above ``threshold``."""
    is_high = F.col("reading") >= threshold
    flagged = _slice_records(readings).withColumn("run", (~is_high).cast("bigint"))
    # Gaps and islands: the running count of low readings identifies each run of high readings.
    runs = (
        with_running_aggregates(flagged, _KEY, ARRIVAL_ORDER, {"run": F.sum})
        .filter(is_high)
        .groupBy("msg_key", "run")
        .agg(
            F.unix_micros(F.min("ts")).alias("start_us"),
            F.unix_micros(F.max("ts")).alias("end_us"),
            F.count("*").alias("n"),
            F.max("reading").alias("peak"),
            F.min(SLICE).alias(SLICE),
        )
    )
    episodes = runs.filter(F.col("n") >= min_length).withColumn(
        "episode_no", F.lit(1).cast("bigint")
    )
    return with_running_aggregates(
        episodes, _KEY, ["run"], {"episode_no": F.sum}
    ).select("msg_key", "episode_no", "start_us", "end_us", "n", "peak")


def minute_means(readings: DataFrame) -> DataFrame:
    """Return (msg_key, minute_start, mean_value). Even a hot key has only one row per minute."""
    minute_stats = aggregate_readings(
        readings, "msg_key", period_start("ts", MINUTE).alias("minute_start")
    )
    return minute_stats.select(
        "msg_key", "minute_start", (F.col("total") / F.col("n")).alias("mean_value")
    )


def with_ewma(
    minute_stats: DataFrame,
    weight: float = 0.25,
    value_col: str = "mean_value",
    output_col: str = "smoothed",
) -> DataFrame:
    """Add each key's exponentially weighted moving average over minutes, with smoothing factor ``weight``.

    The recurrence is computed as a running sum of terms scaled by inverse powers of the decay. To
    avoid overflowing a double, the sum restarts in blocks, each seeded with the previous block's last
    value. Older terms decay by a factor of 1e-250 over a block, far below double precision.
    """
    if not 0 < weight < 1:
        raise ValueError("the weight must lie between 0 and 1")
    decay = 1 - weight
    block_size = int(250 / -math.log10(decay))
    key_window = Window.partitionBy("msg_key").orderBy("minute_start")
    index = F.col("_index")
    offset = F.col("_index") % block_size
    block_window = Window.partitionBy("msg_key", index - offset).orderBy("minute_start")
    term = (
        F.col(value_col)
        * F.when(index == 0, 1.0).otherwise(weight)
        * F.pow(decay, -offset)
    )
    block_end = F.when(offset == block_size - 1, F.col("_own"))
    seed = F.last(block_end, ignorenulls=True).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        minute_stats.withColumn("_index", F.row_number().over(key_window) - 1)
        .withColumn("_own", F.sum(term).over(block_window) * F.pow(decay, offset))
        .withColumn(
            output_col,
            F.col("_own") + F.coalesce(seed, F.lit(0.0)) * F.pow(decay, offset + 1),
        )
        .drop("_index", "_own")
    )


def rollup_shares(readings: DataFrame) -> DataFrame:
    """Return each metric's per-minute statistics, repeated for the minute, hour and day grains."""
    minute_stats = aggregate_readings(
        readings, "metric", period_start("ts", MINUTE).alias("minute_start")
    )
    return minute_stats.select(
        F.inline(grain_periods(F.col("minute_start"))), "*"
    ).drop("minute_start")


def key_changes(parsed: DataFrame) -> DataFrame:
    """Return the upserts and deletes in ``parsed`` as (msg_key, change), where ``change`` is a sortable struct.

    A delete is a change with a null ``reading``.
    """
    is_change = F.col("reason").isNull() | (F.col("reason") == "null_value")
    change = F.struct(F.unix_micros("ts").alias("ts_us"), *POSITION_COLUMNS, "reading")
    return parsed.filter(is_change).select("msg_key", change.alias("change"))
