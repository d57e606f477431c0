"""Sliding-window averages of readings.

Readings are first pre-aggregated by pane, the interval between two consecutive slides. Windows are
built from the pane totals, which avoids duplicating each reading across overlapping windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidetally.functions.messages import POSITION_COLUMNS
from tidetally.functions.numbers import floor_div, rounded_mean
from tidetally.functions.periods import DAY, Timing, period_end, sending_time
from tidetally.operators.ordering import SLICE, with_lookback, with_running_aggregates
from tidetally.operators.salting import join_salted
from tidetally.storage import materialize

# The aggregate function that merges partial results for each statistic.
STATISTICS = {"n": F.sum, "total": F.sum, "min_value": F.min, "max_value": F.max}


def aggregate_readings(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the count, sum, minimum and maximum of ``reading`` for each key."""
    return readings.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum("reading").alias("total"),
        F.min("reading").alias("min_value"),
        F.max("reading").alias("max_value"),
    )


def with_mean(statistics: DataFrame) -> DataFrame:
    return statistics.withColumn("avg_value", rounded_mean(F.col("total"), F.col("n")))


def pane_statistics(
    readings: DataFrame, timing: Timing, by: Sequence[str] = ()
) -> DataFrame:
    return aggregate_readings(
        readings, *by, period_end("ts", timing.slide).alias("pane_end")
    )


def explode_to_windows(panes: DataFrame, timing: Timing) -> DataFrame:
    """Explode each pane into one row per window that contains it, keyed by ``window_end``."""
    window_end = F.explode(timing.window_ends(F.col("pane_end")))
    return panes.withColumn("window_end", window_end).drop("pane_end")


def sliding_statistics(
    readings: DataFrame, timing: Timing, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``STATISTICS`` and ``avg_value`` for every non-empty window."""
    window_panes = explode_to_windows(pane_statistics(readings, timing, by), timing)
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in STATISTICS.items()]
    return with_mean(window_panes.groupBy(*by, "window_end").agg(*agg_exprs))


def with_effective_average(
    df: DataFrame, panes: DataFrame, timing: Timing, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``window_end`` and ``avg_value`` effective as of each row's ``batch_end``.

    The effective average is the mean of the latest non-empty window that has ended by then, regardless
    of age, or 0 with a null ``window_end`` if there is none. ``panes`` must contain the totals of every
    non-empty pane, including the panes of the rows in ``df``.
    """
    with_pane_end = df.withColumn("pane_end", timing.pane_end(F.col("batch_end")))
    return with_pane_end.join(
        pane_averages(panes, timing, by), [*by, "pane_end"]
    ).select(*df.columns, *_effective_average_columns())


def with_group_average(
    readings: DataFrame, timing: Timing, by: Sequence[str]
) -> DataFrame:
    """Add each ``by`` group's effective average to its batched readings (see ``with_effective_average``).

    The averages are materialized with their pane row counts, which identify the skewed panes to salt.
    """
    averages = materialize(
        pane_averages(pane_statistics(readings, timing, by), timing, by)
    )
    with_pane_end = readings.withColumn("pane_end", timing.pane_end(F.col("batch_end")))
    joined = join_salted(
        with_pane_end, averages, [*by, "pane_end"], "pane_rows", POSITION_COLUMNS
    )
    return joined.select(*readings.columns, *_effective_average_columns())


def _effective_average_columns() -> list[Column]:
    is_last_batch = F.col("batch_end") == F.col("pane_end")
    return [
        F.when(is_last_batch, F.col("pane_end"))
        .otherwise(F.col("end_before"))
        .alias("window_end"),
        F.when(is_last_batch, F.col("mean_ending"))
        .otherwise(F.col("mean_before"))
        .alias("avg_value"),
    ]


def pane_averages(
    panes: DataFrame, timing: Timing, by: Sequence[str] = ()
) -> DataFrame:
    """Return each pane's effective averages as (pane_end, pane_rows, end_before, mean_ending, mean_before).

    A pane's last batch uses the window that ends with the pane. Its other batches use the window that
    ended one slide earlier or, if that is empty, the last window containing the previous non-empty pane,
    which has data from that pane only. A bounded lookback over the panes therefore covers every batch.
    """
    pane_end = F.col("pane_end")
    overlap = timing.window - timing.slide

    def build_window_sums(window_spec: WindowSpec) -> dict[str, Column]:
        current_frame = window_spec.rangeBetween(-overlap, 0)
        previous_frame = window_spec.rangeBetween(-timing.window, -timing.slide)
        columns = {"previous_end": F.lag(pane_end).over(window_spec)}
        for name in ("n", "total"):
            columns[f"{name}_ending"] = F.sum(name).over(current_frame)
            columns[f"{name}_before"] = F.coalesce(
                F.sum(name).over(previous_frame), F.lag(name).over(window_spec)
            )
        return columns

    timeline = panes.select(
        *by, "pane_end", "n", "total", floor_div(pane_end, DAY).alias(SLICE)
    )
    previous_end = F.col("previous_end")
    end_before = F.when(
        previous_end.isNotNull(),
        F.least(pane_end - timing.slide, previous_end + overlap),
    )
    return with_lookback(
        timeline, by, ["pane_end"], timing.panes, build_window_sums
    ).select(
        *by,
        "pane_end",
        F.col("n").alias("pane_rows"),
        end_before.alias("end_before"),
        rounded_mean(F.col("total_ending"), F.col("n_ending")).alias("mean_ending"),
        F.coalesce(
            rounded_mean(F.col("total_before"), F.col("n_before")), F.lit(0)
        ).alias("mean_before"),
    )


def average_periods(windows: DataFrame) -> DataFrame:
    """Merge consecutive non-empty windows with the same average into validity periods."""
    window_end = F.col("window_end")
    timeline = windows.select(
        "window_end", "avg_value", floor_div(window_end, DAY).alias(SLICE)
    )

    def detect_change(window_spec: WindowSpec) -> dict[str, Column]:
        has_changed = F.lag("avg_value").over(window_spec) != F.col("avg_value")
        return {"valid_to": F.when(has_changed, window_end)}

    # A running minimum in reverse time order finds each window's next change, which identifies its period.
    reversed_timeline = with_lookback(
        timeline, [], ["window_end"], 1, detect_change
    ).withColumns({SLICE: -F.col(SLICE), "age": -window_end})
    periods = with_running_aggregates(
        reversed_timeline, [], ["age"], {"valid_to": F.min}, include_current=False
    )
    return (
        periods.groupBy("valid_to", "avg_value")
        .agg(F.min("window_end").alias("valid_from"), F.count("*").alias("n_windows"))
        .select("valid_from", "valid_to", "avg_value", "n_windows")
    )


def window_versions(readings: DataFrame, timing: Timing) -> DataFrame:
    """Return each event-time window's totals, for readings that arrived before its end and for all readings."""
    panes = aggregate_readings(
        readings,
        period_end(sending_time(), timing.slide).alias("pane_end"),
        period_end("ts", timing.slide).alias("arrived_by"),
    )
    is_on_time = F.col("arrived_by") <= F.col("window_end")
    return (
        explode_to_windows(panes, timing)
        .groupBy("window_end")
        .agg(
            F.sum(F.when(is_on_time, F.col("n")).otherwise(0)).alias("first_n"),
            F.sum(F.when(is_on_time, F.col("total")).otherwise(0)).alias("first_total"),
            F.sum("n").alias("final_n"),
            F.sum("total").alias("final_total"),
        )
    )
