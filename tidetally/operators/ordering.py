"""Running aggregates and lookback windows over sequences that are too large for one task.

A window function sends all rows of a key to one task. These operators split each key's rows into
slices instead. Each slice receives the state it needs from earlier slices as extra carry-over rows
and is then evaluated independently. Only that state, one row per slice, passes through a window
over the whole key.

The input must have a ``slice`` column that is non-decreasing in each key's sort order. Rows already
aggregated by time can use a period as their slice; for individual records, use ``assign_range_slices``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidetally.storage import SharedPath, materialize

SLICE = "slice"
_CARRIED = "_carried"

Aggregator = Callable[[str], Column]


def assign_range_slices(
    df: DataFrame, *order_by: str, folder: SharedPath | None = None
) -> DataFrame:
    """Range-partition rows by ``order_by`` into slices of roughly equal size, regardless of skew.

    Spark samples the range boundaries, so the result is materialized to give every consumer the
    same slices. It is written to ``folder`` if given, otherwise to scratch space.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id()),
        folder,
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Aggregator],
    include_current: bool = True,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running sum, minimum or maximum within ``by``."""
    slice_totals = df.groupBy(*by, SLICE).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
    )
    prior_slices = (
        Window.partitionBy(*by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = slice_totals.withColumns(
        {
            name: agg_func(name).over(prior_slices)
            for name, agg_func in aggregates.items()
        }
    )
    running_window = (
        Window.partitionBy(*by, SLICE)
        .orderBy(F.desc(_CARRIED), *order_by)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    return _evaluate_windows(
        df,
        carryover,
        {
            name: agg_func(name).over(running_window)
            for name, agg_func in aggregates.items()
        },
    )


def with_lookback(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    depth: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the window columns from ``build_columns``, which may read up to ``depth`` preceding rows per group.

    ``order_by`` must be unique within each ``by`` group.
    """
    payload_cols = [name for name in df.columns if name not in (*by, SLICE, *order_by)]
    slice_window = Window.partitionBy(*by, SLICE)
    rank_from_end = F.row_number().over(slice_window.orderBy(*map(F.desc, order_by)))
    tails = (
        df.withColumn("_age", rank_from_end)
        .filter(F.col("_age") <= depth)
        .groupBy(*by, SLICE)
        .agg(F.collect_list(F.struct(*order_by, *payload_cols)).alias("tail"))
    )
    # Every slice has at least one row, so looking back `depth` slices is sufficient.
    prior_slices = Window.partitionBy(*by).orderBy(SLICE).rowsBetween(-depth, -1)
    prior_rows_desc = F.sort_array(
        F.flatten(F.collect_list("tail").over(prior_slices)), asc=False
    )
    prior_tails = tails.withColumn("tail", F.slice(prior_rows_desc, 1, depth))
    carryover = prior_tails.select(*by, SLICE, F.inline("tail"))
    return _evaluate_windows(
        df, carryover, build_columns(slice_window.orderBy(*order_by))
    )


def _evaluate_windows(
    df: DataFrame, carryover: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    combined = df.withColumn(_CARRIED, F.lit(False)).unionByName(
        carryover.withColumn(_CARRIED, F.lit(True)), allowMissingColumns=True
    )
    return combined.withColumns(dict(columns)).filter(~F.col(_CARRIED)).drop(_CARRIED)


def asof_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], time_col: str, struct_col: str
) -> DataFrame:
    """Add ``struct_col`` from the latest right row with the same key at or before each left row's time.

    The struct's first field must be the right row's time; the remaining fields break ties. Unmatched
    left rows get null. Both sides are unioned and sorted together, which avoids a pairwise join.
    """
    combined = right.withColumn("_probe", F.lit(False)).unionByName(
        left.withColumn("_probe", F.lit(True)), allowMissingColumns=True
    )
    # Salt to spread a hot key and timestamp across slices: its left rows only need to follow its right rows.
    salted = combined.withColumn("_spread", F.xxhash64(*left.columns))
    sliced = assign_range_slices(salted, *by, time_col, "_probe", "_spread").drop(
        "_spread"
    )
    matched = with_running_aggregates(
        sliced, by, [time_col, "_probe"], {struct_col: F.max}
    )
    return matched.filter("_probe").select(*left.columns, struct_col)


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group. Spark pushes the limit below the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
