"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidetally.functions.numbers import floor_div


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bin_bits: int = 16,
) -> DataFrame:
    """Compute the named nearest-rank ``percentiles`` of ``value_col`` for each group.

    Nulls are ignored, and ``n`` is the non-null count. The integer values are counted in bins of width
    ``2 ** bin_bits``. Cumulative bin counts locate the bin containing each target rank, and only that
    bin's distinct values are sorted. Per group, a task handles at most its bin counts or one bin's values.
    """
    non_null = df.filter(F.col(value_col).isNotNull())
    histogram = (
        non_null.groupBy(*by, value_col)
        .count()
        .withColumn("bin", F.shiftright(value_col, bin_bits))
    )
    group_window = Window.partitionBy(*by)
    bins = (
        histogram.groupBy(*by, "bin")
        .agg(F.sum("count").alias("in_bin"))
        .withColumns(
            {
                "n": F.sum("in_bin").over(group_window),
                "through": F.sum("in_bin").over(group_window.orderBy("bin")),
            }
        )
    )
    prior_count = F.col("through") - F.col("in_bin")
    ranks = {
        name: -floor_div(-F.col("n") * percentile, 100) - prior_count
        for name, percentile in percentiles.items()
    }
    ranks_in_bin = {
        f"_rank_{name}": F.when(rank.between(1, F.col("in_bin")), rank)
        for name, rank in ranks.items()
    }
    target_bins = bins.select(
        *by, "bin", "n", *(rank.alias(name) for name, rank in ranks_in_bin.items())
    )
    target_bins = target_bins.filter(F.coalesce(*ranks_in_bin).isNotNull())

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*by, "bin").orderBy(value_col)
    )
    candidates = histogram.join(target_bins, [*by, "bin"]).withColumn(
        "reached", cumulative_count
    )
    quantile_exprs = [
        F.min(
            F.when(F.col("reached") >= F.col(f"_rank_{name}"), F.col(value_col))
        ).alias(name)
        for name in percentiles
    ]
    return candidates.groupBy(*by).agg(F.max("n").alias("n"), *quantile_exprs)
