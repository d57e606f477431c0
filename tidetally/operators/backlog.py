"""Backlog estimates for a job with a fixed capacity per batch.

The backlog follows ``max(0, backlog + arrivals - capacity)`` from batch to batch. This recurrence has a
closed form (Lindley, 1952): the cumulative surplus of arrivals over capacity, minus the running minimum of
the surplus before each batch. Two running aggregates over the non-empty batches thus replace a simulation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.functions.numbers import floor_div, floor_to
from tidetally.functions.periods import HOUR, Timing, period_start
from tidetally.operators.ordering import SLICE, with_running_aggregates
from tidetally.storage import materialize

LOAD_PERCENTS = (25, 50, 80)


def hourly_backlog(
    messages: DataFrame,
    load_percents: Sequence[int] = LOAD_PERCENTS,
    timing: Timing = Timing(),
) -> DataFrame:
    """Return the delayed row count, maximum backlog and maximum wait for each load level and hour.

    A load of 50 means a capacity of twice the mean rows per batch, including empty batches.
    """
    start, n = F.col("start"), F.col("n")
    batches = materialize(
        messages.groupBy(period_start("ts", timing.batch).alias("start")).agg(
            F.count("*").alias("n")
        )
    )
    n_rows, first_start, last_start = (
        value or 0
        for value in batches.agg(F.sum(n), F.min(start), F.max(start)).first()
    )
    n_batches = (last_start - first_start) // timing.batch + 1
    capacities = {
        load_pct: -(-100 * n_rows // (load_pct * n_batches))
        for load_pct in load_percents
    }
    scenarios = [
        F.struct(
            F.lit(load_pct).alias("load_pct"),
            F.lit(rows_per_batch).cast("bigint").alias("capacity"),
        )
        for load_pct, rows_per_batch in capacities.items()
    ]

    sliced = batches.withColumns({SLICE: floor_to(start, HOUR), "arrived": n})
    timeline = with_running_aggregates(
        sliced, [], ["start"], {"arrived": F.sum}
    ).select("*", F.inline(F.array(*scenarios)))
    capacity = F.col("capacity")
    surplus_before = (
        F.col("arrived") - n - capacity * floor_div(start - first_start, timing.batch)
    )
    with_min_surplus = with_running_aggregates(
        timeline.withColumn("lowest", surplus_before),
        ["load_pct"],
        ["start"],
        {"lowest": F.min},
    )
    backlog = F.greatest(surplus_before + n - capacity - F.col("lowest"), F.lit(0))
    return with_min_surplus.groupBy(
        "load_pct", F.col(SLICE).alias("hour_start"), "capacity"
    ).agg(
        F.sum(n).alias("n"),
        F.sum(F.least(n, backlog)).alias("n_delayed"),
        F.max(backlog).alias("max_backlog"),
        (timing.batch * -floor_div(-F.max(backlog), capacity)).alias("max_wait_s"),
    )
