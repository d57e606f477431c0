"""Newton's method on the dual of entropy balancing, for any number of cells and constraints.

Each group with a target has one Lagrange multiplier. The dual's gradient is a group's sampled word count
minus its target, and its Hessian holds the sampled words two groups share in cells below the rate cap.
Groups of the same column are disjoint, so the highest-cardinality column forms a diagonal block, which is
eliminated in Spark. The remaining Schur complement over the other groups is small and is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.storage import materialize

# Maximum number of groups solved on the driver. The remaining, smaller groups take a Jacobi (diagonal-only) step.
MAX_COUPLED_GROUPS = 1_000

# Fraction of the gradient's magnitude added to the diagonal. It bounds the step and vanishes at the solution.
_DAMPING = 0.25
_STEP_LENGTHS = (2.0, 1.4, 1.0, 0.7, 0.5, 0.25, 2.0**-4, 2.0**-8)


class InfeasibleTargetsError(ValueError):
    """Raised when the targets conflict or require more upsampling than is allowed."""


def calibrate_rates(
    cells: DataFrame,
    targets: Mapping[str, DataFrame],
    most: float,
    tolerance: float,
    iterations: int,
) -> DataFrame:
    """Return (cell, words, tilted) with the base sampling rates in ``tilted`` calibrated to meet ``targets``.

    ``cell`` is a struct with one field per key of ``targets``. Each target DataFrame has that key column
    and a ``target`` column. Rates are capped at ``most`` when evaluated against the targets.
    """
    by_cardinality = (
        sorted(targets, key=lambda column: -targets[column].count())
        if len(targets) > 1
        else list(targets)
    )
    keyed_targets = (
        targets[column].select(
            _group_key(column, F.col(column)),
            "target",
            F.lit(rank == 0).alias("is_wide"),
        )
        for rank, column in enumerate(by_cardinality)
    )
    group_targets = materialize(
        reduce(DataFrame.union, keyed_targets).filter(F.col("target").isNotNull())
    )
    grouped = cells.withColumn(
        "groups",
        F.array(
            *(_group_key(column, F.col("cell")[column]) for column in by_cardinality)
        ),
    )
    zero_target_steps = group_targets.filter(F.col("target") <= 0).select(
        "group", F.lit(float("-inf")).alias("step")
    )
    cells = materialize(_with_steps(grouped, zero_target_steps))
    step_length = 1.0

    for _ in range(iterations + 1):
        cells = cells.withColumn(
            "tilted", F.col("tilted") * F.exp(step_length * F.col("step"))
        ).drop("step")
        groups = materialize(_derivatives(cells, group_targets, most))
        if groups.filter(
            F.abs("gradient") > tolerance * F.greatest("target", F.lit(1.0))
        ).isEmpty():
            return cells.drop("groups")
        steps = (
            _newton_steps(cells, groups, most)
            if len(targets) > 1
            else _jacobi_steps(groups)
        )
        cells = materialize(_with_steps(cells, steps))
        step_length = _line_search(cells, steps, most)
    raise InfeasibleTargetsError(
        f"the targets were not met within {iterations} iterations"
    )


def _group_key(column: str, value: Column) -> Column:
    """Build a null-safe join key from a column's name and value, unique across columns."""
    return F.to_json(
        F.struct(value.cast("string").alias(column)), {"ignoreNullFields": "false"}
    ).alias("group")


def _curvature(most: float) -> Column:
    return F.sum(
        F.when(F.col("tilted") < most, F.col("words") * F.col("tilted")).otherwise(0.0)
    )


def _derivatives(cells: DataFrame, group_targets: DataFrame, most: float) -> DataFrame:
    sums = (
        cells.withColumn("group", F.explode("groups"))
        .groupBy("group")
        .agg(
            F.sum(F.col("words") * F.least("tilted", F.lit(most))).alias("taken"),
            _curvature(most).alias("curvature"),
        )
    )
    gradient = F.col("taken") - F.col("target")
    diagonal = F.col("curvature") + _DAMPING * F.abs(gradient)
    return (
        sums.join(group_targets, "group")
        .withColumns({"gradient": gradient, "diagonal": diagonal})
        .filter(diagonal > 0)
    )


def _jacobi_steps(groups: DataFrame, coupling: Column | float = 0.0) -> DataFrame:
    """Return (group, gradient, step), solving each row of the Newton system given its off-diagonal ``coupling``."""
    return groups.select(
        "group",
        "gradient",
        (-(F.col("gradient") + coupling) / F.col("diagonal")).alias("step"),
    )


def _newton_steps(cells: DataFrame, groups: DataFrame, most: float) -> DataFrame:
    coupled = (
        groups.filter(~F.col("is_wide"))
        .orderBy(F.desc("diagonal"), "group")
        .limit(MAX_COUPLED_GROUPS)
        .collect()
    )
    if not coupled:
        return _jacobi_steps(groups)
    coupled_keys = F.lit([row.group for row in coupled])
    n = len(coupled)

    def get_index(group: Column) -> Column:
        return (F.array_position(coupled_keys, group) - 1).cast("int")

    indices = F.array_remove(F.transform("groups", lambda group: get_index(group)), -1)
    members = cells.withColumn("numbers", indices).withColumn("i", F.explode("numbers"))
    coupled_pairs = members.withColumn("j", F.explode("numbers")).filter(
        F.col("i") != F.col("j")
    )
    cross_terms = members.groupBy(F.col("groups")[0].alias("group"), "i").agg(
        _curvature(most).alias("shared")
    )
    cross_terms_by_group = cross_terms.groupBy("group").agg(
        F.collect_list(F.struct("i", "shared")).alias("shares")
    )
    group_terms = materialize(groups.join(cross_terms_by_group, "group", "left"))

    # Column n of the augmented matrix is the right-hand side.
    augmented_row = F.array_append(
        "shares", F.struct(F.lit(n).alias("i"), F.col("gradient").alias("shared"))
    )
    eliminated = group_terms.select(
        "*", F.inline(augmented_row).alias("j", "other")
    ).select("*", F.inline("shares"))
    schur_term = F.sum(-F.col("shared") * F.col("other") / F.col("diagonal"))
    entries = (
        coupled_pairs.groupBy("i", "j")
        .agg(_curvature(most))
        .union(eliminated.groupBy("i", "j").agg(schur_term))
    )
    i, j, values = (column.to_numpy() for column in entries.toArrow().columns)
    diagonal = np.array([row.diagonal for row in coupled])
    system = np.column_stack([np.diag(diagonal), [row.gradient for row in coupled]])
    np.add.at(system, (i, j), values)
    system /= diagonal[:, None]
    solution = F.lit(np.linalg.lstsq(system[:, :n], -system[:, n])[0].tolist())

    coupling = F.aggregate(
        "shares",
        F.lit(0.0),
        lambda acc, term: acc + term["shared"] * solution[term["i"]],
    )
    steps = _jacobi_steps(group_terms, F.coalesce(coupling, F.lit(0.0)))
    return steps.withColumn(
        "step", F.coalesce(F.get(solution, get_index(F.col("group"))), "step")
    )


def _with_steps(cells: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``step`` to each cell by summing the steps of its groups."""
    members = cells.withColumn("group", F.explode("groups")).join(
        steps.select("group", "step"), "group", "left"
    )
    return members.groupBy(*cells.columns).agg(
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("step")
    )


def _line_search(cells: DataFrame, steps: DataFrame, most: float) -> float:
    """Return the candidate step length that minimises the dual objective.

    The change is computed as a linear term plus per-cell remainders to preserve precision when it is tiny.
    """
    slope = steps.agg(F.sum(F.col("gradient") * F.col("step"))).scalar()
    rate = F.least("tilted", F.lit(most))
    log_headroom = F.log(F.try_divide(F.lit(most), "tilted"))

    def objective_change(step_length: float) -> Column:
        delta = step_length * F.col("step")
        capped_delta = F.least(delta, log_headroom) - F.least(F.lit(0.0), log_headroom)
        remainder = rate * (F.expm1(capped_delta) - delta) + most * (
            delta - capped_delta
        )
        return F.sum(F.col("words") * remainder) + step_length * slope

    changes = cells.agg(*map(objective_change, _STEP_LENGTHS)).first()
    return min(zip(changes, _STEP_LENGTHS, strict=True))[1]
