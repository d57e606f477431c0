"""Mixing groups of documents to target sizes by entropy balancing, with built-in functions only.

Of all sampling rates that meet the targets, entropy balancing (Hainmueller, 2012) picks those nearest
to the base rates in relative entropy, word for word. They are the base rates times
``exp(sum of one multiplier per target)``, cut off at the greatest rate, and the multipliers minimise a
convex dual. Documents that agree in their groups and base rate form a cell, so the corpus is
aggregated once and the Newton iterations of ``balancing`` run over cells, which are never collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.llm.balancing import calibrate_rates
from tidetally.llm.columns import sanitize_text, word_count
from tidetally.operators.ordering import (
    SLICE,
    assign_range_slices,
    with_running_aggregates,
)
from tidetally.storage import materialize

MAX_COPIES = 2
# The first turn takes documents while they fit, and the second fills the gap with small ones.
_SAMPLING_ROUNDS = (0, 1)
# Draws are uniform 64-bit numbers, whose top 12 bits cut even the largest cell into even slices.
_SLICE_SHIFT = 52


def document_sizes(docs: DataFrame, *columns: str) -> DataFrame:
    """(doc_id, size, *columns), stored. A size is a number of words, and 0 for a null or empty text."""
    return materialize(
        docs.select("doc_id", word_count(sanitize_text()).alias("size"), *columns)
    )


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = MAX_COPIES,
) -> DataFrame:
    """(source, source_size, target): ``share`` times all words, divided among the sources by weight.

    Sources take ``weights`` in turn, in code point order with null last. A target stops at ``most``
    times its source's size, and the excess is shared out again until no target is above that.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = assign_range_slices(
        totals.withColumn("unnamed", F.col("source").isNull()), "unnamed", "source"
    )
    numbered = with_running_aggregates(
        ordered.withColumn("place", F.lit(1)),
        [],
        ["unnamed", "source"],
        {"place": F.sum},
    )
    weight = F.lit([float(w) for w in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    sources = materialize(
        numbered.select("source", "source_size", weight.alias("weight"))
    )

    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        full = weight * level >= most * size
        to_share, sharing = sources.agg(
            F.sum(share * size - F.when(full, most * size).otherwise(0)),
            F.sum(F.when(~full, weight)),
        ).first()
        if not sharing or to_share / sharing <= level:
            break
        level = to_share / sharing
    return sources.select(
        "source",
        "source_size",
        F.least(weight * level, most * size).cast("double").alias("target"),
    )


@dataclass(frozen=True)
class SamplingPlan:
    """For each cell, its rate and the draws up to which its documents get one more copy."""

    cells: DataFrame
    columns: tuple[str, ...]
    seed: int

    def with_copies(self, sizes: DataFrame) -> DataFrame:
        """The rows of (doc_id, size, the mix's columns) with their ``rate`` and whole number of ``copies``."""
        extra = reduce(or_, (_is_sampled(self.seed, turn) for turn in _SAMPLING_ROUNDS))
        copies = (
            F.when(F.col("size") > 0, F.floor("rate") + extra.cast("int"))
            .otherwise(0)
            .cast("int")
        )
        planned = sizes.withColumn("cell", F.struct(*self.columns)).join(
            self.cells, "cell"
        )
        return planned.select(*sizes.columns, "rate", copies.alias("copies"))

    def apply(self, docs: DataFrame) -> DataFrame:
        """``docs`` with all its columns, each row as often as the mix takes it."""
        sizes = docs.select(
            F.struct("*").alias("doc"),
            "doc_id",
            word_count(sanitize_text()).alias("size"),
            *self.columns,
        )
        return (
            self.with_copies(sizes)
            .select("doc", F.explode(F.array_repeat(F.lit(0), "copies")))
            .select("doc.*")
        )


def balance(
    sizes: DataFrame,
    targets: Mapping[str, DataFrame],
    base_rate: str | None = None,
    most: int = MAX_COPIES,
    seed: int = 0,
    tolerance: float = 1e-6,
    iterations: int = 100,
) -> SamplingPlan:
    """The mix of ``document_sizes`` that meets all ``targets``, with at most ``most`` copies of a document.

    ``targets`` maps a column, such as source or language, to a table of (that column, target in words).
    Null is a group like any other, and a group without a target is left free. ``base_rate`` names a
    column of prior rates with few distinct values, such as a quality tier; null counts as 1.

    Each document gets its rate rounded down or up, chosen by a hash of its id and size, so reruns
    agree and repeated rows are treated alike. A cell then misses its share by at most half of one
    document or run of repeated rows. Documents without words get no copy; no rows give no rows. Other
    columns are left as they are, whatever their names. Targets out of reach raise ``UnreachableTargets``.
    """
    columns = (*targets, *([base_rate] if base_rate else []))
    sized = sizes.select(F.struct(*columns).alias("cell"), "doc_id", "size")
    base = (
        F.coalesce(F.col(f"cell.{base_rate}").cast("double"), F.lit(1.0))
        if base_rate
        else F.lit(1.0)
    )
    cells = (
        sized.groupBy("cell")
        .agg(F.sum("size").alias("words"))
        .withColumn("tilted", base)
    )
    rate = F.least(F.round("tilted", 12), F.lit(float(most))).alias("rate")
    rates = calibrate_rates(cells, targets, most, tolerance, iterations).select(
        "cell", "words", rate
    )
    return SamplingPlan(_round_to_documents(rates, sized, seed), columns, seed)


def _sampling_hash(seed: int, turn: int) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(turn), "doc_id", "size")


def _is_sampled(seed: int, turn: int) -> Column:
    within = (F.col("size") <= F.col(f"largest_{turn}")) & (
        _sampling_hash(seed, turn) <= F.col(f"last_draw_{turn}")
    )
    return F.coalesce(within, F.lit(False))


def _round_to_documents(cells: DataFrame, sized: DataFrame, seed: int) -> DataFrame:
    """Spend the fraction of each cell's rate on whole documents, in the order of their draws."""
    cells = cells.withColumn("gap", F.col("words") * (F.col("rate") - F.floor("rate")))
    size = F.col("size")
    gap = F.col("gap")
    filled = F.col("filled")
    for turn in _SAMPLING_ROUNDS:
        # The last turn rounds to the nearest: it takes a document if half of it fits.
        fitting = 0.5 if turn == _SAMPLING_ROUNDS[-1] else 1.0
        cells = cells.withColumn(f"largest_{turn}", gap / fitting)
        waiting = sized.join(cells, "cell").filter(
            (size > 0) & (size <= F.col(f"largest_{turn}"))
        )
        for earlier in _SAMPLING_ROUNDS[:turn]:
            waiting = waiting.filter(~_is_sampled(seed, earlier))
        drawn = waiting.groupBy(
            "cell", "gap", _sampling_hash(seed, turn).alias("draw")
        ).agg(F.sum("size").alias("size"))
        sliced = drawn.withColumns(
            {SLICE: F.shiftright("draw", _SLICE_SHIFT), "filled": size}
        )
        taken = with_running_aggregates(
            sliced, ["cell"], ["draw"], {"filled": F.sum}
        ).filter(filled - (1 - fitting) * size <= gap)
        last = taken.groupBy("cell").agg(
            F.max("draw").alias(f"last_draw_{turn}"), F.max("filled").alias("filled")
        )
        spent = cells.join(last, "cell", "left").withColumn(
            "gap", gap - F.coalesce(filled, F.lit(0))
        )
        cells = materialize(spent.drop("filled"))
    return cells.drop("words", "gap")
