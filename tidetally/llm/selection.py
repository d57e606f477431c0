"""Distributed selection of the k-th smallest row without a global sort, using a weighted median of medians.

Each task reports the median and count of its remaining candidate rows. The median of those medians,
weighted by row count, has at least a quarter of the rows on either side of it (Saukas and Song, 1998).
Each pass therefore eliminates at least a quarter of the candidates, regardless of partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.storage import materialize

Key = tuple[int, ...]

# Partitions with more rows than this are summarized in multiple chunks.
_CHUNK_ROWS = 1 << 20
# Rematerialize the candidates once the ratio of scanned rows to candidate rows reaches this threshold.
_WASTE = 256


def kth_smallest(keys_df: DataFrame, k: int) -> Key:
    """Return the ``k``-th smallest row (1-based), ordering by all columns.

    The input must be materialized and contain only non-null 64-bit integers.
    """
    schema = "side INT, n BIGINT, median ARRAY<BIGINT>"
    candidates_df = keys_df
    pivot = None
    n_materialized = None
    while True:
        stats = candidates_df.mapInArrow(
            partial(_compute_medians, pivot), schema
        ).collect()
        below, equal, above = (
            [(tuple(row.median), row.n) for row in stats if row.side == side]
            for side in range(3)
        )
        n_below, n_equal, n_above = (
            sum(n for _, n in side) for side in (below, equal, above)
        )
        if pivot is None:
            if not 0 < k <= n_above:
                raise ValueError(f"there is no row number {k} among {n_above}")
            remaining, n_materialized = above, n_above
        elif k <= n_below:
            remaining, candidates_df = below, candidates_df.filter(
                precedes_key(keys_df.columns, pivot)
            )
        elif k <= n_below + n_equal:
            return pivot
        else:
            remaining, candidates_df = above, candidates_df.filter(
                ~precedes_key(keys_df.columns, pivot, or_equal=True)
            )
            k -= n_below + n_equal
        n_remaining = sum(n for _, n in remaining)
        if n_remaining * _WASTE <= n_materialized:
            candidates_df = materialize(candidates_df.hint("rebalance"))
            n_materialized = n_remaining
        pivot = weighted_median(remaining)


def precedes_key(columns: list[str], key: Key, or_equal: bool = False) -> Column:
    """Build a predicate for rows that sort before ``key``, expanded per column to allow row group pruning."""
    predicate = F.lit(or_equal)
    for name, value in reversed(list(zip(columns, key, strict=True))):
        predicate = (F.col(name) < value) | ((F.col(name) == value) & predicate)
    return predicate


def weighted_median(weighted: Iterable[tuple[Key, int]]) -> Key:
    """Return the first key, in sort order, whose cumulative weight reaches half of the total."""
    keys, weights = zip(*sorted(weighted), strict=True)
    return keys[bisect_left(list(accumulate(weights)), (sum(weights) + 1) // 2)]


def _compute_medians(
    pivot: Key | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the count and median of each chunk's rows below, equal to and above the pivot.

    If there is no pivot, all rows count as above.
    """
    for chunk in _rebatch(batches):
        columns = np.stack([column.to_numpy() for column in chunk.columns])
        rows = columns.T[np.lexsort(columns[::-1])]
        split_indices = [
            find(rows, pivot, key=tuple) if pivot else 0
            for find in (bisect_left, bisect_right)
        ]
        sides = [
            (side, side_rows)
            for side, side_rows in enumerate(np.split(rows, split_indices))
            if len(side_rows)
        ]
        yield pa.record_batch(
            {
                "side": pa.array([side for side, _ in sides], pa.int32()),
                "n": [len(side_rows) for _, side_rows in sides],
                "median": [side_rows[len(side_rows) // 2] for _, side_rows in sides],
            }
        )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _CHUNK_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)
