"""A Parquet table into which numbered increments are merged exactly once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tidetally.storage import SharedPath, cached

# Aggregates rows into the table's schema. The result must not depend on input batching or order.
Combine = Callable[[DataFrame], DataFrame]


def combine_by_keys(*keys: str, **measures: Callable[[str], Column]) -> Combine:
    """Return a ``Combine`` that groups by ``keys`` and applies each measure's aggregate function."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    return lambda rows: rows.groupBy(*keys).agg(*agg_exprs)


class Part(NamedTuple):
    """A folder containing one bucket's merged increments ``first`` through ``last``."""

    bucket: int
    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> Part:
        return cls(*map(int, name.split("_")[1::2]))

    @property
    def name(self) -> str:
        return f"bucket_{self.bucket}_from_{self.first}_to_{self.last}"


class MergedTable:
    """A log-structured table that merges increments without rewriting its full history each time.

    Rows are partitioned by ``bucket``, usually the day, and an increment affects only its own
    buckets. Within a bucket, it is compacted with the most recent parts as long as each spans no more
    increments than the merged result so far. After n increments, a bucket has about log n parts
    and each row has been rewritten about log n times. The remaining parts are merged on read.

    Each part is committed with a single rename, and its name records its increment range. Replaying an
    increment after a crash is therefore idempotent: only the buckets that are missing it are updated.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str,
        combine: Combine,
        bucket: Column | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.combine = combine
        self.bucket = bucket
        self._own: set[Part] = set()

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given buckets, or of all buckets by default."""
        selected = [
            parts
            for bucket, parts in self._parts().items()
            if buckets is None or bucket in buckets
        ]
        compacted = [parts[0] for parts in selected if len(parts) == 1]
        if len(compacted) == len(selected):
            return self._scan(compacted)
        combined = self.combine(
            self._scan(part for parts in selected if len(parts) > 1 for part in parts)
        )
        return combined.unionByName(self._scan(compacted)) if compacted else combined

    def buckets(self) -> list[int]:
        """Return the non-empty buckets in ascending order."""
        return sorted(self._parts())

    def merge(
        self, increment: DataFrame, seq_no: int, buckets: Collection[int] | None = None
    ) -> None:
        """Merge an increment with an increasing ``seq_no``. Passing its ``buckets`` avoids an extra scan."""
        parts = self._parts()
        if self.bucket is None or not parts:
            buckets = [0]
        if buckets is not None:
            self._merge_with(
                increment,
                seq_no,
                {b: _select_parts_to_compact(parts[b], seq_no) for b in buckets},
            )
            return
        with cached(increment):
            self.merge(
                increment,
                seq_no,
                [
                    bucket
                    for (bucket,) in increment.select(self.bucket).distinct().collect()
                ],
            )

    def replace(self, rows: DataFrame, seq_no: int) -> None:
        """Overwrite an unbucketed table with ``rows``."""
        self._store(rows, seq_no, {0: 0})

    def _merge_with(
        self,
        increment: DataFrame,
        seq_no: int,
        parts_to_compact: Mapping[int, list[Part]],
    ) -> None:
        if existing_parts := [
            part for parts in parts_to_compact.values() for part in parts
        ]:
            increment = self._scan(existing_parts).unionByName(
                increment, allowMissingColumns=True
            )
        first_seq_nos = {
            bucket: parts[0].first
            for bucket, parts in parts_to_compact.items()
            if parts
        }
        self._store(self.combine(increment), seq_no, first_seq_nos)

    def _store(
        self, rows: DataFrame, seq_no: int, first_seq_nos: Mapping[int, int]
    ) -> None:
        """Write each bucket's rows as a part spanning its ``first_seq_nos`` entry through ``seq_no``."""
        parts = self._parts()
        # Delete this run's parts that an earlier increment superseded; their readers have had time to finish.
        for part in self._own.difference(*parts.values()):
            (self.folder / part.name).remove()
            self._own.remove(part)
        with self.folder.workspace() as work_dir:
            # Rebalance so that a small bucket is written as one file and a large one is split across tasks.
            if self.bucket is None:
                rows.hint("rebalance").write.parquet(str(work_dir / "bucket=0"))
            else:
                bucketed = rows.withColumn("bucket", self.bucket).hint(
                    "rebalance", "bucket"
                )
                bucketed.write.partitionBy("bucket").parquet(
                    str(work_dir), mode="append"
                )
            for bucket in work_dir.numbers("bucket"):
                if all(part.last < seq_no for part in parts[bucket]):
                    part = Part(bucket, first_seq_nos.get(bucket, seq_no), seq_no)
                    (work_dir / f"bucket={bucket}").rename(self.folder / part.name)
                    self._own.add(part)

    def _parts(self) -> defaultdict[int, list[Part]]:
        """Return each bucket's parts, oldest first, excluding superseded parts."""
        parts = defaultdict(list)
        for part in sorted(
            map(Part.named, self.folder.names()), key=lambda p: (p.first, -p.last)
        ):
            if not parts[part.bucket] or parts[part.bucket][-1].last < part.last:
                parts[part.bucket].append(part)
        return parts

    def _scan(self, parts: Iterable[Part]) -> DataFrame:
        paths = (str(self.folder / part.name) for part in parts)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)


def _select_parts_to_compact(parts: list[Part], seq_no: int) -> list[Part]:
    """Return the most recent parts to compact with increment ``seq_no``, oldest first."""
    selected, first_seq_no = [], seq_no
    for part in reversed(parts):
        if part.last - part.first > seq_no - first_seq_no:
            break
        selected.insert(0, part)
        first_seq_no = part.first
    return selected
