"""Streaming jobs that incrementally maintain an aggregate table."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.functions.numbers import floor_div
from tidetally.functions.periods import DAY
from tidetally.sinks.merged_table import Combine, MergedTable
from tidetally.streaming.job import StreamJob


class IncrementalAggregationJob(StreamJob):
    """Base class for jobs that aggregate each micro-batch and merge the result into a table.

    ``summarise`` produces partial aggregates matching ``schema``, and ``combine`` merges them in.
    The merge is order-independent, so micro-batch boundaries, arrival order and restarts do not affect
    the result. ``time`` names a key column in epoch seconds, used to partition the table by day.
    """

    schema: str

    def __init__(
        self, source: DataFrame, folder: str, combine: Combine, time: str | None = None
    ):
        super().__init__(source, folder)
        self.time = time
        day = floor_div(F.col(time), DAY) if time else None
        self.table = MergedTable(self.folder / "table", self.schema, combine, day)

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Return the micro-batch's partial aggregates to merge into the table."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(self.summarise(batch_df), batch_id)
        self.publish(batch_df, batch_id)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update outputs derived from the table after the micro-batch has been merged."""
        return

    def result(self) -> DataFrame:
        """Return the job's result as of the last processed micro-batch."""
        return self.table.read()

    def stored_at(self, batch_df: DataFrame, time: Column, batch_id: int) -> DataFrame:
        """Return the stored rows whose time key matches a value of ``time`` in the micro-batch."""
        if batch_id == 0:
            return self.table.read()
        time_col = F.col(self.time)
        keys_df = batch_df.select(time.alias(self.time)).distinct()
        day_bounds = (
            keys_df.groupBy(self.table.bucket.alias("day"))
            .agg(F.min(time_col), F.max(time_col))
            .collect()
        )
        if not day_bounds:
            return self.table.read([])
        # The range filter lets the scan skip files and row groups; the semi join then selects the exact keys.
        in_range = time_col.between(
            min(first for _, first, _ in day_bounds),
            max(last for _, _, last in day_bounds),
        )
        return (
            self.table.read({row.day for row in day_bounds})
            .filter(in_range)
            .join(keys_df, self.time, "left_semi")
        )
