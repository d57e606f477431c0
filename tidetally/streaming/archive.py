"""Archives that deduplicate an at-least-once stream to store each record exactly once."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.functions import text
from tidetally.functions.messages import POSITION_COLUMNS
from tidetally.functions.periods import utc_day
from tidetally.storage import SharedPath
from tidetally.streaming.job import StreamJob

_PARTITION_COLUMNS = ["utc_day", "topic"]


class RecordArchive(StreamJob):
    """Archive decoded messages partitioned by UTC day and topic, skipping duplicates.

    The table itself is the deduplication state, so that state never expires and survives restarts.
    Each micro-batch is checked only against the stored rows in its own time range, so all deliveries
    of a record must have the same ``ts``; pass a Kafka stream through ``with_record_timestamp``.
    The same check makes it safe to retry a partially written micro-batch.
    """

    payload = "msg_key STRING, msg_value STRING"

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(messages, folder)
        self.table = self.folder / "table"
        self.schema = (
            f"partition_no BIGINT, msg_offset BIGINT, ts_us BIGINT, {self.payload}, "
            "utc_day DATE, topic STRING"
        )

    def payload_of(self, records: DataFrame) -> DataFrame:
        """Return the records with their key and value replaced by the ``payload`` columns."""
        return records

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ts_us = F.unix_micros("ts").alias("ts_us")
        day = utc_day("ts").alias("utc_day")
        records = batch_df.select(
            *POSITION_COLUMNS, ts_us, day, "msg_key", "msg_value"
        ).distinct()
        if self.table.names():
            time_ranges = batch_df.groupBy(day).agg(
                F.min(ts_us).alias("first"), F.max(ts_us).alias("last")
            )
            records = records.join(
                self._stored_within(time_ranges.collect()),
                list(POSITION_COLUMNS),
                "left_anti",
            )
        with self.table.workspace() as staging_dir:
            # Sort the files so that later duplicate checks can skip row groups outside their time range.
            output_df = self.payload_of(records).hint("rebalance", *_PARTITION_COLUMNS)
            output_df = output_df.sortWithinPartitions(*_PARTITION_COLUMNS, "ts_us")
            output_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(
                str(staging_dir / "new")
            )
            _move_files(staging_dir / "new", self.table, depth=len(_PARTITION_COLUMNS))

    def result(self) -> DataFrame:
        return self._read(self.table.names())

    def _stored_within(self, time_ranges: list) -> DataFrame:
        days = {
            f"utc_day={time_range.utc_day}" for time_range in time_ranges
        }.intersection(self.table.names())
        predicates = (
            F.col("ts_us").between(time_range.first, time_range.last)
            for time_range in time_ranges
        )
        return (
            self._read(sorted(days))
            .filter(reduce(operator.or_, predicates, F.lit(False)))
            .select(*POSITION_COLUMNS)
        )

    def _read(self, days: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if days:
            reader = reader.option("basePath", str(self.table))
        # An empty partition value is read back as null. Topics are never null, so restore the empty string.
        return reader.parquet(*(str(self.table / day) for day in days)).fillna(
            "", ["topic"]
        )


class DecodingArchive(RecordArchive):
    """Archive raw messages as text, flagging those that contain invalid UTF-8."""

    payload = "key_text STRING, value_text STRING, damaged BOOLEAN"

    def payload_of(self, records: DataFrame) -> DataFrame:
        key, value = F.col("msg_key"), F.col("msg_value")
        decoded_cols = {
            "key_text": text.decode(key),
            "value_text": text.decode(value),
            "damaged": text.is_damaged(key) | text.is_damaged(value),
        }
        return records.withColumns(decoded_cols).drop("msg_key", "msg_value")


def _move_files(source: SharedPath, target: SharedPath, depth: int) -> None:
    """Move the files ``depth`` directories below ``source`` to the same relative paths under ``target``."""
    for name in source.names():
        if depth:
            _move_files(source / name, (target / name).make(), depth - 1)
        else:
            (source / name).rename(target / name)
