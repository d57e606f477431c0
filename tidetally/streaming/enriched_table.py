"""A consumer of the enrichment's output topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.functions.messages import POSITION_COLUMNS
from tidetally.functions.numbers import floor_div
from tidetally.operators.enriched_text import FIELDS, parse_enriched
from tidetally.sinks.merged_table import MergedTable, combine_by_keys
from tidetally.sinks.tables import ReleaseTable
from tidetally.storage import materialize
from tidetally.streaming.job import JobIdentity, StreamJob

_POSITION_SCHEMA = "topic STRING, partition_no BIGINT, msg_offset BIGINT"
_PARSED_FIELDS = "msg_key: STRING, reading: INT, avg_value: BIGINT, n_hosts: BIGINT, batch_rows: BIGINT, host_rows: BIGINT"


class EnrichedTable(StreamJob):
    """Parse a stream of (*position, text) into a typed table, deduplicated by source position.

    Records with malformed text or a missing position are routed to ``malformed`` without failing the job.
    The table is bucketed into offset ranges of size ``bucket_offsets``, and each micro-batch rewrites
    only the buckets it touches.
    """

    state_format = 2
    shaped_by = ("bucket_offsets",)

    def __init__(self, messages: DataFrame, folder: str, bucket_offsets: int = 1 << 24):
        super().__init__(messages, folder)
        self.identity = JobIdentity.of(self.spark, folder)
        self.bucket_offsets = bucket_offsets
        self.table = MergedTable(
            self.folder / "table",
            f"{_POSITION_SCHEMA}, fields STRUCT<{_PARSED_FIELDS}>",
            combine_by_keys(*POSITION_COLUMNS, fields=F.max),
            floor_div(F.col("msg_offset"), bucket_offsets),
        )
        self.rejects = ReleaseTable(self.folder / "malformed")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("well_formed")
        for col_name in POSITION_COLUMNS:
            is_valid &= F.col(col_name).isNotNull()
        # Parse the large text column once and keep the raw text only for rejected records.
        projected_df = parse_enriched(batch_df).select(
            *POSITION_COLUMNS,
            F.when(is_valid, F.struct(*FIELDS)).alias("fields"),
            F.when(~is_valid, F.col("text")).alias("text"),
        )
        with self.folder.workspace() as work_dir:
            parsed_df = materialize(projected_df, work_dir / "parsed")
            self.table.merge(
                parsed_df.filter(F.col("fields").isNotNull()).drop("text"), batch_id
            )
            if not (
                rejected_df := parsed_df.filter(F.col("fields").isNull()).drop("fields")
            ).isEmpty():
                self.rejects.append(rejected_df, self.identity.release(batch_id))

    def result(self) -> DataFrame:
        return self.table.read().select(*POSITION_COLUMNS, "fields.*")

    def malformed(self) -> DataFrame:
        return self.rejects.read(f"{_POSITION_SCHEMA}, text STRING")
