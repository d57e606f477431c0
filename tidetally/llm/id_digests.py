"""Checksums for groups of ids that may be too large to collect into one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.functions.numbers import floor_div

_RUN_IDS = 4_096


def id_list_digests(members: DataFrame, group: str, id_column: str) -> DataFrame:
    """Return (``group``, sha256): the hex digest of each group's ascending, comma-separated ``id_column`` values.

    The ids are sorted and concatenated into runs in parallel. Hashing is sequential, so it consumes the runs in order.
    """
    ids = members.select(group, id_column).toDF("owner", "id")
    sorted_ids = ids.repartitionByRange("owner", "id").sortWithinPartitions(
        "owner", "id"
    )
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("id")).cast("array<string>"), ","
    )
    indexed_ids = sorted_ids.withColumn("place", F.monotonically_increasing_id())
    runs = indexed_ids.groupBy("owner", floor_div(F.col("place"), _RUN_IDS))
    encoded_runs = runs.agg(
        F.min("id").alias("first"), ids_csv.cast("binary").alias("ids")
    )
    sorted_runs = (
        encoded_runs.repartition("owner")
        .sortWithinPartitions("owner", "first")
        .select("owner", "ids")
    )
    schema = f"owner {ids.schema['owner'].dataType.simpleString()}, sha256 STRING"
    return sorted_runs.mapInArrow(_hash_runs, schema).toDF(group, "sha256")


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        for key, runs in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("owner"),
        ):
            digest = hashlib.sha256(next(runs)["ids"])
            for run in runs:
                digest.update(b"," + run["ids"])
            yield {"owner": key, "sha256": digest.hexdigest()}

    return (
        pa.RecordBatch.from_pylist(rows) for rows in batched(iter_digests(), _RUN_IDS)
    )
