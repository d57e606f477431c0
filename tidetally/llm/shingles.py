"""Word shingle sets for documents, and assignment of documents to connected components of those sets.

Text is split on ASCII whitespace with A-Z lowercased, and each shingle is identified by a 64-bit hash.
Documents with identical sets share one graph node, so duplicates add no downstream work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.llm.arrays import (
    Ragged,
    dictionary_encode_words,
    hash_bytes,
    split_batches,
    drop_consecutive_duplicates,
    window_hashes,
)
from tidetally.operators.salting import join_salted
from tidetally.storage import broadcast_if_few, materialize

CHUNK_BYTES = 4 << 20


def compute_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes. Non-empty texts under ``width`` words yield one shingle."""
    words, vocabulary = dictionary_encode_words(pc.ascii_lower(texts))
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    hashes = np.insert(
        hash_bytes(vocabulary.to_pylist())[words.values],
        np.repeat(words.offsets[1:], padding),
        0,
    )
    padded = Ragged.of_lengths(hashes, words.lengths + padding)
    shingles = Ragged.of_lengths(
        window_hashes(padded, width)[1], np.maximum(padded.lengths - width + 1, 0)
    )
    for row in shingles.rows():
        row.sort()
    return drop_consecutive_duplicates(shingles, shingles.values)


def compute_digests(sets: Ragged) -> pa.Array:
    """Return a 128-bit digest of each set. Identical sets have identical digests."""
    return pa.array([xxhash.xxh3_128_digest(row) for row in sets.rows()], pa.binary())


def build_node_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute and materialize (node, n_shingles, shingles) from (node, text) rows."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            sets = compute_shingle_sets(batch["text"], width)
            signed_hashes = Ragged(sets.values.view(np.int64), sets.offsets).as_lists()
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": sets.lengths,
                    "shingles": signed_hashes,
                }
            )

    return materialize(
        texts.mapInArrow(
            shingle_batches, "node BIGINT, n_shingles BIGINT, shingles ARRAY<BIGINT>"
        )
    )


@dataclass(frozen=True)
class Nodes:
    """Materialized (key, n_shingles, digest, node, ...) rows, plus one row per distinct shingle set."""

    rows: DataFrame
    distinct: DataFrame

    @classmethod
    def of(cls, sketches: DataFrame) -> Nodes:
        rows = materialize(sketches.withColumn("node", F.monotonically_increasing_id()))
        by_digest = rows.filter(F.col("n_shingles") > 0).groupBy("digest")
        min_ids = F.min("node").alias("node"), F.min("key.doc_id").alias("least_id")
        return cls(
            rows, materialize(by_digest.agg(*min_ids, F.count("*").alias("copies")))
        )

    def originals(self) -> DataFrame:
        """Return one representative row per non-empty shingle set."""
        excluded = materialize(
            self.rows.select("node").join(self.distinct, "node", "left_anti")
        )
        return self.rows.join(broadcast_if_few(excluded), "node", "left_anti")

    def in_classes(self, components: DataFrame) -> DataFrame:
        """Return (key, n_shingles, component_id) for every row, given (node, component) for linked representatives."""
        labelled = self.distinct.join(components, "node", "left")
        duplicates = labelled.filter(
            F.col("component").isNotNull() | (F.col("copies") > 1)
        )
        sets = materialize(
            duplicates.withColumn("component", F.coalesce("component", "node"))
        )
        clusters = materialize(
            sets.groupBy("component").agg(
                F.min("least_id").alias("name"), F.count("*").alias("n")
            )
        )
        labels = join_salted(sets, clusters, ["component"], "n", ["digest"]).select(
            "digest", "copies", "name"
        )
        labelled_rows = join_salted(
            self.rows.select("key", "n_shingles", "digest"),
            materialize(labels),
            ["digest"],
            "copies",
            ["key"],
            "left",
        )
        return labelled_rows.select(
            "key", "n_shingles", F.coalesce("name", "key.doc_id").alias("component_id")
        )
