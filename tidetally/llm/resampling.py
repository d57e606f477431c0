"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Unigrams and bigrams are hashed into buckets. A bucket's gain is the log ratio of its frequency in the
target to its frequency in the corpus, and a document's weight is the mean gain of its features, looked
up in a single array. Adding Gumbel noise and taking the top k scores samples without replacement. The
cutoff is found with a selection algorithm, so only the sampled rows are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.llm.arrays import Ragged, dictionary_encode_words, split_batches
from tidetally.llm.columns import KEY_TYPE, document_key, sanitize_text
from tidetally.llm.selection import precedes_key, kth_smallest
from tidetally.operators.ordering import (
    SLICE,
    assign_range_slices,
    with_running_aggregates,
)
from tidetally.storage import materialize

# Fixed-point scale: gains, weights and scores are natural logarithms stored as integers in units of 1 / SCALE.
SCALE = 1_000

_CHUNK_BYTES = 4 << 20
# Byte translation table: lowercases A-Z, keeps other alphanumeric and non-ASCII bytes, and maps the rest to spaces.
_WORD_BYTES = np.frombuffer(
    bytes(b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)
_SORT_COLUMNS = ["by_score", "by_id", "by_text", "by_row"]


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling ``percent`` (rounded down) of the documents with at least ``least_words`` words."""

    percent: int = 25
    least_words: int = 20
    buckets: int = 10_000
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100 or self.buckets <= 0:
            raise ValueError(
                f"expected a percentage and a positive number of buckets: {self}"
            )


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Score each (doc_id, text) row against the ``target`` texts and return (key, n_features, weight, score, rank).

    ``key.doc_id`` is the document ID. ``rank`` numbers the sampled documents from 1 by descending score,
    breaking ties by ascending ID, and is null for the rest. Words are runs of ASCII alphanumeric and non-ASCII
    characters. Null and empty texts have no features and a weight of 0; long texts are never truncated.
    A null ID is sampled as if it were an empty string and sorts last in ties. Duplicate rows count separately
    and get consecutive ranks. An empty target favours features that are rare in the corpus. Extra columns are
    ignored regardless of name. Empty input yields an empty result.
    """
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    gains = compute_log_ratios(
        count_bucket_features(docs, config.buckets),
        count_bucket_features(target, config.buckets),
    )
    schema = f"key {KEY_TYPE}, n_words BIGINT, n_features BIGINT, weight BIGINT"
    weighted = texts.mapInArrow(partial(_compute_weights, gains), schema).withColumn(
        "score", F.col("weight") + _gumbel_noise(config.seed)
    )

    doc_id = F.col("key.doc_id")
    score_key = doc_id.isNull().cast("bigint") - 2 * F.col("score")
    sort_keys = (
        score_key,
        F.coalesce(doc_id, F.lit(0)),
        F.col("key.text_hash"),
        F.monotonically_increasing_id(),
    )
    scored = materialize(
        weighted.withColumns(dict(zip(_SORT_COLUMNS, sort_keys, strict=True)))
    )

    is_eligible = F.col("n_words") >= config.least_words
    candidates = scored.filter(is_eligible).select(*_SORT_COLUMNS)
    is_sampled = F.lit(False)
    if sample_size := config.percent * candidates.count() // 100:
        is_sampled = is_eligible & precedes_key(
            _SORT_COLUMNS, kth_smallest(candidates, sample_size), or_equal=True
        )
    sampled = assign_range_slices(scored.filter(is_sampled), *_SORT_COLUMNS).withColumn(
        "rank", F.lit(1)
    )
    ranked = with_running_aggregates(sampled, [], _SORT_COLUMNS, {"rank": F.sum}).drop(
        SLICE
    )
    all_docs = ranked.unionByName(scored.filter(~is_sampled), allowMissingColumns=True)
    return all_docs.select("key", "n_features", "weight", "score", "rank")


def filter_sampled(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows selected by ``resample``, with all their columns. Duplicates are kept or dropped together."""
    sampled_keys = materialize(
        resample(docs, target, config)
        .filter(F.col("rank").isNotNull())
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), document_key().alias("key"))
    return keyed_docs.join(sampled_keys, "key", "left_semi").select("doc.*")


def count_bucket_features(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the features of the ``text`` column per hash bucket. Each task emits at most one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            for features in feature_buckets(batch["text"], n_buckets):
                totals += np.bincount(features.values, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = texts.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket BIGINT, n BIGINT"
    )
    sparse_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[sparse_counts["bucket"].to_numpy()] = sparse_counts["n"].to_numpy()
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus frequency, with add-one smoothing."""
    smoothed_corpus = corpus_counts + 1.0
    smoothed_target = target_counts + 1.0
    ratios = (
        smoothed_target
        * smoothed_corpus.sum()
        / (smoothed_corpus * smoothed_target.sum())
    )
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios.tolist()])


def feature_buckets(texts: pa.Array, n_buckets: int) -> tuple[Ragged, Ragged]:
    """Hash each text's unigrams and space-joined bigrams into buckets, using CRC-32 modulo ``n_buckets``.

    Only distinct words are checksummed. A bigram's checksum is derived from the checksums of its words.
    """
    data, offsets = Ragged.of_bytes(texts)
    words, vocabulary = dictionary_encode_words(
        Ragged(_WORD_BYTES.take(data), offsets).as_binary()
    )
    checksums = np.fromiter(map(zlib.crc32, vocabulary.to_pylist()), np.uint32)
    sizes, size_indices = np.unique(
        np.append(Ragged.of_bytes(vocabulary).lengths, 1), return_inverse=True
    )
    tables = np.stack([_crc_shift_table(size) for size in sizes.tolist()])
    checksums_with_space = _shift_checksums(
        checksums, tables, size_indices[-1:]
    ) ^ np.uint32(zlib.crc32(b" "))

    row_indices = words.owners()
    is_same_row = row_indices[1:] == row_indices[:-1]
    first = words.values[:-1][is_same_row]
    second = words.values[1:][is_same_row]
    bigrams = _shift_checksums(
        checksums_with_space.take(first), tables, size_indices.take(second)
    ) ^ checksums.take(second)
    unigrams = Ragged((checksums % n_buckets).take(words.values), words.offsets)
    return unigrams, Ragged.of_lengths(
        bigrams % n_buckets, np.maximum(words.lengths - 1, 0)
    )


def _crc_shift_table(n_bytes: int) -> np.ndarray:
    """Build a lookup table of each checksum byte's contribution to the CRC after ``n_bytes`` more bytes."""
    zeros = bytes(n_bytes)
    basis = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
    ) ^ np.uint32(zlib.crc32(zeros))
    is_set = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    return np.bitwise_xor.reduce(basis.reshape(4, 1, 8) * is_set, axis=2)


def _shift_checksums(
    checksums: np.ndarray, tables: np.ndarray, table_indices: np.ndarray
) -> np.ndarray:
    checksum_bytes = checksums.astype("<u4").view(np.uint8).reshape(-1, 4)
    table_offsets = 1024 * table_indices
    shifted = np.zeros(len(checksums), np.uint32)
    for byte_index in range(4):
        shifted ^= tables.ravel()[256 * byte_index :].take(
            table_offsets + checksum_bytes[:, byte_index]
        )
    return shifted


def _compute_weights(
    gains: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        unigrams, bigrams = feature_buckets(batch["text"], len(gains))
        sums = (
            np.diff(np.append(0, gains.take(ngrams.values).cumsum())[ngrams.offsets])
            for ngrams in (unigrams, bigrams)
        )
        n_features = unigrams.lengths + bigrams.lengths
        columns = [
            batch["key"],
            unigrams.lengths,
            n_features,
            sum(sums) // np.maximum(n_features, 1),
        ]
        yield pa.record_batch(columns, ["key", "n_words", "n_features", "weight"])


def _gumbel_noise(seed: int) -> Column:
    """Return deterministic Gumbel noise derived only from the seed and the document ID."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), F.col("key.doc_id")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.ln(-F.ln(uniform)))
