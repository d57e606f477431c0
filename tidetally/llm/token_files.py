"""Compact storage for token ids, using frequency ranking and variable-byte encoding.

The encoding is Stream VByte (Lemire, Kurz and Rupp, 2018). Each rank takes one to four data bytes, and
the lengths of four ranks share a control byte stored separately from the data. Ranking lets the
256 most frequent ids fit in one byte. The output folder contains three Parquet tables:

- ``documents`` (shard, offset, doc_id, n_tokens, control, data): one file per shard, sorted by
  doc_id within and across shards. ``offset`` is the token offset within the shard. Documents are
  padded to a multiple of four ranks, so each can be decoded independently.
- ``shards`` (shard, shard_start): the total token count of all preceding shards.
- ``ranks`` (rank, token_id, n): the observed ids, by descending frequency.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidetally.llm.arrays import (
    Ragged,
    dictionary_encode_chunks,
    split_batches,
    slices_by_size,
)
from tidetally.llm.columns import sanitize_text
from tidetally.sinks.tables import appearing_whole
from tidetally.storage import SharedPath, materialize, get_shuffle_partitions

SHARD_TOKENS = 1 << 28

# Small corpora use smaller shards, down to this size, to increase write parallelism.
_MIN_SHARD_TOKENS = 1 << 24
_BATCH_BYTES = 4 << 20
# A task clears its chunk cache above this size, which affects performance but not results.
_KNOWN_BYTES = 16 << 20
_CHUNKS_PER_CALL = 64
_DOCUMENTS_SCHEMA = "shard INT, offset BIGINT, doc_id BIGINT, n_tokens BIGINT, control BINARY, data BINARY"

# Lookup tables by control byte: the byte lengths of its four ranks and which of their 16 bytes are stored.
_BYTE_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each (doc_id, text) row, append ``end_id``, and write the token ids to a new ``folder``.

    Null or empty text yields only ``end_id``, and texts are never truncated. Null doc_ids sort first.
    Rows with duplicate doc_ids are all written, ordered by content hash. Empty input produces empty
    tables. Other columns are ignored, regardless of their names. The write is atomic; if the folder
    already contains tokens, an error is raised and the folder is left unchanged.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    n_ids = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    width = "<u2" if n_ids <= 1 << 16 else "<u4"

    with appearing_whole(
        SharedPath(spark, folder)
    ) as target, target.workspace() as staging_dir:
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        tokenized = texts.mapInArrow(
            partial(_tokenize, definition, end_id, n_ids, width),
            "doc_id BIGINT, ids BINARY, counts ARRAY<BIGINT>",
        )
        staged = materialize(tokenized, staging_dir / "ids")

        # Safe to collect: the aggregate has at most one row per vocabulary id.
        counts = staged.select(F.posexplode("counts").alias("token_id", "n")).filter(
            F.col("n") > 0
        )
        ranks = counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
        ranks = ranks.sort_by([("n", "descending"), ("token_id", "ascending")])
        ranks = ranks.add_column(0, "rank", pa.array(range(len(ranks)), pa.int32()))
        spark.createDataFrame(ranks).coalesce(1).write.parquet(str(target / "ranks"))
        id_to_rank = np.zeros(n_ids, "<u4")
        id_to_rank[ranks["token_id"].to_numpy()] = ranks["rank"].to_numpy()

        rows = staged.filter(F.col("ids").isNotNull()).select("doc_id", "ids")
        sort_keys = ("doc_id", F.xxhash64("ids"))
        n_tokens = int(ranks["n"].to_numpy().sum())
        n_shards = max(
            n_tokens // shard_tokens + 1,
            min(n_tokens // _MIN_SHARD_TOKENS + 1, get_shuffle_partitions(spark)),
        )
        sorted_docs = rows.repartitionByRange(
            n_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        encoded = sorted_docs.mapInArrow(
            lambda batches: _assign_offsets(
                _compress_tokens(id_to_rank, width, batches)
            ),
            _DOCUMENTS_SCHEMA,
        )
        encoded.write.parquet(str(target / "documents"), compression="zstd")

        totals = (
            _read_documents(spark, target)
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("n"))
        )
        shard_start = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
        totals.select("shard", shard_start.alias("shard_start")).write.parquet(
            str(target / "shards")
        )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read (doc_id, start, ids) for each document in ``folder``, where ``start`` is its global token offset."""
    source = SharedPath(spark, folder)
    rank_to_id = (
        spark.read.parquet(str(source / "ranks"))
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
    )

    @F.arrow_udf("array<int>")
    def decode_ids(n_tokens: pa.Array, control: pa.Array, data: pa.Array) -> pa.Array:
        lengths = n_tokens.to_numpy()
        parts = [pa.array([], pa.list_(pa.int32()))]
        for rows in slices_by_size(lengths, _BATCH_BYTES // 4):
            ranks = decode_ranks(
                Ragged.of_bytes(control[rows]).values,
                Ragged.of_bytes(data[rows]).values,
                lengths[rows],
            )
            parts.append(Ragged(rank_to_id[ranks.values], ranks.offsets).as_lists())
        return pa.concat_arrays(parts)

    docs = _read_documents(spark, source).join(
        spark.read.parquet(str(source / "shards")), "shard"
    )
    start = F.col("shard_start") + F.col("offset")
    return docs.select(
        "doc_id",
        start.alias("start"),
        decode_ids("n_tokens", "control", "data").alias("ids"),
    )


def encode_ranks(ranks: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each row of ranks with Stream VByte and return (control bytes, data bytes)."""
    padding = -ranks.lengths % 4
    padded = np.insert(
        ranks.values.astype("<u4"), np.repeat(ranks.offsets[1:], padding), 0
    )
    codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = Ragged.of_lengths(
        codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6,
        (ranks.lengths + padding) // 4,
    )
    data = padded.view(np.uint8)[_BYTE_MASKS.take(control.values, axis=0).ravel()]
    groups = Ragged.of_lengths(data, _BYTE_LENGTHS.sum(axis=1)[control.values])
    return control, Ragged(data, groups.offsets[control.offsets])


def decode_ranks(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Decode concatenated control and data bytes into rows of ranks with the given lengths."""
    unpacked = np.zeros(16 * len(control), np.uint8)
    unpacked[_BYTE_MASKS.take(control, axis=0).ravel()] = data
    padding = -lengths % 4
    padding_indices = np.repeat(np.cumsum(lengths), padding) + np.arange(padding.sum())
    return Ragged.of_lengths(np.delete(unpacked.view("<u4"), padding_indices), lengths)


def _read_documents(spark: SparkSession, folder: SharedPath) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(str(folder / "documents"))


def _tokenize(
    definition: str,
    end_id: int,
    n_ids: int,
    width: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row of token ids per document, then a final row with the partition's token frequencies."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "ids": pa.binary(), "counts": pa.list_(pa.int64())}
    )
    encoder = _Encoder(definition, width)
    counts = np.zeros(n_ids, np.int64)
    for docs in split_batches(batches, "text", _BATCH_BYTES):
        ids = encoder.encode(docs["text"])
        ids = Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )
        counts += np.bincount(ids.values, minlength=n_ids)
        yield pa.record_batch(
            [docs["doc_id"], ids.as_binary(), pa.nulls(len(docs), schema.types[2])],
            schema,
        )
    yield pa.RecordBatch.from_pylist([{"counts": counts}], schema)


def _compress_tokens(
    id_to_rank: np.ndarray, width: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, "ids", _BATCH_BYTES):
        raw = Ragged.of_bytes(docs["ids"])
        ranks = Ragged(
            id_to_rank[raw.values.view(width)], raw.offsets // np.dtype(width).itemsize
        )
        control, data = encode_ranks(ranks)
        columns = [docs["doc_id"], ranks.lengths, control.as_binary(), data.as_binary()]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "control", "data"])


def _assign_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    base_offset = 0
    for docs in batches:
        lengths = docs["n_tokens"].to_numpy()
        with_offsets = docs.add_column(
            0, "offset", pa.array(base_offset + np.cumsum(lengths) - lengths)
        )
        yield with_offsets.add_column(
            0, "shard", pa.array(np.full(len(docs), shard, np.int32))
        )
        base_offset += lengths.sum()


class _Encoder:
    """Tokenizer wrapper that caches token ids per distinct word when the configuration allows it.

    The byte-level pre-tokenizer always starts a new token where whitespace follows non-whitespace,
    and at a period or comma after a letter. Other tokenizers encode full texts without caching.
    """

    def __init__(self, definition: str, width: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = np.dtype(width)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _splits_at_words(json.loads(definition))
        self._forget()
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Ragged:
        if not self.by_word:
            return self._ask(texts.to_pylist())
        data = Ragged.of_bytes(texts)
        chunk_indices, distinct_chunks = dictionary_encode_chunks(
            data, _word_boundaries(data.values)
        )
        if self.chunks.nbytes > _KNOWN_BYTES:
            self._forget()
        hit_indices = pc.index_in(self.chunks, value_set=distinct_chunks)
        cache_rows = np.full(len(distinct_chunks), -1)
        cache_rows[hit_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            hit_indices.is_valid()
        ).to_numpy()
        if len(miss_indices := np.flatnonzero(cache_rows < 0)):
            cache_rows[miss_indices] = len(self.chunks) + np.arange(len(miss_indices))
            self._learn(distinct_chunks.take(miss_indices))
        return chunk_indices.expand(Ragged.of_lists(self.ids.take(cache_rows)))

    def _forget(self) -> None:
        self.chunks, self.ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.from_numpy_dtype(self.width))
        )

    def _learn(self, chunks: pa.Array) -> None:
        """Tokenize and cache chunks, concatenating them to amortize call overhead and splitting ids by byte count.

        Adjacent chunks are only concatenated if the pre-tokenizer would still split between them.
        """
        data, offsets = Ragged.of_bytes(chunks)
        can_merge = np.append(_word_boundaries(data)[offsets[:-1]], False)
        can_merge[::_CHUNKS_PER_CALL] = False
        ids = self._ask(
            Ragged(data, offsets[~can_merge]).as_binary().cast(pa.string()).to_pylist()
        ).values
        ids_by_chunk = Ragged(
            ids,
            np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets, side="right"),
        )
        self.chunks = pa.concat_arrays([self.chunks, chunks])
        self.ids = pa.concat_arrays([self.ids, ids_by_chunk.as_lists()])

    def _ask(self, texts: list[str]) -> Ragged:
        rows = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return Ragged.of_lengths(
            np.fromiter(chain.from_iterable(rows), self.width), list(map(len, rows))
        )


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens_safe = all(
        token["content"].isascii()
        and set(token["content"]).isdisjoint(" \n.,")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = definition["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_bpe_options = any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    return (
        is_byte_level
        and added_tokens_safe
        and not modifies_text
        and not has_bpe_options
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    # In UTF-8, non-ASCII whitespace is two bytes with lead byte C2, or three with lead byte E1 to E3.
    is_non_space = data > 0x20
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= (data[:-2] - np.uint8(0xE1)) > 2
    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = ((data == ord(" ")) | (data == ord("\n")))[1:] & is_non_space[:-1]
    is_boundary[1:] |= ((data == ord(".")) | (data == ord(",")))[1:] & is_letter[:-1]
    return is_boundary
