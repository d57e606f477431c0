"""SentencePiece encoding and decoding, with encoding done through a lookup table of distinct chunks.

No piece spans a word and the whitespace after it, so a text's token ids are the concatenated ids of its
marker-prefixed words. A corpus has far fewer distinct words than total words, so encoding has three steps:

1. Blocks of documents are split into chunks and dictionary-encoded. Each block stores its distinct chunks
   and, for each position in its texts, an index (slot) into that dictionary.
2. The dictionaries are hash-partitioned by chunk, so every distinct chunk in the corpus goes to one task,
   which tokenizes it once. A frequent word is shuffled once per block, however often it occurs.
3. The token ids are shuffled back to their blocks, which stay in place, and joined to the positions by slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidetally.llm.arrays import (
    Ragged,
    dictionary_encode_chunks,
    hash_bytes,
    split_batches,
    compress_ints,
    slices_by_size,
    unpack,
)
from tidetally.llm.columns import sanitize_text
from tidetally.storage import materialize_bucketed, get_shuffle_partitions

SPACE_MARKER = "▁"
BLOCK_BYTES = 16 << 20
# A task clears its chunk cache above this size, which costs time but does not affect results.
MAX_CACHED_CHUNKS = 1_000_000

_CHUNKS_PER_BATCH = 100_000
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_SHARDS_TYPE = "ARRAY<STRUCT<owner: INT, slot_steps: BINARY, chunks: BINARY>>"
_SEGMENTED_SCHEMA = "block BIGINT, slot_steps BINARY, lengths BINARY, ids BINARY"


def encode(
    docs: DataFrame,
    model_file: str,
    decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each (doc_id, text) row into (doc_id, ids), matching SentencePiece's ids without BOS or EOS.

    If ``decoded`` is set, the result also includes the ``text`` decoded from the ids. Compared with a later
    ``decode``, this avoids a second Python worker per task and a second transfer of the ids to Python.

    A null or empty text has no ids. Rows with a null or duplicate doc_id are preserved, as are duplicate
    rows, and empty input produces empty output. Texts are never truncated. Raises ``ValueError`` if the
    model's pieces can span a space marker or a newline, or if its normalization alters the input. Other
    columns are ignored, regardless of name.
    """
    model = Path(model_file).read_bytes()
    _require_separable(SentencePieceProcessor(model_proto=model))
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    # The model treats a space and the space marker as equivalent, and prepends one to every non-empty text.
    normalized_text = F.replace(sanitize_text(), F.lit(SPACE_MARKER), F.lit(" "))
    prefixed_text = F.when(
        F.col("text") != "", F.concat(F.lit(" "), normalized_text)
    ).otherwise("")
    blocks = docs.select("doc_id", prefixed_text.alias("text")).mapInArrow(
        partial(_build_blocks, n_partitions, block_bytes),
        f"block BIGINT, doc_ids ARRAY<{id_type}>, n_chunks BINARY, slots BINARY, shares {_SHARDS_TYPE}",
    )
    blocks = materialize_bucketed(blocks, "block")

    shards = blocks.select("block", F.inline("shares")).repartitionById(
        n_partitions, "owner"
    )
    tokenized_shards = shards.mapInArrow(partial(_segment, model), _SEGMENTED_SCHEMA)
    cogrouped = (
        blocks.drop("shares")
        .groupBy("block")
        .cogroup(tokenized_shards.groupBy("block"))
    )

    def assemble_block(block: pa.Table, block_shards: pa.Table) -> pa.Table:
        batches = _assemble_token_ids(block, block_shards)
        if decoded:
            processor = SentencePieceProcessor(model_proto=model)
            batches = (
                batch.append_column("text", _texts(processor, batch["ids"]))
                for batch in batches
            )
        return pa.Table.from_batches(batches)

    return cogrouped.applyInArrow(
        assemble_block, f"doc_id {id_type}, ids ARRAY<INT>" + ", text STRING" * decoded
    )


def decode(ids: Column, model_file: str) -> Column:
    """Decode an array of token ids to text with SentencePiece. Null and empty arrays decode to ''."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_texts, SentencePieceProcessor(model_proto=model)), batches)

    return decoded(ids)


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Run ``encode`` and add n_tokens and the SHA-256 hashes of the comma-joined ids and the decoded text."""
    return encode(docs, model_file, decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def _texts(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    return pa.array(
        [
            processor.decode(row) if len(row) else ""
            for row in Ragged.of_lists(ids).rows()
        ],
        pa.string(),
    )


def _require_separable(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    cross_boundary_pieces = [
        piece
        for piece in pieces
        if "\n" in piece or SPACE_MARKER in piece.lstrip(SPACE_MARKER)
    ]
    probe_text = " A  ﬁ\tＡ\n"
    preserves_input = processor.normalize(
        probe_text
    ) == SPACE_MARKER + probe_text.replace(" ", SPACE_MARKER)
    if (
        cross_boundary_pieces
        or not preserves_input
        or processor.unk_id() in processor.encode("\n")
    ):
        raise ValueError("this model's words cannot be segmented one by one")


def _build_blocks(
    owners: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for block_idx, docs in enumerate(split_batches(batches, "text", block_bytes)):
        texts = Ragged.of_bytes(docs["text"])
        is_space = texts.values == ord(" ")
        is_chunk_start = texts.values == ord("\n")
        is_chunk_start[1:] |= is_space[1:] & ~is_space[:-1]
        slots, chunks = dictionary_encode_chunks(texts, is_chunk_start)
        yield pa.record_batch(
            {
                "block": pa.array([partition_id << 32 | block_idx], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "n_chunks": [compress_ints(slots.lengths)],
                "slots": [compress_ints(slots.values)],
                "shares": _shard_chunks(chunks, owners),
            }
        )


def _shard_chunks(chunks: pa.Array, owners: int) -> pa.Array:
    """Hash-partition a block's distinct chunks across ``owners`` partitions."""
    chunk_partitions = hash_bytes(chunks.to_pylist()) % np.uint64(owners)
    partition_ids, counts = np.unique(chunk_partitions, return_counts=True)
    shards = Ragged.of_lengths(
        np.argsort(chunk_partitions, kind="stable"), counts
    ).rows()
    fields = {
        "owner": pa.array(partition_ids, pa.int32()),
        "slot_steps": pa.array(
            [compress_ints(np.diff(slots, prepend=0)) for slots in shards], pa.binary()
        ),
        "chunks": pa.array(
            [
                zstandard.compress(_SEPARATOR.join(chunks.take(slots).to_pylist()))
                for slots in shards
            ],
            pa.binary(),
        ),
    }
    return pa.ListArray.from_arrays(
        [0, len(shards)], pa.record_batch(fields).to_struct_array()
    )


def _segment(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    # Prefix each chunk with a newline to absorb the marker the model prepends. No piece can span the newline.
    n_prefix_tokens = len(processor.encode("\n"))
    token_cache: dict[bytes, tuple[int, ...]] = {}
    for batch in batches:
        lengths, ids = [], []
        for shard in batch["chunks"]:
            chunks = zstandard.decompress(shard.as_py()).split(_SEPARATOR)
            if len(token_cache) > MAX_CACHED_CHUNKS:
                token_cache.clear()
            uncached_chunks = [chunk for chunk in chunks if chunk not in token_cache]
            tokenized_chunks = processor.encode(
                [f"\n{chunk.decode()}" for chunk in uncached_chunks], num_threads=1
            )
            token_cache.update(
                zip(
                    uncached_chunks,
                    (tuple(row[n_prefix_tokens:]) for row in tokenized_chunks),
                    strict=True,
                )
            )
            chunk_token_ids = [token_cache[chunk] for chunk in chunks]
            lengths.append(
                compress_ints(np.fromiter(map(len, chunk_token_ids), np.uint32))
            )
            ids.append(
                compress_ints(
                    np.fromiter(chain.from_iterable(chunk_token_ids), np.uint32)
                )
            )
        result_batch = batch.select(["block", "slot_steps"]).append_column(
            "lengths", pa.array(lengths, pa.binary())
        )
        yield result_batch.append_column("ids", pa.array(ids, pa.binary()))


def _assemble_token_ids(
    block: pa.Table, tokenized_shards: pa.Table
) -> Iterator[pa.RecordBatch]:
    def unpack_column(name: str) -> list[np.ndarray]:
        return [
            np.empty(0, np.uint32),
            *map(unpack, tokenized_shards[name].to_pylist()),
        ]

    chunk_token_ids = Ragged.of_lengths(
        np.concatenate(unpack_column("ids")).astype(np.int32),
        np.concatenate(unpack_column("lengths")),
    )
    token_ids_by_slot = chunk_token_ids.take(
        np.argsort(
            np.concatenate(
                [np.cumsum(deltas) for deltas in unpack_column("slot_steps")]
            )
        )
    )
    slots = Ragged.of_lengths(
        unpack(block["slots"][0].as_py()), unpack(block["n_chunks"][0].as_py())
    )
    doc_ids = block["doc_ids"][0].values
    for row_slice in slices_by_size(slots.lengths + 1, _CHUNKS_PER_BATCH):
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_slice],
                "ids": slots.part(row_slice).expand(token_ids_by_slot).as_lists(),
            }
        )
