"""Test SentencePiece IDs and token files against encoding each full text directly with the tokenizer libraries."""

import hashlib
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_same_rows,
    create_documents_df,
    assign_doc_ids,
    edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support import data_dir, physical_plan
from tidetally.llm import pieces, queries, token_files
from tidetally.llm.arrays import Ragged

PIECE_MODEL = queries.get_tokenizer_path(queries.PIECE_MODEL)
BYTE_TOKENIZER = queries.get_tokenizer_path(queries.BYTE_TOKENIZER)
PROCESSOR = SentencePieceProcessor(model_file=PIECE_MODEL)
TOKENIZER = Tokenizer.from_file(BYTE_TOKENIZER)
ENCODER = token_files._Encoder(TOKENIZER.to_str(), "<u2")
TRICKY_TEXT = st.lists(
    st.sampled_from(
        [*" \n\r\t.,'sa1é▁\u00a0\u0085\u2003\u3000\x1c😀", "ll", "<|endoftext|>"]
    ),
    max_size=14,
).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_sentencepiece_handles_edge_cases_across_blocks(as_if_large):
    rows = [
        *edge_case_rows(),
        *assign_doc_ids([generate_text(seed, 60) for seed in range(30)], 100),
    ]
    encoded_df = pieces.encode(
        create_documents_df(as_if_large, rows), PIECE_MODEL, block_bytes=2000
    )
    expected = [(doc_id, PROCESSOR.encode(text or "")) for doc_id, text in rows]
    result_df = encoded_df.withColumn(
        "decoded", pieces.decode(encoded_df.ids, PIECE_MODEL)
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, ids, PROCESSOR.decode(ids) if ids else "")
            for doc_id, ids in expected
        ],
    )


def test_sentencepiece_encodes_all_short_strings_of_edge_case_characters(spark):
    texts = [""]
    for _ in range(4):
        texts += [text + character for text in texts for character in " \n▁a\r"]
    rows = assign_doc_ids(sorted(set(texts)))
    assert_same_rows(
        pieces.encode(create_documents_df(spark, rows), PIECE_MODEL),
        [(doc_id, PROCESSOR.encode(text)) for doc_id, text in rows],
    )


def test_only_distinct_chunks_and_their_ids_are_shuffled(spark):
    plan = physical_plan(
        pieces.encode(create_documents_df(spark, assign_doc_ids(["a b"])), PIECE_MODEL)
    )
    assert plan.count("Exchange") == 2 and "Bucketed: true" in plan
    assert spark.catalog.listTables() == []


def test_sentencepiece_returns_empty_ids_when_all_documents_are_blank(spark):
    assert_same_rows(
        pieces.encode(create_documents_df(spark, [(1, None), (2, "")]), PIECE_MODEL),
        [(1, []), (2, [])],
    )


def test_sentencepiece_digests_on_sample_data(spark):
    encoded = [(doc_id, PROCESSOR.encode(text)) for doc_id, text in sample_rows()]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(PROCESSOR.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(queries.piece_round_trip(spark, data_dir("sf0.001")), expected)


@settings(max_examples=300, deadline=None)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids = ENCODER.encode(pa.array(texts)).as_lists().to_pylist()
    assert ids == [
        TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(
    st.lists(
        st.lists(st.integers(0, 32).map(lambda bits: 2**bits - 1), max_size=9),
        min_size=1,
    )
)
def test_rank_encoding_round_trips(rows):
    lengths = np.array(list(map(len, rows)))
    control, data = token_files.encode_ranks(
        Ragged.of_lengths(np.array(sum(rows, []), np.uint32), lengths)
    )
    assert (
        token_files.decode_ranks(control.values, data.values, lengths)
        .as_lists()
        .to_pylist()
        == rows
    )
    assert (
        token_files.decode_ranks(
            control.rows()[-1], data.rows()[-1], lengths[-1:]
        ).values.tolist()
        == rows[-1]
    )


def test_control_and_data_byte_layout():
    control, data = token_files.encode_ranks(
        Ragged.of_lengths(np.array([7, 0x0102, 0x030405]), np.array([3]))
    )
    assert control.values.tolist() == [0b00_10_01_00]
    assert data.values.tolist() == [7, 2, 1, 5, 4, 3, 0]


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_files_store_edge_case_rows_in_doc_id_order(as_if_large, tmp_path, name):
    tokenizer_path = queries.get_tokenizer_path(name)
    rows = edge_case_rows()
    token_files.write_tokens(
        create_documents_df(as_if_large, rows),
        tokenizer_path,
        str(tmp_path),
        end_id=2,
        shard_tokens=20_000,
    )
    tokens_df = token_files.read_tokens(as_if_large, str(tmp_path))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert_same_rows(tokens_df.drop("start"), expected)

    sorted_rows = tokens_df.orderBy("start").collect()
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(len(row.ids) for row in sorted_rows[:-1]),
    ]
    assert [row.doc_id for row in sorted_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert len(list((tmp_path / "documents").glob("part-*"))) > 1
    counts = pq.read_table(tmp_path / "ranks").sort_by("rank")["n"].to_pylist()
    assert counts == sorted(counts, reverse=True) and sum(counts) == sum(
        len(ids) for _, ids in expected
    )


def test_token_files_are_never_overwritten(spark, tmp_path):
    token_files.write_tokens(
        create_documents_df(spark, [(1, "a")]), BYTE_TOKENIZER, str(tmp_path), end_id=2
    )
    with pytest.raises(FileExistsError):
        token_files.write_tokens(
            create_documents_df(spark, [(2, "b")]),
            BYTE_TOKENIZER,
            str(tmp_path),
            end_id=2,
        )
    assert_same_rows(token_files.read_tokens(spark, str(tmp_path)), [(1, 0, [64, 2])])


def test_token_checksums_on_sample_data(spark):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows()):
        ids = [*TOKENIZER.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_same_rows(queries.token_file_checksums(spark, data_dir("sf0.001")), expected)


@pytest.mark.parametrize("known_bytes", [0, 2_000, 1 << 24])
def test_cached_chunk_encoding_matches_full_text_encoding(monkeypatch, known_bytes):
    monkeypatch.setattr(token_files, "_KNOWN_BYTES", known_bytes)
    encoder = token_files._Encoder(TOKENIZER.to_str(), "<u2")
    rng = random.Random(0)
    fragments = [
        *" \n\t\r.,'sa7é\x00\x85\xa0 　\U0001f6a7",
        " the",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    for n_texts in (300, 1, 300, 300):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30)))
            for _ in range(n_texts - 1)
        ] + [""]
        ids = encoder.encode(pa.array(texts)).as_lists().to_pylist()
        assert ids == [
            TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
        ]
