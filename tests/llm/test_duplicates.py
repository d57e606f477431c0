"""Test near-duplicate grouping and line deduplication against brute-force reference implementations."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_same_rows,
    create_documents_df,
    assign_doc_ids,
    edge_case_rows,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import data_dir
from tidetally.llm import hyperminhash, queries
from tidetally.llm.arrays import Ragged
from tidetally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_groups,
)
from tidetally.llm.repeated_lines import remove_repeated_lines
from tidetally.llm.shingles import compute_shingle_sets

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(rows: list[tuple], width: int) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            sets[a]
            and groups[a] is not groups[b]
            and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, sets, min_ids, strict=True)
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def borderline_texts() -> list[str]:
    """Return near-threshold groups, a transitive chain, a shared passage, and pairs at and just below 80% similarity."""
    chain_words = generate_text(11, 700).split()
    passage = generate_text(12, 60)
    long_words = generate_text(13, 103).split()
    return [
        *(
            apply_random_edits(generate_text(10, 150), 1 + seed % 6, seed)
            for seed in range(90)
        ),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 500, 15)),
        *(f"{passage} {generate_text(seed, 12)}" for seed in range(100, 130)),
        *(" ".join(long_words[:n]) for n in (103, 83)),
        *(" ".join(generate_text(14, 103).split()[:n]) for n in (103, 82)),
        *["Same  Words", "same\twords\n", "same words too", "É x", "é x"],
        *[generate_text(15, 30)] * 5,
    ]


SIMILARITY_CONFIGS = {
    "whole buckets": SimilarityConfig(4),
    "tiles": SimilarityConfig(4, tile_nodes=6),
}


@pytest.mark.parametrize("name", SIMILARITY_CONFIGS)
def test_duplicate_groups_match_brute_force(as_if_large, side_by_side, request, name):
    def check(name):
        texts = borderline_texts()
        random.Random(0).shuffle(texts)
        rows = [*edge_case_rows(), *assign_doc_ids(texts, 100)]
        assert_same_rows(
            duplicate_groups(
                create_documents_df(as_if_large, rows), SIMILARITY_CONFIGS[name]
            ),
            brute_force_groups(rows, 4),
        )

    side_by_side(request, check)


def test_duplicate_groups_on_sample_data(spark):
    assert_same_rows(
        queries.near_duplicate_groups(spark, data_dir("sf0.001")),
        brute_force_groups(sample_rows(), 4),
    )


def test_keeps_one_document_per_group_and_preserves_schema(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (5, text.upper()),
        (4, apply_random_edits(text, 2, 0)),
        (6, None),
        (7, None),
        (None, "alone"),
    ]
    docs = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "key"),
        [(3, "extra"), (6, "extra"), (7, "extra"), (None, "extra")],
    )


def build_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    return hyperminhash.compute_registers(
        Ragged.of_lengths(
            np.concatenate(list(map(np.sort, hash_sets))), list(map(len, hash_sets))
        )
    )


@pytest.mark.parametrize("size", [9, 90, 900, 9000])
def test_pairs_at_threshold_have_accurate_estimates_and_share_a_band(size):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (300, size * 10 // 9), np.uint64
    )
    a = build_sketches(list(hashes[:, :size]))
    b = build_sketches(list(hashes[:, -size:]))
    sizes = np.full(300, size)
    similarity, _ = hyperminhash.estimate_jaccard(a, b, sizes, sizes)
    assert similarity.mean() == pytest.approx(0.8, abs=0.006)
    rows_per_band = hyperminhash.rows_per_band(0.8, 1e-5)
    assert (
        (
            hyperminhash.band_keys(a, rows_per_band)
            == hyperminhash.band_keys(b, rows_per_band)
        )
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("size", [1, 9, 90])
def test_small_disjoint_sets_share_no_band(size):
    keys = hyperminhash.band_keys(
        build_sketches(
            list(np.random.default_rng(0).integers(0, 2**64, (12, size), np.uint64))
        ),
        6,
    )
    assert len(np.unique(keys)) == keys.size


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = build_sketches(
        list(np.random.default_rng(0).integers(0, 2**64, (150, 5000), np.uint64))
    )
    collisions = [np.count_nonzero(a == b) for a, b in combinations(registers, 2)]
    expected = hyperminhash.expected_collisions(np.array([5000]), np.array([5000]))
    assert np.mean(collisions) == pytest.approx(expected[0], rel=0.15)


def test_register_encodes_leading_zeros_and_next_ten_bits():
    min_hash = (5 << 56) | (0b0001_1010000001 << 42)
    registers = build_sketches([np.array([min_hash, min_hash + 2**50], np.uint64)])[0]
    assert (
        registers[5] == (3 + 1) << 10 | 0b1010000001
        and np.count_nonzero(registers) == 1
    )


def test_shingles_respect_text_boundaries_in_sliced_batch():
    texts = pa.array(["skipped", "a b c", "d e f g h", "", "a b c a b c a"])[1:]
    assert compute_shingle_sets(texts, 4).lengths.tolist() == [1, 2, 0, 3]


def expected_deduplicated_rows(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        nonblank_indices, removed_indices = [
            i for i, line in enumerate(lines) if split_words(line)
        ], set()
        for window in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:], strict=False
        ):
            window_lines = tuple(lines[i] for i in window)
            if window_lines in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(window_lines)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(removed_indices))
    return [results[row] for row in rows]


def test_line_dedup_removes_expected_spans(spark):
    rows = assign_doc_ids(
        ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny\nb\nc\nd", "a\nb", "a\nb\nc", "z\nz\nz\nz\n"]
    )
    assert_same_rows(
        remove_repeated_lines(create_documents_df(spark, rows)).select(
            "doc.doc_id", "text", "spans"
        ),
        [
            (0, "a\nb\nc\nd", []),
            (1, "x\ny", [(1, 5), (7, 9)]),
            (2, "a\nb", []),
            (3, "", [(0, 2)]),
            (4, "z\n", [(1, 3)]),
        ],
    )


def test_line_dedup_matches_sequential_reference(as_if_large):
    rng = random.Random(3)
    texts = [
        "\n".join(
            rng.choices(
                ["", " ", "a", "b", "c", "é", "a ", "d\r"], k=rng.randint(0, 14)
            )
        )
        for _ in range(150)
    ]
    rows = [
        *edge_case_rows(),
        *assign_doc_ids(
            [
                *texts,
                generate_text(5, 30_000),
                generate_text(2, 30),
                generate_text(1, 40),
            ],
            100,
        ),
    ]
    result_df = remove_repeated_lines(create_documents_df(as_if_large, rows))
    assert_same_rows(
        result_df.select("doc.doc_id", "text", "n_removed"),
        expected_deduplicated_rows(rows),
    )


def test_line_dedup_on_sample_data(spark):
    result_df = queries.deduplicated_lines(spark, data_dir("sf0.001"))
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed"),
        expected_deduplicated_rows(sample_rows()),
    )
