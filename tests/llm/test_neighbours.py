"""Test the one-bit quantized vector index against exact nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import assert_same_rows, with_conflicting_columns
from tests.support import data_dir, create_df
from tidetally.llm import neighbours, queries
from tidetally.llm.arrays import Ragged
from tidetally.llm.neighbours import BitIndex, Rotation

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def recall(results: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Validate each result's score and rank, then return recall@k. Ids are row indices into ``vectors``."""
    hits = 0
    for query_id in query_ids:
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        scores[query_id] = -np.inf
        query_results = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in query_results] == list(range(1, k + 1))
        assert query_results == sorted(
            query_results, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_results] == pytest.approx(
            [scores[row.vec_id] for row in query_results], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in query_results}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def test_recall_on_sample_data(spark):
    table = pq.read_table(f"{data_dir('sf0.1')}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist(), np.float32)
    results = queries.nearest_vectors(spark, data_dir("sf0.1")).collect()
    assert recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.99


def test_recall_across_many_cells_with_clusters_and_varying_norms(as_if_large):
    rng = np.random.default_rng(0)
    centroids = 3 + rng.standard_normal((3, 24))
    vectors = (
        (centroids[rng.integers(0, 3, 900)] + rng.standard_normal((900, 24)))
        * rng.lognormal(0, 1, (900, 1))
    ).astype(np.float32)
    index = BitIndex.build(
        create_df(as_if_large, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    )
    results = index.search(
        index.rows.filter("vec_id % 3 = 0"), 10, cell_numbers=24 * 200
    ).collect()
    assert recall(results, vectors, range(0, 900, 3), 10) >= 0.99


def test_search_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0, 5.0]),
        (4, [2.0**100, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
            VECTOR_SCHEMA,
        )
    )
    result_df = BitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id IN (0, 10, 12, 14)"), 20
    )
    assert_same_rows(
        result_df,
        [(0, 1, 4, 2.0**100), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 1, -1.0)],
    )


def test_search_breaks_ties_by_smallest_id(spark):
    vectors_df = create_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(300)], VECTOR_SCHEMA
    )
    result_df = BitIndex.build(vectors_df).search(vectors_df.filter("vec_id = 1"), 3)
    assert_same_rows(result_df.drop("score"), [(1, 1, 0), (1, 2, 2), (1, 3, 3)])


def test_estimates_are_unbiased_with_bounded_error():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2000, 64))
    query = rng.standard_normal(64)
    rotation = Rotation.drawn(vectors.mean(axis=0), 256, seed=0)
    quantized = rotation.quantize(pa.array(vectors.tolist()))
    signs = (
        np.unpackbits(Ragged.of_bytes(quantized.field("code")).values).reshape(
            2000, 256
        )
        * 2.0
        - 1
    )
    estimates = (
        quantized.field("scale").to_numpy() * (signs @ (query @ rotation.matrix))
        + rotation.centre @ query
    )
    errors = (estimates - vectors @ query) / (
        quantized.field("error").to_numpy() * np.linalg.norm(query)
    )
    assert abs(errors.mean()) < 0.1 and 0.7 < errors.std() < 1.1


def test_upper_bound_filter_prunes_most_pairs_and_keeps_true_neighbours():
    vectors = np.random.default_rng(2).standard_normal((8000, 64))
    rotation = Rotation.drawn(vectors.mean(axis=0), 256, seed=0)
    scores = vectors[:50] @ vectors.T
    cell = pa.Table.from_struct_array(rotation.quantize(pa.array(vectors.tolist())))
    for name in ("cell", "block", "vec_id"):
        cell = cell.append_column(name, pa.array(range(8000)))
    thresholds = np.sort(scores)[:, -20]
    candidates = neighbours._filter_by_upper_bound(
        cell,
        pa.table({"embedding": vectors[:50].tolist(), "bar": thresholds}),
        rotation,
        3.0,
    )
    candidate_mask = np.zeros((8000, 56), bool)
    candidate_mask[candidates["vec_id"]] = np.unpackbits(
        Ragged.of_bytes(candidates["marks"].combine_chunks()).values
    ).reshape(-1, 56)
    assert candidate_mask.sum() < 0.1 * 50 * 8000
    assert candidate_mask.T[:50][scores >= thresholds[:, None]].mean() >= 0.99


def test_oversized_vectors_do_not_increase_code_size_and_are_scored_on_all_dimensions(
    spark,
):
    rows = list(enumerate(np.random.default_rng(3).standard_normal((200, 8)).tolist()))
    index = BitIndex.build(
        create_df(
            spark,
            [
                *rows,
                *((vec_id, [-0.5] * 8 + [0.25] * 100_000) for vec_id in (900, 901)),
            ],
            VECTOR_SCHEMA,
        )
    )
    assert (
        index.rotation.matrix.shape == (8, 256)
        and "embedding" not in index.codes.columns
    )
    assert_same_rows(
        index.search(index.rows.filter("vec_id = 900"), 1), [(900, 1, 901, 6_252.0)]
    )
