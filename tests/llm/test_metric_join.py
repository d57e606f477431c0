"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_same_rows,
    create_documents_df,
    assign_doc_ids,
    edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.llm.test_duplicates import (
    brute_force_groups,
    apply_random_edits,
    borderline_texts,
    shingles,
)
from tests.support import data_dir, create_df, collect_sorted
from tidetally.llm import metric_join, queries
from tidetally.llm.arrays import Ragged
from tidetally.llm.metric_join import (
    JaccardJoinConfig,
    jaccard_components,
    join_region,
    find_region_edges,
    voronoi_cells,
)
from tidetally.llm.rare_shingles import find_candidate_groups
from tidetally.llm.shingles import build_node_sets
from tidetally.operators.components import find_min_reachable

SMALL_SETS = st.lists(
    st.builds(
        lambda offset, members: frozenset(offset + member for member in members),
        st.sampled_from([0, 3, 20]),
        st.sets(st.integers(0, 7), min_size=1),
    ),
    min_size=1,
    max_size=40,
)


def brute_force_edges(sets: list, threshold_pct: int) -> list[tuple[int, int]]:
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def label_components(edges: list[tuple[int, int]], n_nodes: int) -> list[int]:
    return find_min_reachable(
        *np.array(edges, np.int64).reshape(-1, 2).T, n_nodes
    ).tolist()


@given(SMALL_SETS, st.sampled_from([30, 60, 80, 100]))
def test_similar_sets_share_a_cell_for_any_pivots(sets, threshold_pct):
    distances = np.array(
        [
            [1 - len(members & pivot) / len(members | pivot) for pivot in sets[:4]]
            for members in sets
        ]
    )
    membership = voronoi_cells(distances, 1 - threshold_pct / 100)
    assert all(
        (membership[a] & membership[b]).any()
        for a, b in brute_force_edges(sets, threshold_pct)
    )


def test_only_points_near_cell_boundary_are_replicated():
    distances = np.array(
        [[0.1, 0.9], [0.9, 0.1], [0.5, 0.1], [0.51, 0.1], [0.7, 1.0], [1.0, 1.0]]
    )
    cells = [
        np.flatnonzero(membership).tolist()
        for membership in voronoi_cells(distances, 0.2)
    ]
    assert cells == [[0], [1], [0, 1], [1], [0, 2], [2]]


@settings(deadline=None)
@given(SMALL_SETS, st.sampled_from([30, 60, 80, 100]), st.integers(1, 5))
def test_region_components_match_brute_force(sets, threshold_pct, n_pivots):
    ragged_sets = Ragged.of_lengths(
        np.array([member for members in sets for member in members]),
        list(map(len, sets)),
    )
    roots = join_region(
        ragged_sets,
        np.arange(len(sets)),
        JaccardJoinConfig(percent=threshold_pct, pivots=n_pivots),
    )
    assert roots.tolist() == label_components(
        brute_force_edges(sets, threshold_pct), len(sets)
    )


JOIN_CONFIGS = {
    "regions fit a task": JaccardJoinConfig(4),
    "regions are divided and tiled": JaccardJoinConfig(4, pivots=2, task_nodes=8),
}


@pytest.mark.parametrize("name", JOIN_CONFIGS)
def test_components_on_edge_cases_and_borderline_texts(
    as_if_large, side_by_side, request, name
):
    def check(name):
        texts = borderline_texts()
        random.Random(1).shuffle(texts)
        rows = [*edge_case_rows(), *assign_doc_ids(texts, 100), (None, texts[0])]
        expected = [row[:3] for row in brute_force_groups(rows, 4)]
        assert_same_rows(
            jaccard_components(
                create_documents_df(as_if_large, rows), JOIN_CONFIGS[name]
            ),
            expected,
        )

    side_by_side(request, check)


def test_components_on_sample_data(spark):
    expected = [row[:3] for row in brute_force_groups(sample_rows(), 5)]
    assert_same_rows(queries.similar_text_classes(spark, data_dir("sf0.001")), expected)


def test_pivots_alone_partition_region_with_multiple_clusters(spark, monkeypatch):
    texts = [
        apply_random_edits(generate_text(seed % 4, 150), seed % 5, seed)
        for seed in range(120)
    ]
    node_sets = build_node_sets(
        create_df(spark, assign_doc_ids(texts), "node BIGINT, text STRING"), 5
    )
    region_counts = []
    original_next_regions = metric_join._next_regions

    def record_region_count(*args):
        region_counts.append(
            original_next_regions(*args).select("region").distinct().count()
        )
        return original_next_regions(*args)

    monkeypatch.setattr(metric_join, "_next_regions", record_region_count)
    edges = find_region_edges(
        node_sets.selectExpr("0L AS region", "node"),
        node_sets,
        JaccardJoinConfig(pivots=8, task_nodes=70),
    )
    assert label_components(collect_sorted(edges), 120) == label_components(
        brute_force_edges([shingles(text, 5) for text in texts], 80), 120
    )
    assert region_counts[0] >= 4


def test_texts_sharing_only_boilerplate_are_not_candidates(spark):
    texts = [
        f"{generate_text(0, 85)} {' '.join(f'own{seed}x{n}' for n in range(15))}"
        for seed in range(200)
    ]
    node_sets = build_node_sets(
        create_df(
            spark,
            assign_doc_ids([*texts, f"{texts[7]} more"]),
            "node BIGINT, text STRING",
        ),
        4,
    )
    assert collect_sorted(find_candidate_groups(node_sets, 80)) == [(7, 7), (7, 200)]
