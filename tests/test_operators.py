"""Test the scalable window and join operators against brute-force results on small, skewed datasets."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, collect_sorted
from tidetally.operators import ordering, series
from tidetally.operators.clipping import clipped_means
from tidetally.operators.components import connected_components
from tidetally.operators.quantiles import exact_quantiles
from tidetally.operators.terms import TermMatcher, count_term_lines

SEQUENCE_SCHEMA = "key STRING, t INT, v INT"


def skewed_sequences() -> dict[str, list[int]]:
    rng = random.Random(1)
    lengths = {"hot": 300, "": 40, "one": 1, "two": 2, "warm": 60}
    return {key: [rng.randint(-50, 50) for _ in range(n)] for key, n in lengths.items()}


def sequences_to_df(spark, sequences):
    return create_df(
        spark,
        [(k, t, v) for k, values in sequences.items() for t, v in enumerate(values)],
        SEQUENCE_SCHEMA,
    )


def test_range_slices_split_hot_key(as_if_large):
    sliced_df = ordering.assign_range_slices(
        sequences_to_df(as_if_large, skewed_sequences()), "key", "t"
    )
    rows = collect_sorted(sliced_df.select("key", "t", "slice"))
    slice_ids = [slice_id for *_, slice_id in rows]
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) < len(rows) / 4


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_span_slices(as_if_large, include_current):
    sequences = skewed_sequences()
    sliced_df = ordering.assign_range_slices(
        sequences_to_df(as_if_large, sequences), "key", "t"
    )
    aggregations = {"v": F.sum, "peak": F.max}
    result = ordering.with_running_aggregates(
        sliced_df.withColumn("peak", F.col("v")),
        ["key"],
        ["t"],
        aggregations,
        include_current,
    )
    expected = []
    for key, values in sequences.items():
        cumulative = list(zip(accumulate(values), accumulate(values, max), strict=True))
        shifted = cumulative if include_current else [(None, None), *cumulative[:-1]]
        expected += [(key, t, *totals) for t, totals in enumerate(shifted)]
    assert_rows_equal(collect_sorted(result.select("key", "t", "v", "peak")), expected)


@pytest.mark.parametrize("slice_rows", [1, 3, 50])
def test_lookback_spans_slices_shorter_than_its_depth(as_if_large, slice_rows):
    sequences = skewed_sequences()
    sliced_df = sequences_to_df(as_if_large, sequences).withColumn(
        "slice", F.floor(F.col("t") / slice_rows)
    )
    result = ordering.with_lookback(
        sliced_df,
        ["key"],
        ["t"],
        7,
        lambda w: {"seen": F.collect_list("v").over(w.rowsBetween(-7, -1))},
    )
    expected = [
        (k, t, vs[max(t - 7, 0) : t])
        for k, vs in sequences.items()
        for t in range(len(vs))
    ]
    assert_rows_equal(collect_sorted(result.select("key", "t", "seen")), expected)


def test_asof_join_with_skewed_timestamps(as_if_large):
    rng = random.Random(2)
    right_rows = [(rng.choice("ab"), rng.randrange(5, 30), n) for n in range(60)]
    left_rows = [
        (rng.choice("abc"), rng.choice([10, rng.randrange(40)]), n) for n in range(200)
    ]
    result = ordering.asof_join(
        create_df(as_if_large, left_rows, SEQUENCE_SCHEMA),
        create_df(as_if_large, right_rows, SEQUENCE_SCHEMA).select(
            "key", "t", F.struct("t", "v").alias("fact")
        ),
        ["key"],
        "t",
        "fact",
    )
    expected = [
        (
            n,
            max(
                ((t, v) for k, t, v in right_rows if k == key and t <= time),
                default=(None, None),
            )[1],
        )
        for key, time, n in left_rows
    ]
    assert_rows_equal(
        collect_sorted(result.select("v", F.col("fact.v").alias("found"))), expected
    )


@pytest.mark.parametrize("bin_bits", [2, 16])
def test_exact_quantiles(as_if_large, bin_bits):
    sequences = {
        **skewed_sequences(),
        "ends": [-(2**31), 2**31 - 1, None],
        "nothing": [None],
    }
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for key, values in sequences.items():
        if non_null := sorted(v for v in values if v is not None):
            quantiles = (
                non_null[math.ceil(Fraction(p, 100) * len(non_null)) - 1]
                for p in percentiles.values()
            )
            expected.append((key, len(non_null), *quantiles))
    assert_rows_equal(
        collect_sorted(
            exact_quantiles(
                sequences_to_df(as_if_large, sequences),
                ["key"],
                "v",
                percentiles,
                bin_bits,
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    "edges_per_task", [1_000, 50], ids=["one pass", "several passes"]
)
def test_connected_components_of_chain_star_and_ring(as_if_large, edges_per_task):
    chain = random.Random(3).sample(range(300), 300)
    star = list(range(1_000, 1_100))
    ring = [2_000, 2_001, 2_002]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], n) for n in star),
        (9_000, 9_000),
    ]
    edges += [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_001, 2_000)]
    components_df = connected_components(
        create_df(as_if_large, edges, "a INT, b INT"), edges_per_task
    )
    groups = collect_sorted(
        components_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    )
    assert [nodes for _, nodes in groups] == [sorted(chain), star, ring]


def reference_sigma_clip(values: list[int]) -> tuple:
    inliers, iterations = values, 0
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        variance = sum((v - mean) ** 2 for v in inliers) / len(inliers)
        next_inliers = [v for v in inliers if (v - mean) ** 2 <= 9 * variance]
        if next_inliers == inliers:
            return (
                len(values),
                len(inliers),
                iterations,
                float(mean),
                min(inliers),
                max(inliers),
            )
        inliers, iterations = next_inliers, iterations + 1


@pytest.mark.parametrize("short_histogram", [1_000, 2], ids=["in tasks", "in passes"])
def test_sigma_clipping_matches_reference(as_if_large, short_histogram):
    sequences = {
        **skewed_sequences(),
        "exactly three deviations": [0] * 9 + [10],
        "just beyond": [0] * 10 + [10],
        "nested outliers": [-1, 0, 1] * 20 + [100, -(10**4), 10**6, 2**31 - 1],
        "both ends": [2**31 - 1, -(2**31), 2**31 - 2] * 3,
    }
    readings_df = sequences_to_df(as_if_large, sequences).toDF(
        "msg_key", "t", "reading"
    )
    expected = [
        (key, *reference_sigma_clip(values)) for key, values in sequences.items()
    ]
    assert max(row[3] for row in expected) == 4
    assert_rows_equal(
        collect_sorted(clipped_means(readings_df, short_histogram=short_histogram)),
        expected,
    )


@pytest.mark.parametrize("weight", [0.25, 0.9])
def test_ewma_carries_state_across_blocks(as_if_large, weight):
    rng = random.Random(4)
    means = [rng.choice([rng.uniform(-9, 9)] * 50 + [2.0**31]) for _ in range(4_500)]
    rows = [("k", 60 * n * n, mean) for n, mean in enumerate(means)]
    minute_means_df = create_df(
        as_if_large, rows, "msg_key STRING, minute_start BIGINT, mean_value DOUBLE"
    )
    smoothed = accumulate(means, lambda acc, mean: weight * mean + (1 - weight) * acc)
    expected = [(*row, value) for row, value in zip(rows, smoothed, strict=True)]
    assert_rows_equal(
        collect_sorted(series.with_ewma(minute_means_df, weight)), expected
    )


@pytest.mark.parametrize(
    "automaton_chars", [100, 20, 4], ids=["broadcast", "two shards", "many shards"]
)
def test_term_counts(as_if_large, automaton_chars):
    lines = [
        (1, "aaa"),
        (1, "aaa"),
        (1, ""),
        (2, "a.*b"),
        (2, "\U0001f6a7é x"),
        (3, "A%"),
    ]
    terms = list(
        enumerate(
            ["a", "a", "aa", "", None, ".*", "%", "\U0001f6a7é", "longer than any line"]
        )
    )
    expected = []
    for term_id, term in terms:
        file_ids = [
            file_id for file_id, line in lines if term is not None and term in line
        ]
        expected.append((term_id, term, len(file_ids), len(set(file_ids))))
    counts_df = count_term_lines(
        create_df(as_if_large, lines, "file_id BIGINT, line STRING"),
        create_df(as_if_large, terms, "term_id BIGINT, term STRING"),
        automaton_chars,
    )
    assert_rows_equal(collect_sorted(counts_df), expected)


@pytest.mark.parametrize(
    "automaton_chars", [10**6, 3_000], ids=["broadcast", "sharded"]
)
def test_term_matcher_agrees_with_substring_search_on_overlapping_terms(
    as_if_large, automaton_chars
):
    rng = random.Random(0)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("ab \x00é\U0001f6a7", k=rng.randint(0, max_length)))

    lines = [(n, random_text(40)) for n in range(200)]
    terms = [(n, random_text(7)) for n in range(2_000)]
    matcher = TermMatcher(
        create_df(as_if_large, terms, "term_id BIGINT, term STRING"), automaton_chars
    )
    matches_df = matcher.matches(
        create_df(as_if_large, [*lines, (-1, None)], "line_id BIGINT, line STRING"),
        "line_id",
    )
    assert_rows_equal(
        collect_sorted(matches_df),
        [(n, term_id) for n, line in lines for term_id, term in terms if term in line],
    )


@pytest.mark.parametrize(
    "terms", [[], [(1, None)], [(1, "")]], ids=["none", "null", "empty"]
)
def test_term_matcher_handles_missing_null_and_empty_terms(spark, terms):
    matcher = TermMatcher(create_df(spark, terms, "term_id BIGINT, term STRING"))
    matches_df = matcher.matches(
        create_df(spark, [(7, "x")], "line_id BIGINT, line STRING"), "line_id"
    )
    assert collect_sorted(matches_df) == [
        (7, term_id) for term_id, term in terms if term == ""
    ]
