"""Test that sketch estimates match exact results within their stated error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.made_up import epoch_micros, add_stream_file
from tests.support import data_dir, query_duckdb, collect_sorted
from tidetally.plans.catalog import PLANS
from tidetally.sources.lines import stream_lines
from tidetally.streaming.words import HeavyHitterWords


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.01")


def assert_distinct_counts_are_close(
    estimated: list[tuple], exact: list[tuple]
) -> None:
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    errors = [
        (abs(estimated_row[-1] - exact_row[-1]), exact_row[-1])
        for estimated_row, exact_row in zip(estimated, exact, strict=True)
    ]
    assert sum(error > 0.05 * n + 1 for error, n in errors) <= math.ceil(
        len(errors) / 100
    )
    assert all(error <= 0.15 * n + 2 for error, n in errors)


def test_approx_distinct_words(spark, folder):
    exact = query_duckdb(
        folder,
        """SELECT grain, sec // seconds * seconds, topic, count(*), count(DISTINCT word)
           FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS seconds
                 FROM words WHERE origin = 'topics') GROUP BY 1, 2, 3""",
    )
    assert_distinct_counts_are_close(
        collect_sorted(PLANS["approx_distinct_words"](spark, folder)), exact
    )


def test_approx_active_hosts(spark, folder):
    exact = query_duckdb(
        folder,
        """SELECT window_end, count(*), count(DISTINCT host)
           FROM (SELECT host, (sec // 600 + unnest(range(1, 7))) * 600 AS window_end FROM keyed) GROUP BY 1""",
    )
    assert_distinct_counts_are_close(
        collect_sorted(PLANS["approx_active_hosts"](spark, folder)), exact
    )


def test_approx_word_lookup(spark, folder):
    counts = dict(
        query_duckdb(
            folder,
            "SELECT word, count(*) FROM words WHERE origin = 'topics' GROUP BY 1",
        )
    )
    terms = dict(
        query_duckdb(
            folder, "SELECT term_id, term FROM watch_terms WHERE term IS NOT NULL"
        )
    )
    total = sum(counts.values())
    rows = collect_sorted(PLANS["approx_word_lookup"](spark, folder))
    assert [(term_id, n_words) for term_id, _, n_words in rows] == [
        (term_id, total) for term_id in terms
    ]
    errors = [estimate - counts.get(terms[term_id], 0) for term_id, estimate, _ in rows]
    assert min(errors) >= 0
    assert sum(e <= total / 10_000 for e in errors) >= 0.95 * len(errors)


def test_approx_percentiles(spark, folder):
    exact = query_duckdb(
        folder,
        "SELECT sec // 3600 * 3600, metric, list(reading ORDER BY reading) FROM readings GROUP BY 1, 2",
    )
    rows = collect_sorted(PLANS["approx_value_percentiles"](spark, folder))
    assert [row[:3] for row in rows] == [
        (hour, metric, len(values)) for hour, metric, values in exact
    ]
    for (*_, n, p50, p95, p99), (*_, values) in zip(rows, exact, strict=True):
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * n
            assert bisect_right(values, estimate) >= (quantile - 0.005) * n


def assert_heavy_hitters(
    rows: list[tuple], counts: Counter, min_support: float
) -> None:
    total = counts.total()
    reported_words = {word for word, *_ in rows}
    assert {
        word for word, n in counts.items() if n >= min_support * total
    } <= reported_words
    for word, estimate, n_words in rows:
        assert n_words == total and counts[word] >= min_support / 2 * total
        assert 0 <= counts[word] - estimate <= min_support / 8 * total


def test_approx_heavy_hitters(spark, folder):
    counts = Counter(
        dict(
            query_duckdb(
                folder,
                "SELECT word, count(*) FROM words WHERE origin = 'socket' GROUP BY 1",
            )
        )
    )
    assert_heavy_hitters(
        collect_sorted(PLANS["approx_heavy_words"](spark, folder)), counts, 0.002
    )


def test_heavy_hitter_error_and_state_size_stay_bounded_across_merges(spark, tmp_path):
    rng, counts = random.Random(1), Counter()
    for batch_id in range(4):
        words = [f"rare{rng.randrange(3_000)}" for _ in range(900)]
        words += ["steady"] * 55 + [f"burst{batch_id}"] * 60 * batch_id
        counts.update(words)
        add_stream_file(
            tmp_path / "lines",
            "socket_lines",
            [(n, epoch_micros(0), word) for n, word in enumerate(words)],
        )
    lines_df = stream_lines(spark, str(tmp_path / "lines"), {"maxFilesPerTrigger": "1"})
    job = HeavyHitterWords(lines_df, str(tmp_path / "job"), share=0.04).run_available()
    assert job.table.read().count() == 201
    assert_heavy_hitters(collect_sorted(job.result()), counts, 0.04)
