"""Tests for the enrichment job's logic, state and recovery, using synthetic messages."""

import os
import random
from collections import Counter
from fractions import Fraction
from math import floor

import pytest
from tests.made_up import BASE_EPOCH_SECONDS, add_stream_file, make_message
from tests.support import collect_sorted
from tidetally import jobs
from tidetally.functions.periods import Timing

# Each entry is (message, batch end in seconds, effective average, host counts for the batch).
SCENARIO = [
    (make_message(1, 0.5, "h1 cpu", "10"), 2, 0, "(h1, Counts: 2) (h2, Counts: 1) "),
    (make_message(2, 1, "h2 cpu", "20"), 2, 0, "(h1, Counts: 2) (h2, Counts: 1) "),
    (make_message(3, 1.999, "h1 mem", "31"), 2, 0, "(h1, Counts: 2) (h2, Counts: 1) "),
    # The batch ends on a window boundary, so the window's mean of 15.5 includes this message.
    (make_message(4, 9, "h2", "1"), 10, 16, "(h2, Counts: 1) "),
    (make_message(5, 10, "h1 cpu", "100"), 12, 16, "(h1, Counts: 1) "),
    (make_message(6, 21, "h3 io", "-2"), 22, 32, "(h3, Counts: 1) "),
    (make_message(7, 23, "h3 io", "-3"), 24, 32, "(h3, Counts: 1) "),
    # The mean of -2.5 is forward-filled across empty windows.
    (make_message(8, 95, "h1 cpu", "7"), 96, -2, "(h1, Counts: 1) "),
    (make_message(9, 99, "h2 cpu", "+08"), 100, 8, "(h2, Counts: 1) "),
]
ROWS = [row for row, *_ in SCENARIO]
EXPECTED_ENRICHED = [
    (row[2], BASE_EPOCH_SECONDS + end, average, host_counts)
    for row, end, average, host_counts in SCENARIO
]
SCHEMA = "msg_offset BIGINT, batch_end BIGINT, avg_value BIGINT, host_counts STRING"


class Crash(Exception):
    pass


def simulate_batches(rows: list[tuple], timing: Timing) -> list[tuple]:
    """Compute the expected enrichment of (second, host, value) rows in plain Python, one batch at a time."""
    average, result = 0, []
    min_ts, max_ts = min(rows)[0], max(rows)[0]
    for end in range(
        min_ts - min_ts % timing.batch + timing.batch,
        max_ts + timing.batch + 1,
        timing.batch,
    ):
        if end % timing.slide == 0 and (
            window_values := [v for ts, _, v in rows if end - timing.window <= ts < end]
        ):
            average = floor(
                Fraction(sum(window_values), len(window_values)) + Fraction(1, 2)
            )
        host_counts = Counter(
            host for ts, host, _ in rows if end - timing.batch <= ts < end
        )
        summary = "".join(
            f"({host}, Counts: {n}) " for host, n in sorted(host_counts.items())
        )
        result += [(end, average, summary)] * host_counts.total()
    return result


TIMINGS = [Timing(), Timing(5, 5, 5), Timing(30, 300, 60)]


def test_publishes_enriched_messages(spark, tmp_path):
    add_stream_file(
        tmp_path / "broker/metrics",
        "host_messages",
        [*ROWS, make_message(1, 1, None, None, topic="other")],
    )
    jobs.enrich(
        spark,
        str(tmp_path / "broker"),
        "metrics,metrics",
        "out",
        str(tmp_path / "job"),
        once=True,
    )
    published_df = spark.read.option("recursiveFileLookup", "true").parquet(
        str(tmp_path / "broker/out")
    )
    rows = collect_sorted(
        published_df.select("origin_offset", "topic", "msg_key", "msg_value")
    )
    assert rows[0] == (
        1,
        "out",
        "SP",
        "Message: (h1 cpu,10), Average Value: 0, Host Counts: (h1, Counts: 2) (h2, Counts: 1) ",
    )
    assert (
        rows[-1][3]
        == "Message: (h2 cpu,+08), Average Value: 8, Host Counts: (h2, Counts: 1) "
    )
    assert len(rows) == len(ROWS)


SPLIT_STRATEGIES = {
    "stored order": lambda rows: [
        rows[start : start + 300] for start in range(0, len(rows), 300)
    ],
    "by topic": lambda rows: [
        [row for row in rows if row[0] == topic]
        for topic in sorted({row[0] for row in rows})
    ],
    "newest first": lambda rows: [
        sorted(rows, key=lambda row: -row[3])[part::3]
        for part in random.Random(0).sample(range(3), 3)
    ],
}
