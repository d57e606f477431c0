"""Test that streaming plans match batch results regardless of micro-batch boundaries, input order or restarts."""

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.made_up import epoch_micros, add_stream_file, make_message
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted,
    get_scan_filters,
)
from tidetally.operators import consumers
from tidetally.plans.catalog import PLANS
from tidetally.plans.statements import load_statements
from tidetally.sources.tables import COMMITS_SCHEMA, MESSAGES_SCHEMA
from tidetally.sources.topics import decode_messages, subscribe
from tidetally.streaming import hosts
from tidetally.streaming.catch_up import catch_up_host_counts
from tidetally.streaming.hosts import (
    HostCounts,
    LatestValues,
    MetricRollup,
    HostInactivityAlerts,
)

STREAMED_TABLES = ("host_messages", "text_messages", "feed_messages", "socket_lines")
ORDER_INDEPENDENT_PLANS = [
    "socket_word_count",
    "top_words_per_batch",
    "new_words",
    "sliding_word_count",
    "running_word_totals",
    "term_alerts",
    "host_batch_counts",
    "sliding_average",
    "key_sliding_average",
    "late_window_corrections",
    "latest_value_upsert",
    "host_sessions",
    "silent_host_alerts",
    "error_lines_with_readings",
    "drop_redeliveries",
    "topic_decode_archive",
]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    (commits_dir,) = output_dir.glob("**/checkpoint/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdecimal()
    )
    for file in commits_dir.glob(f"*{last_batch_id}*"):
        file.unlink()


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_PLANS)
def test_out_of_order_batches_with_replay_match_reference_sql(
    spark, tmp_path, awkward_dir, side_by_side, request, name
):
    def check(name):
        result = run_on_shuffled_increments(spark, name, tmp_path / name)
        assert_matches_sql(result, load_statements()[name], awkward_dir)

    side_by_side(request, check)


def run_on_shuffled_increments(spark, plan_name: str, base_dir: Path):
    tables = made_up.generate_edge_case_tables()
    rng = random.Random(7)
    input_dir = base_dir / "data"
    output_dir = base_dir / "output"
    input_dir.mkdir(parents=True)
    made_up.write_file(
        input_dir / "watch_terms.parquet", "watch_terms", tables["watch_terms"]
    )
    for table in STREAMED_TABLES:
        rng.shuffle(tables[table])
    # Keep the last batch small so that most of the result must come from previously persisted state.
    for batch_slice in (slice(0, 150), slice(150, -8), slice(-8, None)):
        for table in STREAMED_TABLES:
            add_stream_file(
                input_dir / f"{table}.parquet", table, tables[table][batch_slice]
            )
        PLANS[plan_name](spark, str(input_dir), str(output_dir))
    delete_last_commit(output_dir)
    return PLANS[plan_name](spark, str(input_dir), str(output_dir))


@pytest.fixture
def load(spark, tmp_path):
    """Provide a function that appends rows to the source, runs a job incrementally and returns its result."""

    def run_job(job_class, *rows):
        add_stream_file(tmp_path / "inbox", "host_messages", rows)
        job = job_class(
            decode_messages(subscribe(spark, str(tmp_path / "inbox"))),
            str(tmp_path / "job"),
        )
        return collect_sorted(job.run_available().result())

    return run_job


def test_inactivity_alert_is_raised_before_host_recovers(load):
    assert (
        load(
            HostInactivityAlerts,
            make_message(1, 0, "a", None),
            make_message(2, 300, "b", None),
        )
        == []
    )
    assert load(HostInactivityAlerts, make_message(3, 301, "b", None)) == [
        ("a", epoch_micros(0), None)
    ]
    assert load(HostInactivityAlerts, make_message(4, 400, "a", None)) == [
        ("a", epoch_micros(0), epoch_micros(400))
    ]
    assert load(HostInactivityAlerts, make_message(5, 200, "a", None)) == []


def test_on_time_messages_skip_reading_historical_intervals_and_alerts(
    spark, load, tmp_path
):
    load(
        HostInactivityAlerts,
        make_message(1, 0, "a", None),
        make_message(2, 400, "a", None),
    )
    add_stream_file(
        tmp_path / "inbox",
        "host_messages",
        [make_message(3, 401, "a", None), make_message(4, 900, "a", None)],
    )
    job = HostInactivityAlerts(
        decode_messages(subscribe(spark, str(tmp_path / "inbox"))),
        str(tmp_path / "job"),
    )
    job.table.read = job.ended.read = None
    job.run_available()
    assert load(HostInactivityAlerts) == [
        ("a", epoch_micros(0), epoch_micros(400)),
        ("a", epoch_micros(401), epoch_micros(900)),
    ]


def test_month_old_file_is_processed_after_restart(load, tmp_path):
    load(HostCounts, make_message(1, 0, "a", "1"))
    made_up.write_file(
        tmp_path / "inbox/old.parquet", "host_messages", [make_message(2, 0, "a", "1")]
    )
    os.utime(tmp_path / "inbox/old.parquet", (time.time() - 30 * 86_400,) * 2)
    assert load(HostCounts) == [(made_up.BASE_EPOCH_SECONDS + 2, "a", 2)]


def test_stale_update_does_not_override_tombstone(load):
    assert (
        load(LatestValues, make_message(1, 0, "a", "1"), make_message(3, 5, "a", None))
        == []
    )
    assert load(LatestValues, make_message(2, 4, "a", "2")) == []
    assert load(
        LatestValues, make_message(4, 5, "a", "3"), make_message(5, 6, "a", "x")
    ) == [("a", 3, epoch_micros(5), "metrics", 0, 4)]


def test_rollup_merges_each_batch_exactly_once(load, tmp_path):
    load(
        MetricRollup,
        make_message(1, 0, "a cpu", "-2"),
        make_message(2, -1, "a cpu", "9"),
    )
    rollup = load(MetricRollup, make_message(3, 60, "b cpu", "-3"))
    t0 = made_up.BASE_EPOCH_SECONDS
    assert [row for row in rollup if row[1] >= t0] == [
        ("day", t0, "cpu", 2, -5, -3, -2, -2),
        ("hour", t0, "cpu", 2, -5, -3, -2, -2),
        ("minute", t0, "cpu", 1, -2, -2, -2, -2),
        ("minute", t0 + 60, "cpu", 1, -3, -3, -3, -3),
    ]
    delete_last_commit(tmp_path)
    assert load(MetricRollup) == rollup


def test_catch_up_resumes_from_saved_offsets(spark, tmp_path):
    commits_df = create_df(
        spark,
        [
            ("job", "metrics", 0, 2, epoch_micros(0)),
            ("job", "quiet", 0, 8, epoch_micros(0)),
        ],
        COMMITS_SCHEMA,
    )
    initial_rows = [
        make_message(1, 0, "a", "1"),
        make_message(2, 0, "a", "1"),
        make_message(7, 0, "a", "1", topic="new"),
    ]
    new_rows = [
        make_message(3, 2, "b", "1"),
        *(
            make_message(n, 2, "c", "1", topic=t)
            for n in (7, 8)
            for t in ("new", "quiet")
        ),
    ]

    def run_catch_up(rows):
        return collect_sorted(
            catch_up_host_counts(
                create_df(spark, rows, MESSAGES_SCHEMA),
                commits_df,
                "job",
                str(tmp_path),
            )
        )

    assert run_catch_up(initial_rows) == [(made_up.BASE_EPOCH_SECONDS + 2, "a", 1)]
    assert run_catch_up(initial_rows + new_rows) == [
        (made_up.BASE_EPOCH_SECONDS + 4, "b", 1),
        (made_up.BASE_EPOCH_SECONDS + 4, "c", 2),
    ]
    assert run_catch_up(initial_rows + new_rows) == []


def test_catch_up_pushes_down_offset_filter(spark, awkward_dir):
    offset_ranges_df = create_df(
        spark,
        [("metrics", 0, 70, 90), ("metrics", 1, 5, 5)],
        "topic STRING, partition_no BIGINT, from_offset BIGINT, to_offset BIGINT",
    )
    unread_df = consumers.filter_by_offset_ranges(
        spark.read.parquet(f"{awkward_dir}/host_messages.parquet"), offset_ranges_df
    )
    assert (
        "GreaterThanOrEqual(msg_offset,70)"
        in get_scan_filters(unread_df)["PushedFilters"]
    )


def test_partition_size_stays_bounded_as_key_cardinality_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hosts, "_WINDOWS_PER_TASK", 300)
    for num_keys in (200, 2000):
        messages_df = create_df(
            spark,
            [
                make_message(offset, 0, f"h{offset} cpu", "1")
                for offset in range(num_keys)
            ],
            MESSAGES_SCHEMA,
        )
        job = hosts.KeySlidingAverages(messages_df, str(tmp_path / str(num_keys)))
        partition_sizes = collect_sorted(
            job.table.combine(job.summarise(messages_df))
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert (
            sum(n for _, n in partition_sizes) == 3 * num_keys
            and max(n for _, n in partition_sizes) <= 450
        )
