"""Tests for the change log of batch aggregates: versioning, incremental processing and corrections."""

import random

import pytest
from pyspark.sql import functions as F

from tests.made_up import (
    BASE_EPOCH_SECONDS,
    add_stream_file,
    make_message,
    write_tables,
)
from tests.support import assert_matches_sql, collect_sorted
from tests.test_enrichment import EXPECTED_ENRICHED, ROWS, Crash
from tidetally import jobs
from tidetally.functions.periods import HOUR, Timing
from tidetally.operators import changes
from tidetally.plans.statements import load_statements
from tidetally.sinks.topics import to_kafka
from tidetally.sources.topics import published_from_kafka, read_topic


def start(spark, base_dir, *args, **kwargs):
    base_args = str(base_dir / "inbox"), "metrics", "out", "log", str(base_dir / "job")
    return jobs.change_log_job(
        spark, *base_args, *args, destination=str(base_dir), **kwargs
    )


def read_change_log(spark, base_dir):
    return read_topic(spark, str(base_dir), "log", changes.LOG_SCHEMA)


def read_versions(spark, base_dir):
    host_counts = F.col("msg_value").alias("host_counts")
    return read_change_log(spark, base_dir).select(
        "batch_end", "version_no", "as_of", host_counts, "avg_value"
    )


def generate_sparse_late_messages(n: int) -> list[tuple]:
    """Generate messages arriving over six hours, many of them hours late, with event times in and between bursts."""
    rng, rows = random.Random(4), []
    for offset in range(n):
        sent_at = rng.choice(
            [
                rng.uniform(-5 * HOUR, 6 * HOUR),
                rng.randrange(-5, 6) * HOUR + rng.uniform(-40, 40),
            ]
        )
        arrived_at = max(sent_at, rng.uniform(0, 6 * HOUR))
        rows.append(
            make_message(
                offset,
                arrived_at,
                f"h{offset % 3} cpu",
                str(rng.randint(-9, 9)),
                sent=sent_at,
            )
        )
    return sorted(rows, key=lambda row: row[3])


@pytest.fixture(scope="module")
def logged(spark, tmp_path_factory):
    """Return the directory of a job that crashed and was then restarted.

    The first run processes two as-of times per step and crashes while writing the second step's state.
    """
    base_dir = tmp_path_factory.mktemp("changes")
    add_stream_file(
        base_dir / "inbox", "host_messages", generate_sparse_late_messages(90)
    )
    job = start(spark, base_dir, moments_per_step=2)
    original_merge, steps = job.latest.merge, []

    def partially_merge_then_crash(versions, step, touched=None):
        steps.append(step)
        if step == steps[0]:
            return original_merge(versions, step, touched)
        original_merge(
            versions.filter(F.col("batch_end") <= BASE_EPOCH_SECONDS),
            step,
            range(BASE_EPOCH_SECONDS // HOUR - 6, BASE_EPOCH_SECONDS // HOUR),
        )
        raise Crash

    job.latest.merge = partially_merge_then_crash
    with pytest.raises(Crash):
        job.run_available()
    start(spark, base_dir).run_available()
    return base_dir


def test_incremental_log_matches_batch_result_after_crash(spark, logged, tmp_path):
    tables_dir = write_tables(
        tmp_path, {"host_messages": generate_sparse_late_messages(90)}
    )
    rows = assert_matches_sql(
        read_versions(spark, logged), load_statements()["batch_change_log"], tables_dir
    )
    assert len(list((logged / "log").iterdir())) == 3
    assert max(version_no for _, version_no, *_ in rows) >= 3


def test_streaming_output_matches_batch_result_after_late_row_correction(
    spark, tmp_path
):
    pending_files = [[row for row in ROWS if row != ROWS[1]], [ROWS[1]]]
    job = start(spark, tmp_path, 2, by_sending_time=False)
    (tmp_path / "inbox").mkdir()
    job.run_until_stopped(
        0.05,
        when_caught_up=lambda: (
            add_stream_file(tmp_path / "inbox", "host_messages", pending_files.pop(0))
            if pending_files
            else job.request_stop()
        ),
    )
    second_versions_df = (
        read_versions(spark, tmp_path)
        .filter("version_no = 2")
        .select("batch_end", "avg_value")
    )
    assert collect_sorted(second_versions_df) == [
        (BASE_EPOCH_SECONDS + 2, 0),
        (BASE_EPOCH_SECONDS + 10, 16),
        (BASE_EPOCH_SECONDS + 12, 16),
        (BASE_EPOCH_SECONDS + 22, 32),
        (BASE_EPOCH_SECONDS + 24, 32),
    ]
    corrected_df = jobs.apply_changes(
        spark, str(tmp_path), "out", "log", str(tmp_path / "corrected")
    )
    host_counts = F.substring_index("msg_value", "Host Counts: ", -1)
    assert (
        collect_sorted(
            corrected_df.select("origin_offset", "batch_end", "avg_value", host_counts)
        )
        == EXPECTED_ENRICHED
    )


def test_log_entries_round_trip_through_kafka_format(spark, logged):
    log_df = read_change_log(spark, logged)
    assert collect_sorted(
        published_from_kafka(to_kafka(log_df), changes.LOG_SCHEMA)
    ) == collect_sorted(log_df)


def test_complete_log_corrects_messages_without_reading_msg_value(as_if_large, logged):
    messages_df = read_topic(as_if_large, str(logged), "out", changes.VERSIONED_SCHEMA)
    log_df = read_change_log(as_if_large, logged)
    unreadable_df = messages_df.withColumn(
        "msg_value", F.raise_error(F.lit("a text was read")).cast("string")
    )
    assert collect_sorted(changes.corrected(unreadable_df, log_df)) == collect_sorted(
        changes.corrected(messages_df, log_df)
    )
    assert collect_sorted(
        changes.corrected(messages_df, log_df.limit(0))
    ) == collect_sorted(messages_df)
