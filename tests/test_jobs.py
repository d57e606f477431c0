"""End-to-end tests for the main jobs, run through the CLI."""

import os
import signal
import time

import pytest

from tests import made_up
from tests.made_up import (
    LINE_WORDS,
    BASE_EPOCH_SECONDS,
    epoch_micros,
    add_stream_file,
    make_message,
)
from tests.support import create_df, collect_sorted, read_text_lines
from tidetally import cli, jobs
from tidetally.operators.feeds import with_schedule
from tidetally.sinks.topics import open_topic
from tidetally.streaming.feed import NumberedFeed


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the test SparkSession and returns its exit code and output."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n"])
def test_line_report(run, tmp_path, ending):
    (tmp_path / "lines.txt").write_bytes(ending.join(LINE_WORDS).encode())
    assert run("line-report", tmp_path) == (0, "Lines with a: 7, lines with b: 5\n")


def test_line_report_with_empty_file_and_custom_literals(run, tmp_path):
    (tmp_path / "empty.txt").touch()
    assert run("line-report", tmp_path, "--literals", "x.y") == (
        0,
        "Lines with x.y: 0\n",
    )


def test_socket_word_count_and_compaction(spark, run, tmp_path):
    lines = [(n, epoch_micros(0), line) for n, line in enumerate(LINE_WORDS)]
    add_stream_file(
        tmp_path / "lines",
        "socket_lines",
        [*lines, (20, epoch_micros(3_599), "a"), (21, epoch_micros(3_600), "a")],
    )
    run("socket-word-count", tmp_path / "lines", tmp_path / "out/completed", "--once")
    assert sorted(os.listdir(tmp_path / "out")) == [
        f"completed-{BASE_EPOCH_SECONDS + s}000.tsv" for s in (10, 3_600, 3_610)
    ]
    output_lines = read_text_lines(
        tmp_path / f"out/completed-{BASE_EPOCH_SECONDS + 10}000.tsv"
    )
    assert len(output_lines) == 10 and {"a\t6", "\t3", "b\t2", "b\t\t1"} < set(
        output_lines
    )

    run(
        "compact-word-folders",
        tmp_path / "out/completed",
        tmp_path / "hourly",
        "--suffix",
        "tsv",
    )
    hourly_df = spark.read.parquet(str(tmp_path / "hourly")).filter("word = 'a'")
    assert collect_sorted(hourly_df) == [
        (BASE_EPOCH_SECONDS, "a", 7, 2),
        (BASE_EPOCH_SECONDS + 3_600, "a", 1, 1),
    ]


def test_late_lines_are_merged_into_their_batch_output(run, tmp_path):
    for rows in (
        [make_message(1, 59, None, "a b"), make_message(2, 61, None, "c")],
        [make_message(3, 0, None, "a")],
    ):
        add_stream_file(tmp_path / "broker", "feed_messages", rows)
        options = ("--once", "--checkpoint", tmp_path / "job")
        run(
            "topic-word-count",
            tmp_path / "broker",
            "metrics",
            tmp_path / "n",
            60,
            *options,
        )
    assert read_text_lines(tmp_path / f"n-{BASE_EPOCH_SECONDS + 60}000") == [
        "a\t2",
        "b\t1",
    ]
    assert read_text_lines(tmp_path / f"n-{BASE_EPOCH_SECONDS + 120}000") == ["c\t1"]


def test_wall_clock_ignores_message_timestamps(spark, tmp_path):
    def run_word_count():
        kwargs = {"clock": "wall", "checkpoint": str(tmp_path / "job"), "once": True}
        return collect_sorted(
            jobs.topic_word_count(
                spark,
                str(tmp_path / "broker"),
                "metrics",
                str(tmp_path / "n"),
                **kwargs,
            ).result()
        )

    start_time = time.time()
    add_stream_file(
        tmp_path / "broker", "feed_messages", [make_message(1, 0, None, "backlog")]
    )
    assert run_word_count() == []
    add_stream_file(
        tmp_path / "broker",
        "feed_messages",
        [make_message(2, 0, None, "past"), make_message(3, 10**9, None, "future")],
    )
    (batch_end, *_), _ = rows = run_word_count()
    assert [row[:2] for row in rows] == [(batch_end, "future"), (batch_end, "past")]
    assert start_time < batch_end <= time.time() + 10


def test_wall_clock_output_is_written_once_and_replay_keeps_batch_time(spark, tmp_path):
    def create_job():
        kwargs = {"clock": "wall", "checkpoint": str(tmp_path / "job")}
        args = str(tmp_path / "broker"), "metrics", str(tmp_path / "out/n"), 10**6
        return jobs.topic_word_count_job(spark, *args, **kwargs)

    def crash(_):
        raise InterruptedError

    first_run = create_job()
    add_stream_file(
        tmp_path / "broker", "feed_messages", [make_message(1, 0, None, "one")]
    )
    first_run.run_available()
    (first_dir,) = (tmp_path / "out").iterdir()
    original_files = sorted(first_dir.iterdir())

    add_stream_file(
        tmp_path / "broker", "feed_messages", [make_message(2, 0, None, "one two")]
    )
    with pytest.raises(InterruptedError):
        create_job().run_until_stopped(0.05, crash)
    create_job().run_available()
    (second_dir,) = set((tmp_path / "out").iterdir()) - {first_dir}
    assert (sorted(first_dir.iterdir()), read_text_lines(first_dir)) == (
        original_files,
        ["one\t1"],
    )
    assert (
        int(second_dir.name[2:]) - int(first_dir.name[2:]),
        read_text_lines(second_dir),
    ) == (10**9, ["one\t1", "two\t1"])


def test_words_with_line_breaks_are_compacted_from_job_table(spark, run, tmp_path):
    add_stream_file(
        tmp_path / "broker",
        "feed_messages",
        [
            make_message(1, 0, None, "a\nb c\r"),
            make_message(2, 10, None, "c\r"),
            make_message(3, 20, None, "d"),
        ],
    )
    run(
        "topic-word-count",
        tmp_path / "broker",
        "metrics",
        tmp_path / "n",
        "--once",
        "--checkpoint",
        tmp_path / "job",
    )
    run(
        "compact-word-folders",
        tmp_path / "n",
        tmp_path / "hourly",
        "--checkpoint",
        tmp_path / "job",
        "--until",
        BASE_EPOCH_SECONDS + 20,
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "hourly"))) == [
        (BASE_EPOCH_SECONDS, "a\nb", 1, 1),
        (BASE_EPOCH_SECONDS, "c\r", 2, 2),
    ]
    later_batches_df = jobs.compact_word_folders(
        spark,
        str(tmp_path / "n"),
        str(tmp_path / "later"),
        after=BASE_EPOCH_SECONDS + 10,
    )
    assert collect_sorted(later_batches_df) == [
        (BASE_EPOCH_SECONDS, "c\r", 1, 1),
        (BASE_EPOCH_SECONDS, "d", 1, 1),
    ]
    with pytest.raises(Exception, match="a line without a count"):
        jobs.compact_word_folders(spark, str(tmp_path / "n"), str(tmp_path / "all"))


def test_relayed_lines_can_be_counted(run, tmp_path):
    add_stream_file(
        tmp_path / "lines",
        "socket_lines",
        [
            (1, epoch_micros(0), "a b"),
            (2, epoch_micros(0), "a b"),
            (3, epoch_micros(0), ""),
        ],
    )
    run("relay", tmp_path / "lines", tmp_path / "broker", "lines", "--once")
    run("topic-word-count", tmp_path / "broker", "lines", tmp_path / "out/n", "--once")
    (output_dir,) = (tmp_path / "out").iterdir()
    assert read_text_lines(output_dir) == ["\t1", "a\t2", "b\t2"]


def test_read_enriched_deduplicates_and_parses_arbitrary_keys(spark, run, tmp_path):
    # Synthetic input: a key that mimics the message format, plus malformed messages.
    adversarial_key = "h1,7), Average Value: 9, Host Counts: (h1, Counts: 5) \n"
    add_stream_file(
        tmp_path / "broker/in",
        "host_messages",
        [
            make_message(1, 9, adversarial_key, "+4"),
            make_message(2, 9, "", "-1"),
            make_message(3, 9, " x", "0"),
        ],
    )
    for checkpoint_name in ("first", "again"):
        run(
            "enrich",
            tmp_path / "broker",
            "metrics",
            "out",
            tmp_path / checkpoint_name,
            "--once",
        )
    malformed = [
        None,
        "",
        "Message: 1",
        "Message: (a,1), Average Value: 0, Host Counts: (b, Counts: 1) ",
        "Message: (a,x), Average Value: 0, Host Counts: (a, Counts: 1) ",
    ]
    schema = "origin_topic STRING, origin_partition_no BIGINT, origin_offset BIGINT, msg_value STRING"
    open_topic(spark, str(tmp_path / "broker"), "out").publish(
        create_df(
            spark, [("t", 0, n, text) for n, text in enumerate(malformed)], schema
        ),
        "broken",
    )
    reader = jobs.read_enriched(
        spark,
        str(tmp_path / "broker"),
        "out",
        str(tmp_path / "reader"),
        once=True,
        source_options={"maxFilesPerTrigger": "4"},
    )
    assert [row[2:] for row in collect_sorted(reader.result())] == [
        (1, adversarial_key, 4, 1, 2, 3, 1),
        (2, "", -1, 1, 2, 3, 2),
        (3, " x", 0, 1, 2, 3, 2),
    ]
    assert [row[3] for row in collect_sorted(reader.malformed())] == malformed


def test_feed_can_be_counted_but_not_enriched(run, tmp_path):
    run("feed", tmp_path / "broker", "numbers", "--count", 3)
    run(
        "topic-word-count", tmp_path / "broker", "numbers", tmp_path / "out/n", "--once"
    )
    (output_dir,) = (tmp_path / "out").iterdir()
    assert read_text_lines(output_dir) == ["1\t1", "2\t1", "3\t1", "Message:\t3"]
    exit_code, output = run(
        "enrich", tmp_path / "broker", "numbers", "out", tmp_path / "job", "--once"
    )
    assert exit_code == 1 and "null_key in topic numbers" in output


def test_streaming_feed_runs_until_sigterm(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path), "numbers")
    original_handler = signal.getsignal(signal.SIGTERM)

    def terminate_after_second_batch(batch_id):
        if batch_id == 1:
            os.kill(os.getpid(), signal.SIGTERM)

    NumberedFeed(spark, str(tmp_path / "_job"), topic).run_until_stopped(
        1, terminate_after_second_batch
    )
    rows = collect_sorted(with_schedule(topic.read("msg_key STRING, msg_value STRING")))
    assert len(rows) >= 10
    assert rows == [
        (n, None, f"Message: {n}", 100 * (n - 1)) for n in range(1, len(rows) + 1)
    ]
    assert signal.getsignal(signal.SIGTERM) is original_handler


def test_stop_command_stops_only_the_current_run(spark, run, tmp_path):
    job_dir = str(tmp_path / "_job")
    with pytest.raises(ValueError, match="no job has run"):
        run("stop", job_dir)
    for _ in range(2):
        batch_ids = []
        feed = NumberedFeed(spark, job_dir, open_topic(spark, str(tmp_path), "numbers"))
        feed.run_until_stopped(
            1,
            lambda batch_id, batch_ids=batch_ids: batch_ids.append(batch_id)
            or run("stop", job_dir),
        )
        assert batch_ids, "a request for an earlier run must not stop this one"


def test_follow_with_rate_limited_micro_batches(run, tmp_path):
    for offset in (1, 2):
        add_stream_file(
            tmp_path / "broker",
            "host_messages",
            [make_message(offset, 0, "h1 cpu", "1")],
        )
    rate_limit_args = "--source-option", "maxFilesPerTrigger=1"
    _, output = run(
        "follow",
        "host-counts",
        tmp_path / "broker",
        tmp_path / "job",
        "--once",
        *rate_limit_args,
    )
    assert f"|{BASE_EPOCH_SECONDS + 2}|  h1|  2|" in output
    assert (tmp_path / "job/checkpoint/commits/1").exists()


def test_query_writes_result_to_parquet(spark, run, tmp_path):
    tables_dir = made_up.write_tables(
        tmp_path, {"socket_lines": [(5, epoch_micros(0), " a")]}
    )
    run("query", "line_tokens", tables_dir, "--output", tmp_path / "out")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [
        (5, 1, ""),
        (5, 2, "a"),
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ["enrich", "kafka://b:9092", "in", "out"],
        ["topic-word-count", "kafka://b:9092", "in"],
        ["topic-word-count", "kafka://b:9092", "in", "out", "0"],
        ["feed", "kafka://b:9092"],
    ],
)
def test_cli_rejects_missing_or_invalid_arguments(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_job_functions_reject_missing_arguments(spark):
    with pytest.raises(ValueError, match="output_topic, checkpoint"):
        jobs.enrich(spark, "kafka://b:9092", "in", "", None)
    with pytest.raises(ValueError, match="topics"):
        jobs.topic_word_count(spark, "kafka://b:9092", "", "out")
