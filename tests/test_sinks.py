"""Test on-disk sink output and record conversion for Kafka and sockets."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tests.made_up import BASE_EPOCH_SECONDS, epoch_micros
from tests.support import query_duckdb, create_df, collect_sorted, read_text_lines
from tidetally import jobs
from tidetally.plans.catalog import PLANS
from tidetally.sinks import topics
from tidetally.sinks.batch_folders import BatchFolders
from tidetally.sinks.merged_table import MergedTable, combine_by_keys
from tidetally.sinks.tables import build_once
from tidetally.sources.lines import from_socket, socket_options
from tidetally.sources.topics import (
    decode_messages,
    from_kafka,
    kafka_options,
    origins_from_kafka,
    with_record_timestamp,
)
from tidetally.storage import SharedPath, new_scratch_path

COUNTS_SCHEMA = "batch_end BIGINT, word STRING, n BIGINT"


def test_batch_folders_round_trip_unquoted_lines(spark, tmp_path):
    counts = [(10, "", 3), (10, 'a\t"b"\\', 12), (10, "\t", 1), (20, "é 7", 1)]
    sink = BatchFolders(spark, str(tmp_path / "my-words 1"), "tsv")
    sink.write(create_df(spark, counts, COUNTS_SCHEMA))
    (tmp_path / "my-words 1-other.tsv").mkdir()
    assert read_text_lines(tmp_path / "my-words 1-10000.tsv") == [
        "\t\t1",
        "\t3",
        'a\t"b"\\\t12',
    ]
    assert collect_sorted(sink.read()) == sorted(counts)


def test_batch_folder_write_does_not_list_earlier_folders(spark, tmp_path, monkeypatch):
    listed_dirs, original_names = [], SharedPath.names
    monkeypatch.setattr(
        SharedPath,
        "names",
        lambda path: listed_dirs.append(path.name) or original_names(path),
    )
    BatchFolders(spark, str(tmp_path / "counts")).write(
        create_df(spark, [(10, "a", 1)], COUNTS_SCHEMA)
    )
    assert listed_dirs == ["batches"]


def test_batch_folder_from_previous_run_is_archived(spark, tmp_path):
    first_sink, second_sink = (
        BatchFolders(spark, str(tmp_path / "counts")) for _ in range(2)
    )
    for n, sink in enumerate([first_sink, first_sink, second_sink]):
        sink.write(create_df(spark, [(10, "a", n)], COUNTS_SCHEMA))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_superseded",
        "counts-10000",
    ]
    assert read_text_lines(tmp_path / "counts-10000") == ["a\t2"]
    assert [
        read_text_lines(archived_dir)
        for archived_dir in (tmp_path / "_superseded").iterdir()
    ] == [["a\t1"]]


def counts_table(spark, path) -> MergedTable:
    combine = combine_by_keys("batch_end", "word", n=F.sum)
    return MergedTable(
        SharedPath(spark, path), COUNTS_SCHEMA, combine, bucket=F.col("batch_end")
    )


def test_retrying_interrupted_merge_is_idempotent(spark, tmp_path):
    counts_table(spark, tmp_path).merge(
        create_df(spark, [(1, "a", 1), (-2, "a", 1), (3, "a", 1)], COUNTS_SCHEMA), 0
    )
    batch_df = create_df(spark, [(1, "a", 10), (-2, "a", 10)], COUNTS_SCHEMA)
    counts_table(spark, tmp_path).merge(batch_df, 1)
    (tmp_path / "bucket_-2_from_0_to_1").rename(tmp_path / "_never_arrived")
    counts_table(spark, tmp_path).merge(batch_df, 1)
    assert collect_sorted(counts_table(spark, tmp_path).read()) == [
        (-2, "a", 11),
        (1, "a", 11),
        (3, "a", 1),
    ]


def test_merge_compacts_only_recent_parts_and_keeps_parts_from_previous_runs(
    spark, tmp_path
):
    batch_df = create_df(spark, [(1, "a", 1)], COUNTS_SCHEMA)
    counts_table(spark, tmp_path).merge(batch_df, 0)
    table = counts_table(spark, tmp_path)
    for batch_id in range(1, 7):
        table.merge(batch_df, batch_id)
    assert collect_sorted(table.read([1])) == [(1, "a", 7)]
    batch_ranges = ["0_to_0", "0_to_3", "4_to_5", "6_to_6"]
    assert table.folder.names() == [
        f"bucket_1_from_{batch_range}" for batch_range in batch_ranges
    ]


def test_republished_files_preserve_per_host_order(as_if_large, awkward_dir, tmp_path):
    result = collect_sorted(
        PLANS["republish_by_host"](as_if_large, awkward_dir, str(tmp_path))
    )
    assert [row[:3] for row in result] == query_duckdb(
        awkward_dir,
        """SELECT host, row_number() OVER (PARTITION BY host ORDER BY us, topic, partition_no, msg_offset),
                  '(' || msg_key || ',' || msg_value || ')'
           FROM (SELECT DISTINCT * FROM readings)""",
    )
    assert len({(host, partition) for host, *_, partition in result}) == len(
        {host for host, *_ in result}
    )

    for partition_dir in tmp_path.glob("by_host/*/partition=*"):
        written_rows = [
            row
            for file in sorted(partition_dir.glob("part-*"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert (
            {row["partition_no"] for row in written_rows}
            == {int(partition_dir.name.split("=")[1])}
            <= set(range(16))
        )
        sort_keys = [(row["msg_key"], row["seq_no"]) for row in written_rows]
        assert sort_keys == sorted(sort_keys)


def test_folder_topic_retries_failed_publish(spark, tmp_path, monkeypatch):
    topic = topics.FolderTopic(
        SharedPath(spark, tmp_path / "out"), attempts=3, backoff_seconds=0
    )
    original_append, failures = topic.table.append, [OSError("down")] * 2

    def flaky_append(*args):
        if failures:
            raise failures.pop()
        original_append(*args)

    monkeypatch.setattr(topic.table, "append", flaky_append)
    messages_df = create_df(spark, [("k", "v")], "msg_key STRING, msg_value STRING")
    topic.publish(messages_df, "first")
    assert collect_sorted(topic.read("topic STRING, msg_value STRING")) == [
        ("out", "v")
    ]
    failures += [OSError("down")] * 3
    with pytest.raises(OSError):
        topic.publish(messages_df, "second")


def test_kafka_sink_publishes_with_acks_and_retries(spark, monkeypatch):
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: captured.update(options) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: captured.update(rows=collect_sorted(writer._df)),
    )
    messages_df = create_df(
        spark,
        [(None, "v", 7)],
        "msg_key STRING, msg_value STRING, origin_offset BIGINT",
    )
    topics.open_topic(spark, "kafka://b1:9092,b2:9092", "out").publish(
        messages_df, "release"
    )
    assert captured["rows"] == [(None, "v", [{"key": "origin_offset", "value": b"7"}])]
    assert (captured["kafka.bootstrap.servers"], captured["topic"]) == (
        "b1:9092,b2:9092",
        "out",
    )
    assert (
        captured["kafka.acks"],
        captured["kafka.retries"],
        captured["kafka.retry.backoff.ms"],
    ) == ("1", "100000", "1000")


def test_kafka_source_options_and_record_decoding(spark):
    assert kafka_options("kafka://b1:9092", "a,b,a") == {
        "kafka.bootstrap.servers": "b1:9092",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500000000",
        "subscribe": "a,b",
    }
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
    # The invalid UTF-8 bytes are synthetic.
    records_df = create_df(
        spark,
        [
            (b"a\xffb", None, "t", 1, 2, epoch_micros(0), 0),
            (None, b"7", "t", 1, 3, epoch_micros(0), 1),
        ],
        schema,
    )
    start_time = int(time.time())
    messages_df = decode_messages(from_kafka(records_df))
    create_time_row, log_append_time_row = collect_sorted(
        messages_df.withColumns({c: F.unix_seconds(c) for c in ("ts", "sent_at")})
    )
    assert create_time_row[3] >= start_time and create_time_row[:3] + create_time_row[
        4:
    ] == ("t", 1, 2, BASE_EPOCH_SECONDS, "a�b", None)
    assert log_append_time_row == ("t", 1, 3, BASE_EPOCH_SECONDS, None, None, "7")
    assert collect_sorted(
        with_record_timestamp(messages_df).select(F.unix_seconds("ts"))
    ) == [(BASE_EPOCH_SECONDS,), (BASE_EPOCH_SECONDS,)]


def test_numbered_feed_sends_value_only_records(spark, monkeypatch):
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: captured.update(options) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: captured.update(rows=writer._df.toArrow().to_pylist()),
    )
    jobs.numbered_feed(spark, "kafka://b1:9092", "numbers", count=1)
    assert captured == {
        "kafka.bootstrap.servers": "b1:9092",
        "topic": "numbers",
        "rows": [{"value": "Message: 1"}],
    }


def test_each_kafka_partition_is_written_by_its_own_task(spark, monkeypatch):
    assignments = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: assignments.extend(
            collect_sorted(writer._df.select("partition", F.spark_partition_id()))
        ),
    )
    messages_df = create_df(
        spark,
        [("k", "v", n) for n in range(16)],
        "msg_key STRING, msg_value STRING, partition_no BIGINT",
    )
    topics.KafkaTopic("b1:9092", "out").publish_in_order(
        messages_df, "release", ["msg_key"], 16
    )
    assert assignments == [(n, n) for n in range(16)]


def test_source_offsets_round_trip_through_kafka_headers(spark):
    schema = "msg_value STRING, origin_topic STRING, origin_partition_no BIGINT, origin_offset BIGINT"
    records_df = topics.to_kafka(
        create_df(spark, [("text", "t", 1, 2**40)], schema)
    ).withColumn("value", F.col("value").cast("binary"))
    assert collect_sorted(origins_from_kafka(records_df)) == [("t", 1, 2**40, "text")]


def test_socket_source_options_and_schema(spark):
    expected = {"host": "localhost", "port": "9999", "includeTimestamp": "true"}
    assert socket_options("socket://localhost:9999") == expected
    with pytest.raises(ValueError):
        socket_options("socket://localhost")
    lines_df = from_socket(
        create_df(
            spark, [("a b", epoch_micros(0))], "value STRING, timestamp TIMESTAMP"
        )
    )
    assert lines_df.dtypes == [
        ("line_id", "bigint"),
        ("ts", "timestamp"),
        ("line", "string"),
    ]


def test_scratch_path_uses_shared_checkpoint_dir(spark, monkeypatch):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "x")


def test_build_once_recovers_from_interrupted_build(spark, tmp_path):
    path, df = str(tmp_path / "table"), spark.range(3)
    with pytest.raises(Exception, match="lost"):
        build_once(
            spark, path, "id BIGINT", lambda: df.filter(F.raise_error("lost").isNull())
        )
    assert list(tmp_path.iterdir()) == []
    (tmp_path / "table/_temporary").mkdir(parents=True)
    assert collect_sorted(build_once(spark, path, "id BIGINT", lambda: df)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert build_once(spark, path, "id BIGINT", lambda: spark.range(9)).count() == 3
