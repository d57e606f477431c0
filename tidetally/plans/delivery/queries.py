"""Exactly-once message ingestion and publishing, with delivery diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally import jobs
from tidetally.functions.messages import POSITION_COLUMNS
from tidetally.operators import backlog, consumers, delivery, feeds
from tidetally.operators.messages import valid_readings
from tidetally.sinks.topics import FolderTopic
from tidetally.sources.tables import read_table, stream_table, table_path
from tidetally.storage import SharedPath, new_scratch_path
from tidetally.streaming.archive import DecodingArchive, RecordArchive
from tidetally.streaming.catch_up import catch_up_host_counts
from tidetally.streaming.job import JobIdentity


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_messages")


def numbered_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one numbered message per row of ``feed_messages`` and return the topic's contents."""
    message_count = read_table(spark, data_dir, "feed_messages").count()
    topic = jobs.numbered_feed(
        spark, output or new_scratch_path(spark, "feed"), "numbered", message_count
    )
    return feeds.with_schedule(topic.read("msg_key STRING, msg_value STRING"))


def socket_topic_relay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relay the line stream to a topic as plain values and return the topic's contents."""
    output = output or new_scratch_path(spark, "relay")
    source = table_path(data_dir, "socket_lines")
    topic = jobs.relay_lines(
        spark, source, output, "lines", checkpoint=f"{output}/job", once=True
    )
    return topic.read("msg_key STRING, msg_value STRING").withColumns(
        {
            "n_bytes": F.octet_length("msg_value").cast("bigint"),
            "n_headers": F.lit(len(topic.headers())),
        }
    )


def republish_by_host(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish valid records keyed by host across 16 partitions, preserving per-host order."""
    output = output or new_scratch_path(spark, "by-host")
    topic = FolderTopic(SharedPath(spark, output) / "by_host")
    messages = delivery.partition_by_host(
        valid_readings(_read_messages(spark, data_dir))
    )
    release = JobIdentity.of(spark, output).release(0)
    topic.publish_in_order(
        messages, release, ["msg_key", "seq_no"], delivery.HOST_PARTITIONS
    )
    return topic.read(
        "msg_key STRING, seq_no BIGINT, msg_value STRING, partition_no BIGINT"
    ).select(
        F.col("msg_key").alias("out_key"),
        "seq_no",
        F.col("msg_value").alias("out_value"),
        F.col("partition_no").cast("int").alias("out_partition"),
    )


def drop_redeliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once host stream into a table with one row per record."""
    messages = stream_table(spark, data_dir, "host_messages")
    archive = RecordArchive(
        messages, output or new_scratch_path(spark, "records")
    ).run_available()
    return archive.result().select(*POSITION_COLUMNS, "ts_us", "msg_key", "msg_value")


def topic_decode_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the raw text topics and archive the deduplicated records by day and topic."""
    messages = stream_table(spark, data_dir, "text_messages")
    archive = DecodingArchive(
        messages, output or new_scratch_path(spark, "archive")
    ).run_available()
    return archive.result().select(
        *POSITION_COLUMNS, "ts_us", "utc_day", "key_text", "value_text", "damaged"
    )


def resume_from_commits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-batch host counts from the ``enrich`` job's committed offsets, then commit new offsets."""
    commits = read_table(spark, data_dir, "consumer_commits")
    output = output or new_scratch_path(spark, "catch-up")
    return catch_up_host_counts(
        _read_messages(spark, data_dir), commits, "enrich", output
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between each job's committed offset and the end of each partition."""
    return consumers.compute_lag(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "consumer_commits")
    )


def sender_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages that producer retries wrote at new offsets."""
    return delivery.find_retries(_read_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offsets missing from each partition to detect message loss."""
    return delivery.find_offset_gaps(_read_messages(spark, data_dir))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's throughput per minute and its busiest partition's share."""
    return delivery.load_per_minute(_read_messages(spark, data_dir))


def batch_backlog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the job's simulated hourly backlog at each of three processing capacities."""
    return backlog.hourly_backlog(_read_messages(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile delivery latency per topic and hour, including missing send times and clocks that run ahead."""
    return delivery.delay_profile(_read_messages(spark, data_dir))


def lateness_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each lateness threshold would drop with event-time batching."""
    return delivery.count_late_messages(_read_messages(spark, data_dir))


def feed_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run of each numbered feed for missing, duplicate and malformed messages."""
    return delivery.audit_feeds(read_table(spark, data_dir, "feed_messages"))
