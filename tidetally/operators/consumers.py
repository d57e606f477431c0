"""Committed offsets, lag and unread offset ranges of consumer jobs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.operators.delivery import PARTITION_KEY
from tidetally.storage import materialize

# Above this many topics, push down one global lower bound instead of a predicate per topic.
_MAX_PUSHDOWN_TOPICS = 100


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per job and partition, even if that commit is a rewind."""
    latest_commit = F.max(F.struct("committed_at", "next_offset"))
    valid_commits = commits.filter(F.col("next_offset").isNotNull())
    return valid_commits.groupBy("job_name", *PARTITION_KEY).agg(
        latest_commit.next_offset.alias("next_offset")
    )


def compute_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the committed offset, end offset and consumer lag for every job and partition.

    The committed offsets split each partition into a few segments. Messages are counted once, by
    segment, and a job's lag is the sum of the segment counts from its committed offset onwards.
    """
    committed_offsets = materialize(get_committed_offsets(commits))
    boundaries = committed_offsets.groupBy(*PARTITION_KEY).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    offset = F.col("msg_offset")
    segment_from = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= offset)
    ).alias("segment_from")
    # A bitmap with one bit per offset deduplicates records and shuffles one row for up to 64 of them.
    offset_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(offset, F.lit(64)).cast("int")
    )
    bitmaps = (
        messages.join(boundaries, PARTITION_KEY, "left")
        .groupBy(*PARTITION_KEY, segment_from, F.shiftright(offset, 6))
        .agg(
            F.bit_or(offset_bit).alias("bits"),
            F.max(offset).alias("last"),
            F.min("ts").alias("oldest"),
        )
    )
    segments = bitmaps.groupBy(*PARTITION_KEY, "segment_from").agg(
        F.sum(F.bit_count("bits")).alias("n"),
        F.max("last").alias("last"),
        F.min("oldest").alias("oldest"),
    )

    # Every job gets a row for every partition, whether or not it has committed there.
    job_names = commits.agg(F.collect_set("job_name")).scalar()
    job_segments = segments.withColumn("jobs", job_names).withColumn(
        "job_name", F.explode("jobs")
    )
    next_offset = F.col("next_offset")
    is_unread = next_offset.isNull() | (F.col("segment_from") >= next_offset)
    return (
        job_segments.join(committed_offsets, ["job_name", *PARTITION_KEY], "left")
        .groupBy("job_name", *PARTITION_KEY, "next_offset")
        .agg(
            (F.max("last") + 1).alias("end_offset"),
            F.sum(F.when(is_unread, F.col("n")).otherwise(0)).alias("n_unread"),
            F.unix_micros(F.min(F.when(is_unread, F.col("oldest")))).alias(
                "oldest_unread_us"
            ),
        )
    )


def get_unread_ranges(
    messages: DataFrame, commits: DataFrame, job_name: str
) -> DataFrame:
    """Return a job's unread offset range [from_offset, to_offset) for each partition.

    Without a committed offset, the job starts at the end of the partition.
    """
    end_offsets = messages.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )
    committed_offsets = get_committed_offsets(
        commits.filter(F.col("job_name") == job_name)
    )
    return end_offsets.join(committed_offsets, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        F.coalesce("next_offset", "end_offset").alias("from_offset"),
        F.greatest("next_offset", "end_offset").alias("to_offset"),
    )


def filter_by_offset_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the messages within their partition's offset range. ``ranges`` should be materialized.

    Each topic's minimum unread offset is pushed down, so the scan skips earlier data.
    """
    offset = F.col("msg_offset")
    unread_ranges = ranges.filter(F.col("from_offset") < F.col("to_offset"))
    min_offsets = (
        unread_ranges.groupBy("topic")
        .agg(F.min("from_offset"))
        .orderBy("topic")
        .take(_MAX_PUSHDOWN_TOPICS + 1)
    )
    if len(min_offsets) > _MAX_PUSHDOWN_TOPICS:
        pushdown_filter = offset >= unread_ranges.agg(F.min("from_offset")).first()[0]
    else:
        pushdown_filter = reduce(
            or_,
            (
                (F.col("topic") == topic) & (offset >= min_offset)
                for topic, min_offset in min_offsets
            ),
            F.lit(False),
        )
    in_range = (offset >= F.col("from_offset")) & (offset < F.col("to_offset"))
    return (
        messages.filter(pushdown_filter)
        .join(unread_ranges, PARTITION_KEY)
        .filter(in_range)
        .select(*messages.columns)
    )
