"""Message delivery checks: retries, offset gaps, load, latency and numbered feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidetally.functions import messages as parts
from tidetally.functions.messages import ARRIVAL_ORDER
from tidetally.functions.numbers import floor_div, floor_to
from tidetally.functions.periods import (
    HOUR,
    MINUTE,
    period_end,
    period_start,
    sending_time,
)
from tidetally.operators.messages import records
from tidetally.operators.ordering import (
    SLICE,
    assign_range_slices,
    with_lookback,
    with_running_aggregates,
)
from tidetally.operators.quantiles import exact_quantiles
from tidetally.storage import materialize

PARTITION_KEY = ["topic", "partition_no"]
LATENESS_LIMITS = (0, 10, 60, 600)
HOST_PARTITIONS = 16

_OFFSETS_PER_SLICE = 2**16


def find_retries(messages: DataFrame) -> DataFrame:
    """Return the records that duplicate the topic, send time and payload of an earlier record."""
    dedup_keys = ["topic", "sent_at", "msg_key", "msg_value"]
    position = F.struct("ts", "partition_no", "msg_offset")
    timestamped = messages.filter(F.col("sent_at").isNotNull()).select(
        *dedup_keys, position.alias("place")
    )
    position_ranges = timestamped.groupBy(*dedup_keys).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    # Duplicates are rare, so this side of the join is a small fraction of the table.
    originals = materialize(
        position_ranges.filter(F.col("first") != F.col("last")).drop("last")
    )
    join_condition = [
        timestamped[name].eqNullSafe(originals[name]) for name in dedup_keys
    ]
    duplicates = timestamped.join(originals, join_condition).filter(
        F.col("place") != F.col("first")
    )
    return duplicates.select(
        timestamped.topic,
        "place.partition_no",
        "place.msg_offset",
        F.col("first.partition_no").alias("first_partition_no"),
        F.col("first.msg_offset").alias("first_offset"),
        (F.unix_micros("place.ts") - F.unix_micros("first.ts")).alias("after_us"),
    ).distinct()


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each partition."""
    offset = F.col("msg_offset")
    deduplicated = records(messages, F.unix_micros("ts").alias("after_us"))
    sliced = deduplicated.withColumn(SLICE, floor_div(offset, _OFFSETS_PER_SLICE))

    def build_lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "below": F.lag(offset).over(window_spec),
            "before_us": F.lag("after_us").over(window_spec),
        }

    with_previous = with_lookback(
        sliced, PARTITION_KEY, ["msg_offset"], 1, build_lag_columns
    )
    return with_previous.filter(offset - 1 > F.col("below")).select(
        *PARTITION_KEY,
        (F.col("below") + 1).alias("gap_from"),
        (offset - 1).alias("gap_to"),
        (offset - 1 - F.col("below")).alias("n_missing"),
        "before_us",
        "after_us",
    )


def load_per_minute(messages: DataFrame, batch_seconds: int = 2) -> DataFrame:
    """Return the row count, byte count, busiest partition and peak batch size per topic and minute."""
    size_bytes = sum(
        F.coalesce(F.octet_length(name), F.lit(0)).cast("bigint")
        for name in ("msg_key", "msg_value")
    )
    partition_batch_totals = messages.groupBy(
        *PARTITION_KEY, period_start("ts", batch_seconds).alias("batch_start")
    ).agg(F.count("*").alias("n"), F.sum(size_bytes).alias("n_bytes"))
    by_minute = ["topic", "minute_start"]
    by_partition = [*by_minute, "partition_no"]
    by_batch = [*by_minute, "batch_start"]
    totals = (
        partition_batch_totals.withColumn(
            "minute_start", floor_to(F.col("batch_start"), MINUTE)
        )
        .groupingSets([by_partition, by_batch], *by_partition, "batch_start")
        .agg(F.sum("n").alias("n"), F.sum("n_bytes").alias("n_bytes"))
    )

    def when_partition_row(value: Column) -> Column:
        return F.when(F.col("partition_no").isNotNull(), value)

    top_partition = F.min(
        when_partition_row(F.struct((-F.col("n")).alias("less"), "partition_no"))
    )
    n = F.sum(when_partition_row(F.col("n")))
    return totals.groupBy(*by_minute).agg(
        n.alias("n"),
        F.sum(when_partition_row(F.col("n_bytes"))).alias("n_bytes"),
        F.count("partition_no").alias("n_partitions"),
        top_partition.partition_no.alias("top_partition_no"),
        (-top_partition.less / n).alias("top_share"),
        F.max(F.when(F.col("partition_no").isNull(), F.col("n"))).alias(
            "peak_batch_rows"
        ),
    )


def delay_profile(messages: DataFrame) -> DataFrame:
    """Return delivery latency statistics per topic and hour, with exact percentiles."""
    by_hour = ["topic", "hour_start"]
    delay = F.col("delay_us")
    delays = messages.select(
        "topic",
        period_start("ts", HOUR).alias("hour_start"),
        (F.unix_micros("ts") - F.unix_micros("sent_at")).alias("delay_us"),
    )
    counts = delays.groupBy(*by_hour).agg(
        F.count("*").alias("n"),
        F.count_if(delay.isNull()).alias("n_no_clock"),
        F.count_if(delay < 0).alias("n_ahead"),
    )
    percentiles = {"p50_us": 50, "p99_us": 99, "max_us": 100}
    quantiles = exact_quantiles(
        delays, by_hour, "delay_us", percentiles, bin_bits=20
    ).drop("n")
    return counts.join(quantiles, by_hour, "left")


def count_late_messages(
    messages: DataFrame,
    lateness_limits: Sequence[int] = LATENESS_LIMITS,
    batch_seconds: int = 2,
) -> DataFrame:
    """Count the messages per topic that a watermark would have dropped at each lateness limit, in seconds.

    A message's watermark is based on the maximum event time of all messages that arrived strictly earlier.
    Comparing each arrival time with its batch's closing times avoids sorting the messages.
    """

    def build_counts(limit: int) -> Column:
        n_late = F.count_if(F.col(f"closed_us_{limit}") < F.unix_micros("ts"))
        return F.struct(
            F.lit(limit).alias("limit_s"),
            F.count("*").alias("n"),
            n_late.alias("n_late"),
        )

    return (
        messages.withColumn("batch_end", period_end(sending_time(), batch_seconds))
        .join(
            materialize(_closing_times(messages, lateness_limits, batch_seconds)),
            "batch_end",
        )
        .groupBy("topic")
        .agg(F.array(*map(build_counts, lateness_limits)).alias("limits"))
        .select("topic", F.inline("limits"))
    )


def _closing_times(
    messages: DataFrame, lateness_limits: Sequence[int], batch_seconds: int
) -> DataFrame:
    """Return each event-time batch with a ``closed_us_<limit>`` column per limit, null if it never closed.

    A batch closes on the first arrival of a message sent at least ``limit`` seconds after the batch's end.
    Each event-time second emits a data row with its earliest arrival and, per limit, a probe row at
    ``batch_end + limit``. One running minimum in reverse event-time order resolves all the probes.
    """
    second = F.col("second")
    limit_s = F.col("limit_s")
    at_us = F.col("at_us")
    arrivals = messages.groupBy(F.unix_seconds(sending_time()).alias("second")).agg(
        F.unix_micros(F.min("ts")).alias("at_us")
    )
    entries = arrivals.withColumns(
        {
            "batch_end": floor_to(second, batch_seconds) + batch_seconds,
            "limit_s": F.explode(
                F.array(F.lit(None).cast("int"), *map(F.lit, lateness_limits))
            ),
        }
    )
    is_probe = limit_s.isNotNull()
    sort_key = -F.when(is_probe, F.col("batch_end") + limit_s).otherwise(second)
    reversed_timeline = entries.withColumns(
        {
            "age": sort_key,
            SLICE: floor_div(sort_key, HOUR),
            "at_us": F.when(~is_probe, at_us),
        }
    )
    agg_exprs = [
        F.min(F.when(limit_s == limit, at_us)).alias(f"closed_us_{limit}")
        for limit in lateness_limits
    ]
    return (
        with_running_aggregates(
            reversed_timeline, [], ["age", "limit_s"], {"at_us": F.min}
        )
        .groupBy("batch_end")
        .agg(*agg_exprs)
    )


def audit_feeds(messages: DataFrame) -> DataFrame:
    """Count the missing, duplicate and malformed messages in each run of each numbered feed.

    A new run starts at every timestamp at which the topic receives sequence number 1.
    """
    seq_no = F.col("number")
    numbered = records(
        messages, "ts", parts.feed_number(F.col("msg_value")).alias("number")
    )
    run_starts = numbered.filter(seq_no == 1).select("topic", "ts").distinct()
    # A run-start marker has a null offset, so it sorts before records with the same timestamp.
    timeline = numbered.withColumn("run_no", F.lit(0)).unionByName(
        run_starts.withColumn("run_no", F.lit(1)), allowMissingColumns=True
    )
    order_by = ["ts", "partition_no", "msg_offset"]
    with_run_no = with_running_aggregates(
        assign_range_slices(timeline, "topic", *order_by),
        ["topic"],
        order_by,
        {"run_no": F.sum},
    )
    max_seq_no = F.coalesce(F.max(seq_no), F.lit(0))
    n_distinct = F.count_distinct(seq_no)
    return (
        with_run_no.filter(F.col("msg_offset").isNotNull())
        .groupBy("topic", "run_no")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(seq_no.isNull()).alias("n_malformed"),
            max_seq_no.alias("highest"),
            (max_seq_no - n_distinct).alias("n_missing"),
            (F.count(seq_no) - n_distinct).alias("n_repeated"),
        )
    )


def partition_by_host(
    readings: DataFrame, n_partitions: int = HOST_PARTITIONS
) -> DataFrame:
    """Build one output message per record, keyed and partitioned by host, with a per-host sequence number."""
    text = parts.fill_template(
        parts.RECORD_FORMAT, F.col("msg_key"), F.col("msg_value")
    )
    deduplicated = records(readings, "ts", "host", text.alias("text"))
    sliced = assign_range_slices(deduplicated, "host", *ARRIVAL_ORDER).withColumn(
        "seq_no", F.lit(1).cast("bigint")
    )
    return with_running_aggregates(
        sliced, ["host"], ARRIVAL_ORDER, {"seq_no": F.sum}
    ).select(
        F.col("host").alias("msg_key"),
        F.col("text").alias("msg_value"),
        F.pmod(F.xxhash64("host"), F.lit(n_partitions)).alias("partition_no"),
        "seq_no",
    )
