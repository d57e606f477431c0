"""Join log lines to the hosts they mention and to those hosts' readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.functions import text
from tidetally.functions.messages import POSITION_COLUMNS
from tidetally.functions.numbers import floor_div
from tidetally.functions.periods import MICROS_PER_SECOND
from tidetally.operators.components import connected_components
from tidetally.operators.ordering import SLICE, asof_join, with_running_aggregates
from tidetally.storage import materialize

_ERROR_PREFIX = "ERROR "
_SLICES_PER_BLOCK = 32
READING_AGGREGATES = {"n": F.sum, "min_value": F.min, "max_value": F.max}


def get_known_hosts(messages: DataFrame) -> DataFrame:
    """Return the distinct non-empty hosts, materialized so the join planner has size statistics."""
    return materialize(messages.select("host").filter(F.col("host") != "").distinct())


def find_host_mentions(
    lines: DataFrame, hosts: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` and ``host`` once per line and known host that appears in it as a token."""
    candidate_host = F.explode(
        F.array_distinct(text.split_on_spaces(F.col("line")))
    ).alias("host")
    return lines.select(*keep_cols, candidate_host).join(hosts, "host", "left_semi")


def join_latest_readings(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each host mention to that host's latest reading as of the line's timestamp."""
    mentions = find_host_mentions(lines, get_known_hosts(readings), "line_id", "ts")
    latest = F.struct("ts", *POSITION_COLUMNS, "msg_key", "reading").alias("latest")
    # Deduplicate by host and timestamp, since only the last of any tied readings can match.
    deduplicated = (
        readings.select("host", "ts", latest)
        .groupBy("host", "ts")
        .agg(F.max("latest").alias("latest"))
    )
    return asof_join(mentions, deduplicated, ["host"], "ts", "latest").select(
        "line_id",
        "host",
        "latest.msg_key",
        "latest.reading",
        (F.unix_micros("ts") - F.unix_micros("latest.ts")).alias("age_us"),
    )


def parse_error_lines(lines: DataFrame) -> DataFrame:
    """Return (line_id, host, at_us) for lines that start with ``ERROR <host>``."""
    line = F.col("line")
    host = F.split_part(line, F.lit(" "), F.lit(2)).alias("host")
    errors = lines.filter(line.startswith(_ERROR_PREFIX))
    return errors.select("line_id", host, F.unix_micros("ts").alias("at_us")).filter(
        F.col("host") != ""
    )


def aggregate_readings_near_errors(
    errors: DataFrame, reading_stats: DataFrame, radius_seconds: int
) -> DataFrame:
    """Return the count, min and max of the host's readings within ``radius_seconds`` of each error line.

    ``reading_stats`` holds the same aggregates per ``host`` and ``at_us``.

    A direct range join would compare every line of a hot host with every one of its readings.
    Instead, time is split into blocks of the same length as the range. Each range then covers a
    suffix of one block and a prefix of the next, so one running aggregate in each direction computes
    all ranges at once. Blocks are evaluated in slices to spread a hot host's block across tasks.
    """
    radius_us = radius_seconds * MICROS_PER_SECOND
    at_us = F.col("at_us")
    direction = F.col("direction")
    directions = F.explode(F.lit([-1, 1])).alias("direction")
    error_times = errors.select("host", at_us.alias("asked_us")).distinct()
    range_bounds = error_times.select("*", directions).withColumn(
        "at_us", F.col("asked_us") + direction * radius_us
    )
    timeline = reading_stats.select(
        "host", "at_us", *READING_AGGREGATES, directions
    ).unionByName(range_bounds, allowMissingColumns=True)
    sliced = timeline.withColumns(
        {
            "block": floor_div(at_us, 2 * radius_us),
            "position": direction * at_us,
            SLICE: floor_div(direction * at_us, 2 * radius_us // _SLICES_PER_BLOCK),
            "is_edge": F.col("asked_us").isNotNull(),
        }
    )
    partial_stats = with_running_aggregates(
        sliced,
        ["host", "block", "direction"],
        ["position", "is_edge"],
        READING_AGGREGATES,
    ).filter("is_edge")
    range_stats = partial_stats.groupBy("host", F.col("asked_us").alias("at_us")).agg(
        *(agg_func(name).alias(name) for name, agg_func in READING_AGGREGATES.items())
    )
    return errors.join(range_stats, ["host", "at_us"]).fillna(0, ["n"])


def group_linked_hosts(hosts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each known host with the minimum host name and the size of its connected component.

    Two hosts are connected if they appear on the same line of a file.
    """
    hosts_per_line = (
        find_host_mentions(lines, hosts, "file_id", "line_no")
        .groupBy("file_id", "line_no")
        .agg(F.collect_set("host").alias("hosts"))
    )
    # An edge from each host to the line's minimum host connects them without generating all pairs.
    edges = hosts_per_line.select(F.array_min("hosts").alias("a"), "hosts").withColumn(
        "b", F.explode("hosts")
    )
    components = connected_components(edges).withColumnRenamed("node", "host")
    members = materialize(
        hosts.join(components, "host", "left").withColumn(
            "component", F.coalesce("component", "host")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("host").alias("group_host"), F.count("*").alias("group_size")
    )
    return members.join(materialize(groups), "component").select(
        "host", "group_host", "group_size"
    )
