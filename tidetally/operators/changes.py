"""Versioning of batch metrics as messages arrive, and message corrections based on those versions.

A batch's host counts change when it receives a message. Its average changes when a pane in its window
receives one or, if that window is empty, when the last non-empty pane before it is updated or superseded.
Averages are therefore computed per pane and as-of time, and only changed panes are joined to batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidetally.functions.messages import (
    ENRICHED_FORMAT,
    HOST_COUNT_FORMAT,
    fill_template,
)
from tidetally.functions.periods import Timing
from tidetally.operators import enrichment
from tidetally.operators.averages import pane_averages
from tidetally.operators.salting import join_salted
from tidetally.storage import broadcast_if_few, materialize

# One version of a batch, including the totals needed to compute the next version.
VERSION_SCHEMA = (
    "batch_end BIGINT, version_no INT, avg_value BIGINT, n BIGINT, total BIGINT, "
    "hosts ARRAY<STRUCT<host: STRING, n: BIGINT>>"
)
# Output schemas of `to_log_entries` and `to_versioned_messages`.
LOG_SCHEMA = "msg_key STRING, msg_value STRING, batch_end BIGINT, version_no INT, as_of BIGINT, avg_value BIGINT"
VERSIONED_SCHEMA = f"{enrichment.MESSAGE_SCHEMA}, version_no INT, origin_key STRING, origin_value STRING"

_MIN_TIME = -(2**62)
_MAX_TIME = 2**62


def build_new_versions(
    deltas: DataFrame,
    as_of_times: Sequence[int],
    previous_versions: DataFrame,
    timing: Timing,
) -> DataFrame:
    """Return a row for each batch and as-of time at which the batch first appears or its metrics change.

    ``deltas`` holds the (as_of, batch_end, host, n, total) increments for each of the ``as_of_times``.
    ``previous_versions`` holds the last known batch versions, in ``VERSION_SCHEMA``. Its earliest panes lack
    their own history and serve only as lookback context, so callers must exclude their batches from the result.
    The result has the ``VERSION_SCHEMA`` columns plus ``as_of``, ``host_counts`` and ``added`` (the number of
    new messages). Only a batch's latest version has ``hosts``, since the next version builds on that one alone.

    The cost grows with panes multiplied by as-of times, so limit the number of ``as_of_times`` per call.
    """
    baseline = previous_versions.withColumn("as_of", F.lit(_MIN_TIME))
    batch_deltas = deltas.groupBy("batch_end", "as_of").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    totals = batch_deltas.unionByName(baseline.drop("hosts"), allowMissingColumns=True)
    events = totals.unionByName(
        _find_average_changes(totals, as_of_times, timing), allowMissingColumns=True
    )

    batch_window = Window.partitionBy("batch_end").orderBy("as_of")
    merged_events = (
        events.repartition("batch_end")
        .groupBy("batch_end", "as_of")
        .agg(
            F.sum("n").alias("added"),
            *(F.max(name).alias(name) for name in ("total", "avg_value", "version_no")),
        )
    )
    snapshots = merged_events.withColumns(
        {
            "n": F.sum("added").over(batch_window),
            "total": F.sum("total").over(batch_window),
            "avg_value": F.last("avg_value", ignorenulls=True).over(batch_window),
            "version_no": F.coalesce(F.max("version_no").over(batch_window), F.lit(0)),
        }
    ).filter(F.col("n").isNotNull())
    has_changed = F.col("added").isNotNull() | (
        F.col("avg_value") != F.lag("avg_value").over(batch_window)
    )
    changed = snapshots.withColumn("differs", has_changed).filter(
        F.col("differs") & (F.col("as_of") > _MIN_TIME)
    )
    version_no = F.col("version_no") + F.row_number().over(batch_window)
    is_last = F.lead("as_of").over(batch_window).isNull()
    versions = changed.drop("differs").withColumns(
        {"version_no": version_no, "is_last": is_last}
    )

    counts = deltas.drop("total").unionByName(
        baseline.select("batch_end", "as_of", F.inline("hosts"))
    )
    return _with_hosts(versions.fillna(0, ["added"]), counts)


def _find_average_changes(
    totals: DataFrame, as_of_times: Sequence[int], timing: Timing
) -> DataFrame:
    """Return (batch_end, as_of, avg_value) whenever an average of the batch's pane first appears or changes."""
    pane_end = timing.pane_end(F.col("batch_end")).alias("pane_end")
    effective_times = F.filter(
        F.lit(list(as_of_times)).cast("array<bigint>"),
        lambda as_of_time: as_of_time >= F.col("as_of"),
    )
    exploded = enrichment.pane_totals(totals, timing, ["as_of"]).withColumn(
        "as_of", F.explode(effective_times)
    )
    panes = exploded.groupBy("as_of", "pane_end").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )

    means = F.struct("mean_before", "mean_ending")
    has_changed = ~means.eqNullSafe(
        F.lag(means).over(Window.partitionBy("pane_end").orderBy("as_of"))
    )
    changed_panes = (
        pane_averages(panes, timing, ["as_of"])
        .withColumn("turned", has_changed)
        .filter("turned")
    )
    mean = F.when(
        F.col("batch_end") == F.col("pane_end"), F.col("mean_ending")
    ).otherwise(F.col("mean_before"))
    batches = totals.select("batch_end", pane_end).distinct()
    return batches.join(changed_panes, "pane_end").select(
        "batch_end", "as_of", mean.alias("avg_value")
    )


def _with_hosts(versions: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``hosts`` and ``host_counts`` by summing the batch's (as_of, host, n) rows as of each version.

    Each running total is formatted once and stored with its validity interval. Each version then filters
    its batch's array of totals, which avoids creating a row per version and host.
    """
    host_window = Window.partitionBy("batch_end", "host").orderBy("as_of")
    running_totals = counts.repartition("batch_end").withColumns(
        {
            "n": F.sum("n").over(host_window),
            "until": F.lead("as_of", 1, _MAX_TIME).over(host_window),
        }
    )
    entry = F.struct(
        "host",
        "as_of",
        "until",
        "n",
        fill_template(HOST_COUNT_FORMAT, F.col("host"), F.col("n")).alias("text"),
    )
    batch_entries = running_totals.groupBy("batch_end").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    effective_entries = F.filter(
        "entries",
        lambda x: (x["as_of"] <= F.col("as_of")) & (F.col("as_of") < x["until"]),
    )
    joined = versions.join(batch_entries, "batch_end").withColumn(
        "entries", effective_entries
    )
    hosts = F.transform(
        "entries", lambda x: F.struct(x["host"].alias("host"), x["n"].alias("n"))
    )
    host_counts = F.array_join("entries.text", "")
    formatted = joined.withColumns(
        {"hosts": F.when(F.col("is_last"), hosts), "host_counts": host_counts}
    )
    return formatted.drop("entries", "is_last")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the row with the highest ``version_no`` per batch, regardless of duplicates or input order."""
    value_columns = (name for name in versions.columns if name != "batch_end")
    return versions.groupBy("batch_end").agg(
        *(F.max_by(name, "version_no").alias(name) for name in value_columns)
    )


def to_log_entries(versions: DataFrame) -> DataFrame:
    """Convert versions to messages with the host counts as the value, keyed by batch for log compaction."""
    key = F.col("batch_end").cast("string").alias("msg_key")
    value = F.col("host_counts").alias("msg_value")
    return versions.select(key, value, "batch_end", "version_no", "as_of", "avg_value")


def to_versioned_messages(enriched: DataFrame) -> DataFrame:
    """Build enriched messages with their version number and the original key and value needed to rebuild them."""
    origin_columns = F.col("msg_key").alias("origin_key"), F.col("msg_value").alias(
        "origin_value"
    )
    return enrichment.as_messages(enriched, headers=["version_no", *origin_columns])


def corrected(messages: DataFrame, changelog: DataFrame) -> DataFrame:
    """Update versioned messages with their batch's latest metrics from ``changelog``, unless theirs are newer.

    A version replaces only older ones, so applying entries is idempotent and works in any order or grouping.
    Where the changelog has caught up with a batch, all its messages are rebuilt from the entry, which avoids
    reading or shuffling their large payloads.
    """
    latest_entries = latest_versions(changelog).select(
        "batch_end", F.struct("version_no", "avg_value", "msg_value").alias("entry")
    )
    max_version = F.when(F.every(F.col("version_no").isNotNull()), F.max("version_no"))
    current_versions = messages.groupBy("batch_end").agg(
        F.count("*").alias("count"), max_version.alias("shown")
    )
    is_caught_up = F.coalesce(
        F.col("entry.version_no") >= F.col("shown"), F.lit(False)
    ).alias("caught_up")
    entries = materialize(
        current_versions.join(latest_entries, "batch_end", "left").select(
            "batch_end", "count", "entry", is_caught_up
        )
    )
    text = fill_template(
        ENRICHED_FORMAT,
        *map(
            F.col, ("origin_key", "origin_value", "entry.avg_value", "entry.msg_value")
        ),
    )
    updates = {
        "msg_value": text,
        "avg_value": F.col("entry.avg_value"),
        "version_no": F.col("entry.version_no"),
    }

    def join_entries(df: DataFrame, batch_entries: DataFrame, how: str) -> DataFrame:
        return join_salted(
            df,
            batch_entries,
            ["batch_end"],
            "count",
            ["origin_partition_no", "origin_offset"],
            how,
        )

    rebuilt = join_entries(messages, entries.filter("caught_up"), "inner").withColumns(
        updates
    )
    if (lagging_entries := entries.filter(~F.col("caught_up"))).isEmpty():
        return rebuilt.select(*messages.columns)
    remaining_batches = broadcast_if_few(
        lagging_entries.select(F.col("batch_end").alias("ahead"))
    )
    remaining_messages = join_entries(
        messages.join(
            remaining_batches, F.col("batch_end").eqNullSafe(F.col("ahead")), "semi"
        ),
        lagging_entries,
        "left",
    )
    is_stale = F.col("entry.version_no") > F.col("version_no")
    updated = remaining_messages.withColumns(
        {
            name: F.when(is_stale, new_value).otherwise(F.col(name))
            for name, new_value in updates.items()
        }
    )
    return rebuilt.select(*messages.columns).union(updated.select(*messages.columns))
