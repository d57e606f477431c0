"""Streaming jobs over decoded host messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.functions.messages import POSITION_COLUMNS
from tidetally.functions.numbers import floor_div, floor_to, rounded_mean
from tidetally.functions.periods import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    Timing,
    period_end,
)
from tidetally.operators import activity, averages, log_context, series, sketches
from tidetally.operators.averages import STATISTICS
from tidetally.operators.messages import parse, valid_readings, with_hosts
from tidetally.sinks.merged_table import MergedTable, combine_by_keys
from tidetally.storage import SharedPath, materialize
from tidetally.streaming.tally import IncrementalAggregationJob

_STATISTICS_SCHEMA = "n BIGINT, total BIGINT, min_value INT, max_value INT"
_SESSION_SCHEMA = "start_us BIGINT, end_us BIGINT, n BIGINT"
_WINDOWS_PER_TASK = 500_000


class HostCounts(IncrementalAggregationJob):
    """Count messages per host and batch, regardless of their values."""

    schema = "batch_end BIGINT, host STRING, n BIGINT"
    shaped_by = ("timing",)

    def __init__(self, messages: DataFrame, folder: str, timing: Timing = Timing()):
        super().__init__(
            messages,
            folder,
            combine_by_keys("batch_end", "host", n=F.sum),
            time="batch_end",
        )
        self.timing = timing

    def summarise(self, rows: DataFrame) -> DataFrame:
        return activity.count_hosts(rows, self.timing.batch)


class SlidingAverages(IncrementalAggregationJob):
    """Compute the count, sum, min, max and rounded mean of all readings in each sliding window."""

    by: tuple[str, ...] = ()
    schema = f"window_end BIGINT, {_STATISTICS_SCHEMA}"
    shaped_by = ("timing",)

    def __init__(self, messages: DataFrame, folder: str, timing: Timing = Timing()):
        super().__init__(
            messages,
            folder,
            combine_by_keys(*self.by, "window_end", **STATISTICS),
            time="window_end",
        )
        self.timing = timing

    def summarise(self, rows: DataFrame) -> DataFrame:
        panes_df = averages.pane_statistics(valid_readings(rows), self.timing, self.by)
        return averages.explode_to_windows(panes_df, self.timing)

    def result(self) -> DataFrame:
        return averages.with_mean(self.table.read())


class KeySlidingAverages(SlidingAverages):
    """Compute sliding averages per message key.

    Most keys have one reading per pane, so each message fans out to several window rows. Spark sizes
    tasks by input bytes and cannot account for this, so the panes are repartitioned by key, with the
    partition count derived from the message count. Even a hot key has only one row per slide at that point.
    """

    by = ("msg_key",)
    schema = f"msg_key STRING, {SlidingAverages.schema}"

    def summarise(self, rows: DataFrame) -> DataFrame:
        panes_df = averages.pane_statistics(valid_readings(rows), self.timing, self.by)
        num_partitions = rows.count() * self.timing.panes // _WINDOWS_PER_TASK + 1
        return averages.explode_to_windows(
            panes_df.repartition(num_partitions, *self.by), self.timing
        )


class WindowCorrections(IncrementalAggregationJob):
    """Compute sliding averages by sending time, both as of each window's end and corrected for late data.

    A message updates its windows no matter how late it arrives.
    """

    schema = "window_end BIGINT, first_n BIGINT, first_total BIGINT, final_n BIGINT, final_total BIGINT"
    shaped_by = ("timing",)

    def __init__(self, messages: DataFrame, folder: str, timing: Timing = Timing()):
        combine = combine_by_keys(
            "window_end",
            first_n=F.sum,
            first_total=F.sum,
            final_n=F.sum,
            final_total=F.sum,
        )
        super().__init__(messages, folder, combine, time="window_end")
        self.timing = timing

    def summarise(self, rows: DataFrame) -> DataFrame:
        return averages.window_versions(valid_readings(rows), self.timing)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "window_end",
            "first_n",
            rounded_mean(F.col("first_total"), F.col("first_n")).alias("first_avg"),
            "final_n",
            rounded_mean(F.col("final_total"), F.col("final_n")).alias("final_avg"),
        )


class MetricRollup(IncrementalAggregationJob):
    """Roll up each metric's statistics by minute, hour and day. Each input file is merged exactly once."""

    schema = f"grain STRING, period_start BIGINT, metric STRING, {_STATISTICS_SCHEMA}"

    def __init__(self, messages: DataFrame, folder: str):
        combine = combine_by_keys("grain", "period_start", "metric", **STATISTICS)
        super().__init__(messages, folder, combine, time="period_start")

    def summarise(self, rows: DataFrame) -> DataFrame:
        return series.rollup_shares(valid_readings(rows))

    def result(self) -> DataFrame:
        return averages.with_mean(self.table.read())


class LatestValues(IncrementalAggregationJob):
    """Maintain the latest reading for each key, treating a null value as a tombstone.

    Tombstones are retained in the table so that an older, out-of-order value cannot restore a deleted key.
    """

    schema = (
        "msg_key STRING, "
        "change STRUCT<ts_us: BIGINT, topic: STRING, partition_no: BIGINT, msg_offset: BIGINT, reading: INT>"
    )

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(messages, folder, combine_by_keys("msg_key", change=F.max))

    def summarise(self, rows: DataFrame) -> DataFrame:
        return series.key_changes(parse(rows))

    def result(self) -> DataFrame:
        current_df = (
            self.table.read()
            .select("msg_key", "change.*")
            .filter(F.col("reading").isNotNull())
        )
        return current_df.select("msg_key", "reading", "ts_us", *POSITION_COLUMNS)


class HostSessions(IncrementalAggregationJob):
    """Sessionize each host's messages, starting a new session after a gap longer than ``gap_seconds``.

    The table stores activity intervals per key, so a late message can still extend a session or merge
    two sessions. The intervals of a host's keys are merged on read.
    """

    schema = f"msg_key STRING, {_SESSION_SCHEMA}"
    shaped_by = ("gap_seconds",)

    def __init__(self, messages: DataFrame, folder: str, gap_seconds: int = 2 * MINUTE):
        merge_intervals = partial(
            activity.link_stretches, by=["msg_key"], gap_seconds=gap_seconds
        )
        super().__init__(messages, folder, merge_intervals)
        self.gap_seconds = gap_seconds

    def summarise(self, rows: DataFrame) -> DataFrame:
        return activity.to_intervals(rows, "msg_key")

    def result(self) -> DataFrame:
        return activity.sessions(self.table.read(), self.gap_seconds)


class HostInactivityAlerts(IncrementalAggregationJob):
    """Raise an alert whenever a host is inactive for more than ``gap_seconds``.

    An alert is raised as soon as other hosts' timestamps show that the threshold has been exceeded. Its
    ``back_us`` is set when the host resumes, and it is retracted if a late message fills the gap.

    Each micro-batch is compared with one row per host: its latest activity interval. Older intervals and
    alerts are read only for hosts with a new message that predates that interval.
    """

    schema = f"host STRING, {_SESSION_SCHEMA}"
    shaped_by = ("gap_seconds",)

    def __init__(self, messages: DataFrame, folder: str, gap_seconds: int = 5 * MINUTE):
        merge_intervals = partial(
            activity.link_stretches, by=["host"], gap_seconds=gap_seconds
        )
        super().__init__(messages, folder, merge_intervals)
        self.gap_seconds = gap_seconds
        # An interval can only expand, at either end, so the max of (end, -start) is the latest version.
        interval_schema = (
            "host STRING, stretch STRUCT<end_us: BIGINT, minus_start_us: BIGINT>"
        )
        self.last_stretches = MergedTable(
            self.folder / "last_stretches",
            interval_schema,
            combine_by_keys("host", stretch=F.max),
        )
        # Keep the latest entry for each gap. An entry with a null back_us retracts the alert.
        alert_schema = "host STRING, last_seen_us BIGINT, entry STRUCT<as_of: BIGINT, back_us: BIGINT>"
        self.ended = MergedTable(
            self.folder / "ended_alerts",
            alert_schema,
            combine_by_keys("host", "last_seen_us", entry=F.max),
        )
        self.open = MergedTable(
            self.folder / "open_alerts",
            "host STRING, last_seen_us BIGINT",
            DataFrame.distinct,
        )

    def summarise(self, rows: DataFrame) -> DataFrame:
        return activity.to_intervals(rows, "host")

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        with self.folder.workspace() as work_dir:
            intervals_df, stale_alerts_df = self._affected(rows, batch_id, work_dir)
            intervals_df = materialize(intervals_df, work_dir / "stretches")
            gaps_df = activity.find_closed_gaps(intervals_df)
            updates_df = (
                gaps_df
                if stale_alerts_df is None
                else gaps_df.unionByName(stale_alerts_df, allowMissingColumns=True)
            )
            entry = F.struct(
                F.lit(batch_id).cast("bigint").alias("as_of"), "back_us"
            ).alias("entry")
            self.ended.merge(updates_df.select("host", "last_seen_us", entry), batch_id)
            interval = F.struct(
                "end_us", (-F.col("start_us")).alias("minus_start_us")
            ).alias("stretch")
            self.last_stretches.merge(intervals_df.select("host", interval), batch_id)
        self.open.replace(
            activity.find_open_gaps(self._last_stretches(), self.gap_seconds), batch_id
        )

    def _last_stretches(self) -> DataFrame:
        start_us = (-F.col("stretch.minus_start_us")).alias("start_us")
        return self.last_stretches.read().select(
            "host", start_us, "stretch.end_us", F.lit(0).cast("bigint").alias("n")
        )

    def _affected(
        self, rows: DataFrame, batch_id: int, work_dir: SharedPath
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the merged intervals the micro-batch may have changed and the alerts it may have invalidated."""
        if batch_id == 0:
            return self.table.read(), None
        new_df = materialize(self.table.combine(self.summarise(rows)), work_dir / "new")
        existing_df = self._last_stretches().join(new_df, "host", "left_semi")
        joined_df = new_df.join(
            existing_df.select("host", F.col("start_us").alias("since_us")), "host"
        )
        late_hosts_df = (
            joined_df.filter(F.col("start_us") < F.col("since_us"))
            .select("host")
            .distinct()
        )
        late_hosts_df = materialize(late_hosts_df, work_dir / "late")
        if late_hosts_df.isEmpty():
            return self.table.combine(new_df.unionByName(existing_df)), None
        history_df = self.table.read().join(late_hosts_df, "host", "left_semi")
        stale_alerts_df = (
            self.ended.read()
            .join(late_hosts_df, "host", "left_semi")
            .select("host", "last_seen_us")
        )
        return (
            self.table.combine(new_df.unionByName(existing_df).unionByName(history_df)),
            stale_alerts_df,
        )

    def result(self) -> DataFrame:
        resolved_df = (
            self.ended.read()
            .select("host", "last_seen_us", "entry.back_us")
            .filter(F.col("back_us").isNotNull())
        )
        return resolved_df.unionByName(self.open.read(), allowMissingColumns=True)


class ActiveHosts(IncrementalAggregationJob):
    """Estimate the number of distinct hosts in each sliding window, using one HLL sketch per window."""

    schema = "window_end BIGINT, n BIGINT, hosts BINARY"
    shaped_by = ("timing",)

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        timing: Timing = Timing(window=HOUR, slide=10 * MINUTE),
    ):
        combine = combine_by_keys("window_end", n=F.sum, hosts=F.hll_union_agg)
        super().__init__(messages, folder, combine, time="window_end")
        self.timing = timing

    def summarise(self, rows: DataFrame) -> DataFrame:
        panes_df = (
            with_hosts(rows)
            .groupBy(period_end("ts", self.timing.slide).alias("pane_end"))
            .agg(
                F.count("*").alias("n"), sketches.distinct_sketch("host").alias("hosts")
            )
        )
        return averages.explode_to_windows(panes_df, self.timing)

    def result(self) -> DataFrame:
        active_hosts = F.hll_sketch_estimate("hosts").alias("active_hosts")
        return self.table.read().select("window_end", "n", active_hosts)


class ErrorContext(IncrementalAggregationJob):
    """Enrich each error line with aggregates of its host's readings within ``reach_seconds`` on either side.

    Error lines and readings share one table, in which only error lines have a ``line_id``. New data on
    either stream triggers recomputation of the results within range. Time is binned into spans of
    ``reach_seconds``, so the affected results are at most one span away.
    """

    schema = "span_start BIGINT, host STRING, at_us BIGINT, line_id BIGINT, n BIGINT, min_value INT, max_value INT"
    shaped_by = ("reach_seconds",)

    def __init__(
        self,
        lines: DataFrame,
        messages: DataFrame,
        folder: str,
        reach_seconds: int = 30,
    ):
        if reach_seconds <= 0:
            raise ValueError("the reach must be positive")
        readings_df = valid_readings(messages).select(
            "host", F.unix_micros("ts").alias("at_us"), "reading"
        )
        events_df = log_context.parse_error_lines(lines).unionByName(
            readings_df, allowMissingColumns=True
        )
        events_df = events_df.withColumn(
            "span_start",
            floor_to(floor_div(F.col("at_us"), MICROS_PER_SECOND), reach_seconds),
        )
        self._keys = ("span_start", "host", "at_us", "line_id")
        super().__init__(
            events_df,
            folder,
            combine_by_keys(*self._keys, **log_context.READING_AGGREGATES),
            time="span_start",
        )
        self.reach_seconds = reach_seconds
        # Readings are append-only, so a line's latest result has the highest count and the widest value range.
        merge_results = combine_by_keys(
            *self._keys, n=F.max, min_value=F.min, max_value=F.max
        )
        self.answers = MergedTable(
            self.folder / "answers", self.schema, merge_results, self.table.bucket
        )

    def summarise(self, rows: DataFrame) -> DataFrame:
        return averages.aggregate_readings(rows, *self._keys).drop("total")

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        is_error_line = F.col("line_id").isNotNull()
        errors_df = (
            self.stored_at(rows, self._spans_around(1), batch_id)
            .filter(is_error_line)
            .select(*self._keys)
        )
        readings_df = self.stored_at(rows, self._spans_around(2), batch_id).filter(
            ~is_error_line
        )
        self.answers.merge(
            log_context.aggregate_readings_near_errors(
                errors_df, readings_df, self.reach_seconds
            ),
            batch_id,
        )

    def _spans_around(self, num_spans: int) -> Column:
        start = F.col("span_start")
        offset_seconds = num_spans * self.reach_seconds
        return F.explode(
            F.sequence(
                start - offset_seconds,
                start + offset_seconds,
                F.lit(self.reach_seconds),
            )
        )

    def result(self) -> DataFrame:
        return self.answers.read().select(
            "line_id", "host", "n", "min_value", "max_value"
        )
