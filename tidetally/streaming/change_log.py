"""Streaming enrichment that publishes without waiting for late messages and emits corrections to a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.functions.messages import POSITION_COLUMNS
from tidetally.functions.periods import HOUR, Timing, sending_time
from tidetally.operators import changes, enrichment
from tidetally.operators.salting import join_salted
from tidetally.sinks.tables import Outbox
from tidetally.sinks.topics import Topic
from tidetally.storage import SharedPath, materialize
from tidetally.streaming.batching import Held, Progress, WholeBatchJob
from tidetally.streaming.history import BatchHistory

# Maximum number of snapshots computed in one step. A step's cost is quadratic in its snapshot count.
MAX_SNAPSHOTS_PER_STEP = 48


class ChangeLog(WholeBatchJob):
    """Publish enriched messages to ``output`` and every version of their batch aggregates to ``log``.

    At each multiple of ``every_seconds``, a snapshot of each batch's host counts and average is computed
    from the messages received so far. A batch gets a new version when it first appears and whenever either
    aggregate changes. Versions are immutable and numbered from 1. Each message is published once, at the
    first snapshot after its arrival, with the version current at that time. Use ``changes.corrected`` to
    apply later versions.

    Messages are batched by sending time, or by arrival time if ``by_sending_time`` is false. A message read
    after its snapshot time has passed is assigned to the latest snapshot. ``settings`` are passed to
    ``WholeBatchJob``.
    """

    shaped_by = (*WholeBatchJob.shaped_by, "timing", "by_sending_time")

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        output: Topic,
        log: Topic,
        every_seconds: int = HOUR,
        timing: Timing = Timing(),
        *,
        by_sending_time: bool = True,
        moments_per_step: int = MAX_SNAPSHOTS_PER_STEP,
        **settings,
    ):
        super().__init__(messages, folder, every_seconds, **settings)
        self.output, self.log = output, log
        self.timing = timing
        self.by_sending_time = by_sending_time
        self.moments_per_step = moments_per_step
        self.latest = BatchHistory(
            self.folder / "latest",
            changes.VERSION_SCHEMA,
            changes.latest_versions,
            timing,
        )
        self._outbox = Outbox(self.folder / "versions")

    def range_ends(self, buffered: list[Held], until: int) -> list[int]:
        pending_df = self.steps.unpublished(buffered).filter(F.col("batch_end") < until)
        cutoffs = sorted(
            cutoff for (cutoff,) in pending_df.select("batch_end").distinct().collect()
        )
        return sorted(
            {
                *cutoffs[self.moments_per_step - 1 :: self.moments_per_step],
                *super().range_ends(buffered, until),
            }
        )

    def publish(self, readings: DataFrame, progress: Progress) -> list:
        step = progress.step + 1
        release = self.identity.release(step)
        as_of_df = readings.withColumn(
            "as_of",
            F.greatest("batch_end", F.lit(progress.closed_until).cast("bigint")),
        )
        batched_df = enrichment.in_batches(
            as_of_df, self.timing, sending_time() if self.by_sending_time else "ts"
        )
        # Persist the versions first, because a retried step would see already updated latest versions.
        versions_df = self._outbox.prepare(
            release, lambda work_dir: self._new_versions(batched_df, work_dir)
        )
        self.log.publish(changes.to_log_entries(versions_df), release)
        with_messages_df = versions_df.filter(F.col("added") > 0)
        aggregates_df = with_messages_df.select(
            "batch_end", "as_of", "version_no", "avg_value", "host_counts", "added"
        )
        enriched_df = join_salted(
            batched_df, aggregates_df, ["batch_end", "as_of"], "added", POSITION_COLUMNS
        )
        self.output.publish(changes.to_versioned_messages(enriched_df), release)
        self.latest.merge(
            versions_df.filter(F.col("hosts").isNotNull()).drop(
                "as_of", "host_counts", "added"
            ),
            step,
        )
        return []

    def _new_versions(self, readings: DataFrame, work_dir: SharedPath) -> DataFrame:
        new_totals_df = materialize(
            enrichment.host_totals(readings, ["as_of"]), work_dir / "added"
        )
        snapshot_times, periods = new_totals_df.agg(
            F.collect_set("as_of"), F.collect_set(self.latest.bucket)
        ).first()
        affected_periods = self.latest.with_next(periods)
        previous_df = self.latest.read(self.latest.with_previous(affected_periods))
        versions_df = changes.build_new_versions(
            new_totals_df, sorted(snapshot_times), previous_df, self.timing
        )
        return versions_df.filter(self.latest.bucket.isin(sorted(affected_periods)))
