"""Word counts batched by message timestamp and written to immutable output folders.

Only counts are buffered, never raw lines. Folders are final, so a consumer can read one as soon as it
appears. The job's manifest lists the available folders and their expected totals.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.functions import text
from tidetally.functions.numbers import floor_div
from tidetally.functions.periods import DAY, MINUTE, WORD_BATCH_SECONDS, period_end
from tidetally.operators.salting import join_salted
from tidetally.sinks.batch_folders import BatchFolders
from tidetally.sinks.merged_table import MergedTable, combine_by_keys
from tidetally.storage import materialize
from tidetally.streaming import closing
from tidetally.streaming.frontier import Frontier
from tidetally.streaming.job import StreamJob
from tidetally.streaming.journal import Journal
from tidetally.streaming.rounds import Rounds
from tidetally.streaming.silence import with_silences
from tidetally.streaming.words import WordCounts

MANIFEST_SCHEMA = (
    "batch_end BIGINT, folder STRING, round_no INT, n_distinct BIGINT, n_words BIGINT"
)

_CATCH_UP_TRIGGER_SECONDS = 0.25


@dataclass(frozen=True)
class _State:
    """Job state persisted between steps. All times are epoch seconds."""

    step: int = -1
    # ID of the last micro-batch that was counted.
    batch_id: int = -1
    # Latest arrival time per active partition, and the latest overall.
    arrivals: dict[str, int] = field(default_factory=dict)
    newest: int | None = None
    # Bounds on batch_end for batches that have counts but no output folder yet; None if there are none.
    first_unwritten: int | None = None
    last_unwritten: int | None = None
    # Batches up to closed_until accept no more words; round_no is the micro-batch that closed them.
    closed_until: int | None = None
    round_no: int | None = None


class FinalWordCounts(StreamJob):
    """Count the words in raw messages per arrival-time batch and write each batch's folder once.

    A batch closes when no unread input can fall into it and every partition has advanced to
    ``settle_seconds`` past its end. The job does not wait for a partition that lags the latest arrival
    by ``idle_seconds`` or has sent nothing for ``silence_seconds`` of processing time. A graceful shutdown
    closes all batches except those that unread input can still affect. Messages with a null value
    advance the watermark but contribute no words.

    Late words for a closed batch go to the ``late`` table and leave its folder unchanged, so ``corrected``
    matches a full recount of all messages. Closing is journaled before any output is written, so a folder
    that is rewritten after a crash always has the same counts.
    """

    shaped_by = ("batch_seconds", "has_timers")

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        frontier: Frontier,
        output: BatchFolders,
        batch_seconds: int = WORD_BATCH_SECONDS,
        *,
        settle_seconds: int = 0,
        idle_seconds: int = MINUTE,
        silence_seconds: float | None = None,
    ):
        if batch_seconds <= 0 or min(settle_seconds, idle_seconds) < 0:
            raise ValueError(
                "the batch interval must be positive, and no time to wait may be negative"
            )
        self.has_timers = silence_seconds is not None
        super().__init__(
            with_silences(messages, silence_seconds) if self.has_timers else messages,
            folder,
            frontier,
        )
        self.output = output
        self.batch_seconds = batch_seconds
        self.settle_seconds = settle_seconds
        self.idle_seconds = idle_seconds
        sum_counts = combine_by_keys("batch_end", "word", n=F.sum)
        day_bucket = floor_div(F.col("batch_end"), DAY)
        self.table = MergedTable(
            self.folder / "table", WordCounts.schema, sum_counts, day_bucket
        )
        self.late = MergedTable(
            self.folder / "late", WordCounts.schema, sum_counts, day_bucket
        )
        self.manifest = MergedTable(
            self.folder / "manifest", MANIFEST_SCHEMA, DataFrame.distinct, day_bucket
        )
        self._journal = Journal(self.folder / "steps")

    def run_available(self) -> Self:
        """Process and write all available input, then stop. With ``silence_seconds``, stop at the first idle timeout."""
        if self.has_timers or isinstance(self.frontier, Rounds):
            return self.run_until_stopped(
                _CATCH_UP_TRIGGER_SECONDS, when_caught_up=self._stop_unless_waiting
            )
        return super().run_available()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._write_closed(self._state())
        if batch_id > state.batch_id:
            state = self._count(state, batch_df, batch_id)
        elif self.has_timers:
            # Spark persists the timers of a replayed micro-batch only if its rows are recomputed.
            batch_df.write.format("noop").mode("overwrite").save()
        watermark = closing.passed_by_partitions(
            state.arrivals, state.newest, self.idle_seconds
        )
        self._close(
            state,
            watermark,
            batch_id + 1 if self.frontier.has_moved(batch_id) else None,
        )

    def finish(self) -> None:
        self._close(self._write_closed(self._state()))

    def result(self) -> DataFrame:
        """Return (batch_end, word, n, folder, round_no) for the counts written to the output folders.

        ``round_no`` is the 1-based number of the micro-batch that closed the batch, or null if it was
        closed by an idle timeout or a shutdown.
        """
        manifest_df = materialize(self.manifest.read().drop("n_words"))
        return join_salted(
            self.table.read(), manifest_df, ["batch_end"], "n_distinct", ["word"]
        )

    def corrected(self) -> DataFrame:
        """Return (batch_end, word, n) for all input read so far, including late words and open batches."""
        return self.table.combine(self.table.read().unionByName(self.late.read()))

    def _count(self, prev_state: _State, messages: DataFrame, batch_id: int) -> _State:
        batch_end = F.col("batch_end")
        is_late = (
            F.lit(False)
            if prev_state.closed_until is None
            else batch_end <= prev_state.closed_until
        )
        with self.folder.workspace() as work_dir:
            summary_df = materialize(
                _aggregate_counts_and_arrivals(messages, self.batch_seconds),
                work_dir / "summary",
            )
            grouped = summary_df.groupBy(
                "partition", self.table.bucket.alias("day"), is_late.alias("late")
            )
            group_stats = grouped.agg(
                F.max("newest").alias("newest"),
                F.min(batch_end).alias("first"),
                F.max(batch_end).alias("last"),
            ).collect()
            counts_df = summary_df.filter(batch_end.isNotNull()).select(
                "batch_end", "word", "n"
            )
            for table, is_late_table in ((self.table, False), (self.late, True)):
                if days := [
                    row.day
                    for row in group_stats
                    if row.day is not None and row.late == is_late_table
                ]:
                    table.merge(
                        counts_df.filter(is_late == is_late_table), batch_id, days
                    )

        arrivals = closing.with_news(
            prev_state.arrivals,
            ((row.partition, row.newest) for row in group_stats if row.partition),
        )
        on_time_stats = [row for row in group_stats if not row.late]
        return self._record(
            prev_state,
            batch_id=batch_id,
            arrivals=arrivals,
            newest=closing.latest(prev_state.newest, *arrivals.values()),
            first_unwritten=closing.earliest(
                prev_state.first_unwritten, *(row.first for row in on_time_stats)
            ),
            last_unwritten=closing.latest(
                prev_state.last_unwritten, *(row.last for row in on_time_stats)
            ),
        )

    def _close(
        self, state: _State, watermark: int | None = None, round_no: int | None = None
    ) -> None:
        """Close and write the batches that precede both the earliest unread message and ``watermark``."""
        if (until := state.last_unwritten) is None:
            return
        if (
            limit := closing.earliest(
                self.frontier.unread_since(state.batch_id), watermark
            )
        ) is not None:
            cutoff = limit - self.settle_seconds
            until = min(until, cutoff - cutoff % self.batch_seconds)
        if until >= state.first_unwritten:
            self._write_closed(
                self._record(state, closed_until=until, round_no=round_no)
            )

    def _write_closed(self, state: _State) -> _State:
        first = state.first_unwritten
        until = state.closed_until
        if first is None or until is None or until < first:
            return state
        counts_df = self.table.read(range(first // DAY, until // DAY + 1)).filter(
            F.col("batch_end").between(first, until)
        )
        self.output.write(counts_df)
        manifest_df = counts_df.groupBy("batch_end").agg(
            self.output.name(F.col("batch_end")).alias("folder"),
            F.lit(state.round_no).cast("int").alias("round_no"),
            F.count("*").alias("n_distinct"),
            F.sum("n").alias("n_words"),
        )
        # Batches close in order, so only the first day bucket can have existing manifest entries.
        self.manifest.merge(manifest_df, state.step, [first // DAY])
        if until == state.last_unwritten:
            return self._record(state, first_unwritten=None, last_unwritten=None)
        return self._record(state, first_unwritten=until + self.batch_seconds)

    def _stop_unless_waiting(self) -> None:
        if not self.has_timers or self._state().last_unwritten is None:
            self.request_stop()

    def _state(self) -> _State:
        return _State(**self._journal.latest())

    def _record(self, prev_state: _State, **updates) -> _State:
        state = replace(prev_state, step=prev_state.step + 1, **updates)
        self._journal.add(state.step, asdict(state))
        return state


def _aggregate_counts_and_arrivals(
    messages: DataFrame, batch_seconds: int
) -> DataFrame:
    """Compute (batch_end, word, n) rows and (partition, newest) rows in one scan and one shuffle.

    A null sentinel is appended to each message's words to represent the message itself.
    """
    words = F.coalesce(text.words(F.col("line")), F.array().cast("array<string>"))
    lines_df = messages.select(
        "topic", "partition_no", "ts", text.decode(F.col("msg_value")).alias("line")
    )
    exploded_df = lines_df.withColumn(
        "word", F.explode(F.concat(words, F.array(F.lit(None).cast("string"))))
    )
    is_word = F.col("word").isNotNull()
    return exploded_df.groupBy(
        F.when(is_word, period_end("ts", batch_seconds)).alias("batch_end"),
        "word",
        F.when(~is_word, closing.partition_name()).alias("partition"),
    ).agg(
        F.count("*").alias("n"),
        F.max(F.when(~is_word, F.unix_seconds("ts"))).alias("newest"),
    )
