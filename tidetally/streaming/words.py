"""Streaming jobs over lines of text. Input has columns (ts, line), plus any job-specific columns."""

from __future__ import annotations

import time
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.functions.periods import DAY, WORD_BATCH_SECONDS, Timing, period_end
from tidetally.operators import sketches, words
from tidetally.operators.averages import explode_to_windows
from tidetally.operators.terms import TermMatcher
from tidetally.sinks.batch_folders import BatchFolders
from tidetally.sinks.merged_table import MergedTable, combine_by_keys
from tidetally.storage import SharedPath
from tidetally.streaming.frontier import Frontier
from tidetally.streaming.job import JobIdentity
from tidetally.streaming.journal import Journal
from tidetally.streaming.tally import IncrementalAggregationJob

# Grace period after an interval ends, during which its trigger may still deliver lines for it.
_TRIGGER_GRACE_SECONDS = 1


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("batch_end", "word").agg(F.sum("n").alias("n"))


def read_stored_counts(
    spark: SparkSession, folder: str, batch_ends: range
) -> DataFrame:
    """Read the counts for ``batch_ends`` stored by the word count job that ran in ``folder``."""
    table_path = SharedPath(spark, folder) / "table"
    if not (table_path.parent / "checkpoint").exists():
        raise ValueError(f"no job has run in {folder}")
    first = batch_ends.start
    last = batch_ends.stop - 1
    counts = MergedTable(table_path, WordCounts.schema, _sum_counts).read(
        range(first // DAY, last // DAY + 1)
    )
    return counts.filter(F.col("batch_end").between(first, last))


class WordCounts(IncrementalAggregationJob):
    """Count the occurrences of each word per batch."""

    schema = "batch_end BIGINT, word STRING, n BIGINT"
    shaped_by = ("batch_seconds",)

    def __init__(
        self, lines: DataFrame, folder: str, batch_seconds: int = WORD_BATCH_SECONDS
    ):
        if batch_seconds <= 0:
            raise ValueError("the batch interval must be positive")
        super().__init__(lines, folder, _sum_counts, time="batch_end")
        self.batch_seconds = batch_seconds

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return words.count_per_batch(batch_df, self.batch_seconds)

    def updated_batches(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the full stored counts for every batch updated by the micro-batch."""
        return self.stored_at(batch_df, period_end("ts", self.batch_seconds), batch_id)


class WordCountFolders(WordCounts):
    """Count words and also write the counts as text, one folder per batch.

    If a later micro-batch adds lines to a batch, its folder is overwritten with the updated counts.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        output: BatchFolders,
        batch_seconds: int = WORD_BATCH_SECONDS,
    ):
        super().__init__(lines, folder, batch_seconds)
        self.output = output

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.write(self.updated_batches(batch_df, batch_id))

    def result(self) -> DataFrame:
        return self.table.read().withColumn(
            "folder", self.output.name(F.col("batch_end"))
        )


@dataclass(frozen=True)
class _WallClockBatchState:
    """State of the latest wall-clock batch, including the last micro-batch assigned to it."""

    end: int
    step: int = -1
    batch_id: int = -1
    closed: bool = True
    written: bool = True


class WallClockWordCount(WordCountFolders):
    """Count words in processing-time batches, each written once and never updated.

    Run with a trigger interval of ``batch_seconds``. Each trigger's lines are assigned to the batch that
    just ended. If that batch is already closed, or ended before the job first started, they are buffered
    in the next batch until it ends or the job stops gracefully. The assignment is journaled first, so a
    replayed micro-batch goes to the same batch.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        output: BatchFolders,
        batch_seconds: int = WORD_BATCH_SECONDS,
        frontier: Frontier | None = None,
    ):
        super().__init__(lines, folder, output, batch_seconds)
        self.frontier = frontier
        self._journal = Journal(self.folder / "clock")
        self._started = JobIdentity.of(self.spark, folder).started_ms / 1000

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._newest()
        if state.batch_id < batch_id:
            if batch_df.isEmpty():
                return
            last_interval_end = self._last_end(time.time())
            if state.closed or state.end < last_interval_end:
                state = self._written(state)
            batch_end = (
                max(last_interval_end, state.end + self.batch_seconds)
                if state.closed
                else state.end
            )
            state = self._record(
                state, end=batch_end, batch_id=batch_id, closed=False, written=False
            )
        if not state.closed:
            self.table.merge(
                words.count_words(
                    batch_df, F.lit(state.end).cast("bigint").alias("batch_end")
                ),
                batch_id,
            )
        if state.closed or state.end <= time.time():
            self._written(state)

    def tick(self) -> None:
        if self._newest().end + _TRIGGER_GRACE_SECONDS <= time.time():
            self.finish()

    def finish(self) -> None:
        if (state := self._newest()).batch_id <= self.last_batch_id:
            self._written(state)

    def written_until(self) -> int | None:
        """Return the latest batch's end time, or None if its folder has not been written yet."""
        state = self._newest()
        return state.end if state.written else None

    def _last_end(self, epoch_seconds: float) -> int:
        return int(epoch_seconds) - int(epoch_seconds) % self.batch_seconds

    def _newest(self) -> _WallClockBatchState:
        return _WallClockBatchState(
            **(self._journal.latest() or {"end": self._last_end(self._started)})
        )

    def _record(
        self, previous_state: _WallClockBatchState, **changes
    ) -> _WallClockBatchState:
        state = replace(previous_state, step=previous_state.step + 1, **changes)
        self._journal.add(state.step, asdict(state))
        return state

    def _written(self, state: _WallClockBatchState) -> _WallClockBatchState:
        if state.written:
            return state
        state = self._record(state, closed=True)
        self.output.write(
            self.table.read([state.end // DAY]).filter(F.col("batch_end") == state.end)
        )
        return self._record(state, written=True)


class TopWords(WordCounts):
    """Maintain the ``k`` most frequent words per batch in a separate table."""

    shaped_by = ("batch_seconds", "k")

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        k: int = 10,
        batch_seconds: int = WORD_BATCH_SECONDS,
    ):
        super().__init__(lines, folder, batch_seconds)
        self.k = k
        # A batch's ranking never shrinks, so keeping the latest entry per rank leaves no stale rows.
        self.top = MergedTable(
            self.folder / "top",
            "batch_end BIGINT, word_rank INT, entry STRUCT<as_of: BIGINT, word: STRING, n: BIGINT>",
            combine_by_keys("batch_end", "word_rank", entry=F.max),
            self.table.bucket,
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        entry = F.struct(
            F.lit(batch_id).cast("bigint").alias("as_of"), "word", "n"
        ).alias("entry")
        ranked_df = words.top_words(self.updated_batches(batch_df, batch_id), self.k)
        self.top.merge(ranked_df.select("batch_end", "word_rank", entry), batch_id)

    def result(self) -> DataFrame:
        return self.top.read().select("batch_end", "word_rank", "entry.word", "entry.n")


class NewWords(WordCounts):
    """Track vocabulary growth per batch. Late data can move a word's first occurrence to an earlier batch."""

    def __init__(
        self, lines: DataFrame, folder: str, batch_seconds: int = WORD_BATCH_SECONDS
    ):
        super().__init__(lines, folder, batch_seconds)
        keep_earliest = combine_by_keys("word", batch_end=F.min)
        self.first_seen = MergedTable(
            self.folder / "first_seen", "word STRING, batch_end BIGINT", keep_earliest
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.first_seen.merge(
            self.updated_batches(batch_df, batch_id).select("word", "batch_end"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return words.vocabulary_growth(self.table.read(), self.first_seen.read())


class SlidingWordCounts(IncrementalAggregationJob):
    """Count the occurrences of each word per sliding window."""

    schema = "window_end BIGINT, word STRING, n BIGINT"
    shaped_by = ("timing",)

    def __init__(self, lines: DataFrame, folder: str, timing: Timing = Timing()):
        super().__init__(
            lines,
            folder,
            combine_by_keys("window_end", "word", n=F.sum),
            time="window_end",
        )
        self.timing = timing

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        pane_counts_df = words.count_words(
            batch_df, period_end("ts", self.timing.slide).alias("pane_end")
        )
        return explode_to_windows(pane_counts_df, self.timing)


class WordTotals(IncrementalAggregationJob):
    """Maintain all-time word counts per topic, with the first and last batch containing each word."""

    schema = "topic STRING, word STRING, n BIGINT, first_batch_end BIGINT, last_batch_end BIGINT"
    shaped_by = ("batch_seconds",)

    def __init__(
        self, lines: DataFrame, folder: str, batch_seconds: int = WORD_BATCH_SECONDS
    ):
        combine = combine_by_keys(
            "topic", "word", n=F.sum, first_batch_end=F.min, last_batch_end=F.max
        )
        super().__init__(lines, folder, combine)
        self.batch_seconds = batch_seconds

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        words_df = words.explode_words(
            batch_df, "topic", period_end("ts", self.batch_seconds).alias("batch_end")
        )
        return words_df.groupBy("topic", "word").agg(
            F.count("*").alias("n"),
            F.min("batch_end").alias("first_batch_end"),
            F.max("batch_end").alias("last_batch_end"),
        )


class TermAlerts(IncrementalAggregationJob):
    """Produce one alert per batch for each watched term found in it. Input requires a ``line_id`` column."""

    schema = "batch_end BIGINT, term_id BIGINT, n_lines BIGINT, first_line STRUCT<ts: TIMESTAMP, line_id: BIGINT>"
    shaped_by = ("batch_seconds",)

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        terms: DataFrame,
        batch_seconds: int = WORD_BATCH_SECONDS,
    ):
        combine = combine_by_keys(
            "batch_end", "term_id", n_lines=F.sum, first_line=F.min
        )
        super().__init__(lines, folder, combine, time="batch_end")
        self.matcher = TermMatcher(terms.filter(F.col("term") != ""))
        self.batch_seconds = batch_seconds

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        batch_end = period_end("ts", self.batch_seconds).alias("batch_end")
        return (
            self.matcher.matches(batch_df, "ts", "line_id")
            .groupBy(batch_end, "term_id")
            .agg(
                F.count("*").alias("n_lines"),
                F.min(F.struct("ts", "line_id")).alias("first_line"),
            )
        )

    def result(self) -> DataFrame:
        first_line_id = F.col("first_line.line_id").alias("first_line_id")
        return self.table.read().select(
            "batch_end", "term_id", "n_lines", first_line_id
        )


class HeavyHitterWords(IncrementalAggregationJob):
    """Find words that make up at least ``share`` of an unbounded stream, using fixed-size sketches.

    Every word with a relative frequency of at least ``share`` is reported, and none below ``share / 2``.
    Estimates undercount by at most ``share / 8`` of the total word count.
    """

    schema = "word STRING, estimate BIGINT, stands_for BIGINT"
    shaped_by = ("share",)

    def __init__(self, lines: DataFrame, folder: str, share: float = 0.002):
        super().__init__(
            lines, folder, partial(sketches.shrink_summary, capacity=round(8 / share))
        )
        self.share = share

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return sketches.word_weights(batch_df)

    def result(self) -> DataFrame:
        summary_df = self.table.read()
        n_words = summary_df.agg(F.sum("stands_for")).scalar()
        candidates_df = summary_df.select("word", "estimate", n_words.alias("n_words"))
        return candidates_df.filter(
            F.col("estimate") >= 0.75 * self.share * F.col("n_words")
        )
