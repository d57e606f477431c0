"""Entry points for configuring and running the main jobs.

A ``source`` or ``destination`` is a broker, ``kafka://HOST:PORT[,HOST:PORT...]``, or a directory of
stored messages; lines can also come from ``socket://HOST:PORT``. A streaming job runs until it
receives SIGTERM or SIGINT. With ``once``, it exits after processing all available data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.functions.periods import HOUR, WORD_BATCH_SECONDS, Timing
from tidetally.operators import changes
from tidetally.operators.enrichment import as_messages, as_summaries
from tidetally.operators.feeds import MESSAGES_PER_SECOND, build_numbered_messages
from tidetally.operators.passages import CONTEXT_LINES, extract_passages
from tidetally.operators.terms import TermMatcher, count_matches
from tidetally.operators.text_files import DEFAULT_LITERALS, count_matching_lines
from tidetally.operators.words import hourly_counts
from tidetally.sinks.batch_folders import BatchFolders
from tidetally.sinks.dead_letters import DeadLetters
from tidetally.sinks.line_index import IncrementalLineIndex
from tidetally.sinks.senders import Sender, SenderOutput
from tidetally.sinks.tables import appearing_whole, write_table
from tidetally.sinks.topics import Topic, open_topic
from tidetally.sources import large_files
from tidetally.sources.lines import read_lines, stream_lines
from tidetally.sources.topics import (
    KAFKA_SCHEME,
    decode_messages,
    read_topic,
    subscribe_with_origins,
    extract_value_lines,
)
from tidetally.storage import SharedPath, materialize, new_scratch_path
from tidetally.streaming.batching import Steps
from tidetally.streaming.change_log import ChangeLog
from tidetally.streaming.enriched_table import EnrichedTable
from tidetally.streaming.enrichment import Enrichment, Output, WallClockEnrichment
from tidetally.streaming.feed import NumberedFeed, PlainSender
from tidetally.streaming.final_words import FinalWordCounts
from tidetally.streaming.job import JobIdentity, StreamJob
from tidetally.streaming.settings import pin_settings, load_pinned_settings
from tidetally.streaming.subscription import open_subscription
from tidetally.streaming.words import (
    WallClockWordCount,
    WordCountFolders,
    read_stored_counts,
)

Clock = Literal["wall", "message"]

# Default number of senders that deliver a release in parallel.
DEFAULT_NUM_SENDERS = 8
# Approximate message limit per sender and release; a larger backlog is split into several releases.
WORK_ROWS = 2_000_000
# Maximum number of incremental updates a line index reader has to merge.
INDEX_RUNS = 64


def line_report(
    spark: SparkSession, path: str, literals: Sequence[str] = DEFAULT_LITERALS
) -> DataFrame:
    """Print and return the number of lines containing each literal in the text files at ``path``."""
    _require_arguments(path=path)
    counts_df = materialize(count_matching_lines(read_lines(spark, path), literals))
    print(counts_df.first().report)
    return counts_df


def index_lines(
    spark: SparkSession, path: str, output: str, *, with_text: bool = True
) -> DataFrame:
    """Index the number, byte offset, length and terminator of every line in the text files at ``path``.

    Each file is split across tasks. The new table is sorted by file and line, so a lookup reads only one
    row group. Use ``with_text=False`` to keep the index small, and ``fetch_lines`` to retrieve the text.
    """
    _require_arguments(path=path, output=output)
    lines_df = large_files.read_numbered_lines(spark, path)
    with appearing_whole(SharedPath(spark, output)) as staging_dir:
        (lines_df if with_text else lines_df.drop("line")).write.parquet(
            str(staging_dir)
        )
    return spark.read.parquet(output)


def update_line_index(
    spark: SparkSession, path: str, index: str, most_runs: int = INDEX_RUNS
) -> DataFrame:
    """Incrementally update an index of growing text files, reading only data added since the last update.

    The first update creates the index. Rotated and rewritten files are reindexed. The index is compacted
    once it consists of more than ``most_runs`` updates. Returns all current lines.
    """
    _require_arguments(path=path, index=index)
    line_index = IncrementalLineIndex(SharedPath(spark, index))
    line_index.update(path)
    if len(line_index.runs_in_use()) > most_runs:
        line_index.compact()
    return line_index.lines()


def fetch_lines(
    spark: SparkSession, index: str, first: int, last: int | None = None
) -> DataFrame:
    """Read lines ``first`` to ``last`` of the files indexed by ``index_lines`` or ``update_line_index``."""
    _require_arguments(index=index)
    index_dir = SharedPath(spark, index)
    if index_dir.numbers("run"):
        index_df = IncrementalLineIndex(index_dir).lines()
    else:
        index_df = spark.read.schema(large_files.INDEX_SCHEMA).parquet(index)
    return large_files.fetch_lines(
        index_df.filter(F.col("line_no").between(first, last or first))
    )


def search_files(
    spark: SparkSession,
    path: str,
    terms: str,
    output: str,
    *,
    before: int = CONTEXT_LINES,
    after: int = CONTEXT_LINES,
) -> DataFrame:
    """Search text files of any size for any number of literals in a single pass over their lines.

    ``terms`` is a single text file with one literal per line. The line number is the term_id, and blank lines
    are skipped. Writes three tables to the new ``output`` directory: ``matches`` (matching line numbers and
    positions), ``passages`` (surrounding context) and ``counts`` (per term). Returns ``counts``.
    """
    _require_arguments(path=path, terms=terms, output=output)
    if len(SharedPath(spark, terms).data_files()) > 1:
        raise ValueError(f"the terms must be in one file, but {terms} has several")
    term_lines_df = large_files.read_numbered_lines(spark, terms).filter(
        F.col("n_bytes") > 0
    )
    terms_df = materialize(
        term_lines_df.select(
            F.col("line_no").alias("term_id"), F.col("line").alias("term")
        )
    )
    with appearing_whole(SharedPath(spark, output)) as staging_dir:
        ranges = large_files.LineRanges.of_whole_files(spark, path)
        search_df = TermMatcher(terms_df).matches(
            ranges.lines(), "path", "line_no", "byte_offset", "n_bytes"
        )
        matches_df = materialize(search_df, staging_dir / "matches")
        materialize(
            extract_passages(
                matches_df, materialize(ranges.line_counts()), "path", before, after
            ),
            staging_dir / "passages",
        )
        materialize(count_matches(matches_df, terms_df, "path"), staging_dir / "counts")
    return spark.read.parquet(f"{output}/counts")


def socket_word_count(
    spark: SparkSession,
    source: str,
    prefix: str,
    batch_seconds: int = WORD_BATCH_SECONDS,
    *,
    checkpoint: str | None = None,
    once: bool = False,
    source_options: Mapping[str, str] | None = None,
) -> WordCountFolders:
    """Write per-batch word counts of a line stream to ``<prefix>-<batch end in ms>.tsv``."""
    _require_arguments(source=source, prefix=prefix)
    lines_df = stream_lines(spark, source, source_options)
    checkpoint_dir = checkpoint or new_scratch_path(spark, "word-count")
    return run(
        WordCountFolders(
            lines_df, checkpoint_dir, BatchFolders(spark, prefix, "tsv"), batch_seconds
        ),
        batch_seconds,
        once,
    )


def topic_word_count_job(
    spark: SparkSession,
    source: str,
    topics: str,
    prefix: str,
    batch_seconds: int = WORD_BATCH_SECONDS,
    *,
    checkpoint: str | None = None,
    clock: Clock | None = None,
    source_options: Mapping[str, str] | None = None,
) -> WordCountFolders:
    """Build a word count job that reads comma-separated ``topics`` and writes to ``<prefix>-<batch end in ms>``.

    With the ``wall`` clock (the default for Kafka), a new job starts at the latest offsets and batches
    lines by processing time. Each batch directory is then written once and never updated.
    With the ``message`` clock (the default for stored messages), lines are batched by ``ts``.
    """
    _require_arguments(source=source, topics=topics, prefix=prefix)
    checkpoint_dir = checkpoint or new_scratch_path(spark, "word-count")
    use_wall_clock = _uses_wall_clock(clock, source)
    messages_df, frontier = open_subscription(
        spark, source, topics, checkpoint_dir, source_options, use_wall_clock
    )
    job_args = (
        extract_value_lines(messages_df),
        checkpoint_dir,
        BatchFolders(spark, prefix),
        batch_seconds,
    )
    return (
        WallClockWordCount(*job_args, frontier)
        if use_wall_clock
        else WordCountFolders(*job_args)
    )


def topic_word_count(
    spark: SparkSession,
    source: str,
    topics: str,
    prefix: str,
    batch_seconds: int = WORD_BATCH_SECONDS,
    *,
    once: bool = False,
    **settings,
) -> WordCountFolders:
    """Write per-batch word counts of comma-separated ``topics`` to ``<prefix>-<batch end in ms>``."""
    return run(
        topic_word_count_job(spark, source, topics, prefix, batch_seconds, **settings),
        batch_seconds,
        once,
    )


def final_word_count_job(
    spark: SparkSession,
    source: str,
    topics: str,
    prefix: str,
    checkpoint: str,
    batch_seconds: int = WORD_BATCH_SECONDS,
    *,
    read_limit: int | None = None,
    source_options: Mapping[str, str] | None = None,
    **settings,
) -> FinalWordCounts:
    """Build a word count job that batches messages by ``ts`` and writes only complete batches.

    A new job starts at the earliest offsets. ``read_limit`` caps the records read per partition in each
    micro-batch. ``settings`` control how long a batch stays open; see ``FinalWordCounts``.
    """
    _require_arguments(
        source=source, topics=topics, prefix=prefix, checkpoint=checkpoint
    )
    options = {"startingOffsets": "earliest", **(source_options or {})}
    messages_df, frontier = open_subscription(
        spark, source, topics, checkpoint, options, read_limit=read_limit
    )
    return FinalWordCounts(
        messages_df,
        checkpoint,
        frontier,
        BatchFolders(spark, prefix),
        batch_seconds,
        **settings,
    )


def compact_word_folders(
    spark: SparkSession,
    prefix: str,
    output: str,
    suffix: str = "",
    batch_seconds: int = WORD_BATCH_SECONDS,
    *,
    checkpoint: str | None = None,
    after: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Compact per-batch word counts into a new hourly table.

    ``after`` (exclusive) and ``until`` (inclusive) filter on batch end time, in epoch seconds. Counts are
    read from the job's own table if ``checkpoint`` is given. Otherwise they are read from the batch
    directories, whose text format cannot represent a word containing a line feed.
    """
    _require_arguments(prefix=prefix, output=output)
    batch_ends = range(
        -(2**62) if after is None else after + 1, 2**62 if until is None else until + 1
    )
    counts_df = (
        read_stored_counts(spark, checkpoint, batch_ends)
        if checkpoint
        else BatchFolders(spark, prefix, suffix).read(batch_ends)
    )
    return write_table(hourly_counts(counts_df, batch_seconds), output)


def enrichment_job(
    spark: SparkSession,
    source: str,
    input_topics: str,
    output_topic: str,
    checkpoint: str,
    *,
    destination: str | None = None,
    key_by_host: bool = False,
    summary_topic: str | None = None,
    **settings,
) -> Enrichment:
    """Build the job that publishes each host message with its host counts and sliding average.

    The output topic is at ``destination``, which defaults to ``source``. With ``clock="wall"`` (the
    default for Kafka), a new job starts at the latest offsets and each batch covers one trigger interval.
    With the ``message`` clock (the default for stored messages), messages are batched by ``ts`` and
    replays are deterministic. ``settings`` also accepts ``source_options`` and ``Enrichment`` options.

    With a ``summary_topic``, each message lists only its own host, and the counts for all hosts are published
    to that topic once per batch. Output size is then O(messages + hosts) instead of O(messages * hosts).
    """
    _require_arguments(
        source=source,
        input_topics=input_topics,
        output_topic=output_topic,
        checkpoint=checkpoint,
    )
    sink = open_topic(spark, destination or source, output_topic)

    def publish(enriched_df: DataFrame, release_id: str) -> None:
        sink.publish(
            as_messages(enriched_df, F.col("host") if key_by_host else None), release_id
        )
        if summary_topic:
            open_topic(spark, destination or source, summary_topic).publish(
                as_summaries(enriched_df), release_id
            )

    if summary_topic:
        settings["own_host_only"] = True
    return _build_enrichment(
        spark, source, input_topics, checkpoint, publish, **settings
    )


def enrich(
    spark: SparkSession,
    source: str,
    input_topics: str,
    output_topic: str,
    checkpoint: str,
    *,
    timing: Timing = Timing(),
    once: bool = False,
    **settings,
) -> Enrichment:
    """Run ``enrichment_job``, resuming from ``checkpoint`` if it has been used before."""
    job = enrichment_job(
        spark, source, input_topics, output_topic, checkpoint, timing=timing, **settings
    )
    return run(job, timing.batch, once)


def catch_up_job(
    spark: SparkSession,
    source: str,
    input_topics: str,
    output_topic: str,
    checkpoint: str,
    read_limit: int,
    silence_seconds: float,
    *,
    destination: str | None = None,
    source_options: Mapping[str, str] | None = None,
    **settings,
) -> Enrichment:
    """Build a job that enriches a backlog in micro-batches of at most ``read_limit`` records per partition.

    A batch is published in full as soon as no partition has unread messages for it, so its payloads
    do not depend on the limit. The last batch is flushed once the source has been idle for
    ``silence_seconds``. The ``round_no`` header is the 1-based micro-batch number, or null for
    messages flushed on idle timeout or shutdown. A new job starts at the earliest offsets.
    """
    _require_arguments(
        source=source,
        input_topics=input_topics,
        output_topic=output_topic,
        checkpoint=checkpoint,
    )
    _require_arguments(read_limit=read_limit, silence_seconds=silence_seconds)
    options = {"startingOffsets": "earliest", **(source_options or {})}
    messages_df, frontier = open_subscription(
        spark, source, input_topics, checkpoint, options, read_limit=read_limit
    )
    sink = open_topic(spark, destination or source, output_topic)

    def publish(enriched_df: DataFrame, release_id: str) -> None:
        batch_id = job.steps.progress().batch_id
        round_no = (
            batch_id + 1
            if batch_id > job.last_batch_id and frontier.has_moved(batch_id)
            else None
        )
        sink.publish(
            as_messages(
                enriched_df, headers=[F.lit(round_no).cast("int").alias("round_no")]
            ),
            release_id,
        )

    settings = {
        "idle_seconds": 0,
        **settings,
        "frontier": frontier,
        "silence_seconds": silence_seconds,
    }
    job = Enrichment(decode_messages(messages_df), checkpoint, publish, **settings)
    return job


def catch_up(
    spark: SparkSession,
    source: str,
    input_topics: str,
    output_topic: str,
    checkpoint: str,
    read_limit: int,
    silence_seconds: float,
    *,
    once: bool = False,
    **settings,
) -> Enrichment:
    """Run ``catch_up_job`` until stopped or, with ``once``, until all available data is published."""
    job = catch_up_job(
        spark,
        source,
        input_topics,
        output_topic,
        checkpoint,
        read_limit,
        silence_seconds,
        **settings,
    )
    return run(job, job.timing.batch, once)


def deliver_enriched(
    spark: SparkSession,
    source: str,
    input_topics: str,
    sender: Sender,
    checkpoint: str,
    *,
    senders: int = DEFAULT_NUM_SENDERS,
    attempts: int = 3,
    set_aside: bool = False,
    once: bool = False,
    **settings,
) -> Enrichment:
    """Run the enrichment job and deliver its messages through copies of ``sender`` instead of to a topic.

    ``senders`` determines how messages are partitioned, so it cannot change across restarts. Each release
    is tried up to ``attempts`` times. ``settings`` are the same as for ``enrichment_job``; unless they
    include ``step_rows``, a release is limited to about ``WORK_ROWS`` messages per sender.

    With ``set_aside``, a message whose error the sender classifies as permanent goes to ``dead_letters`` for
    ``redeliver`` instead of failing its release. This can be enabled on restart, but not disabled again.
    """
    _require_arguments(
        source=source, input_topics=input_topics, sender=sender, checkpoint=checkpoint
    )
    checkpoint_dir = SharedPath(spark, checkpoint)
    if set_aside or load_pinned_settings(checkpoint_dir, "dead_letters"):
        pin_settings(checkpoint_dir, "dead_letters", set_aside=set_aside)
        sender = dead_letters(spark, checkpoint).catching(sender)
    sink = SenderOutput(checkpoint_dir / "outbox", sender, senders, attempts)
    pin_settings(checkpoint_dir, "delivery", senders=senders)
    settings = {"step_rows": senders * WORK_ROWS, **settings}
    job = _build_enrichment(
        spark, source, input_topics, checkpoint, sink, parcels_for=senders, **settings
    )
    return run(job, job.timing.batch, once)


def dead_letters(spark: SparkSession, checkpoint: str) -> DeadLetters:
    """Return the dead-letter queue of the delivery job at ``checkpoint``."""
    return DeadLetters(SharedPath(spark, checkpoint) / "dead_letters")


def redeliver(
    spark: SparkSession, sender: Sender, checkpoint: str, *, attempts: int = 3
) -> DataFrame:
    """Retry a stopped job's dead letters through ``sender`` with their original IDs; return those still pending."""
    _require_arguments(sender=sender, checkpoint=checkpoint)
    checkpoint_dir = SharedPath(spark, checkpoint)
    if not (delivery_settings := load_pinned_settings(checkpoint_dir, "delivery")):
        raise ValueError(f"no delivering job has run in {checkpoint}")
    if Steps(checkpoint_dir).progress().due:
        raise ValueError(
            f"the job in {checkpoint} is in the middle of a release; let it finish that first"
        )
    dlq = dead_letters(spark, checkpoint)
    dlq.redeliver(
        sender,
        JobIdentity.of(spark, checkpoint).job_id,
        delivery_settings["senders"],
        attempts,
    )
    return dlq.waiting()


def change_log_job(
    spark: SparkSession,
    source: str,
    input_topics: str,
    output_topic: str,
    log_topic: str,
    checkpoint: str,
    every_seconds: int = HOUR,
    *,
    destination: str | None = None,
    source_options: Mapping[str, str] | None = None,
    **settings,
) -> ChangeLog:
    """Build the job that publishes enriched messages and logs each version of their aggregates to ``log_topic``.

    Both topics are at ``destination``, which defaults to ``source``. ``settings`` are passed to ``ChangeLog``.
    """
    _require_arguments(
        source=source,
        input_topics=input_topics,
        output_topic=output_topic,
        checkpoint=checkpoint,
    )
    _require_arguments(log_topic=log_topic)
    messages_df, frontier = open_subscription(
        spark, source, input_topics, checkpoint, source_options
    )
    sink, log_sink = (
        open_topic(spark, destination or source, name)
        for name in (output_topic, log_topic)
    )
    return ChangeLog(
        decode_messages(messages_df),
        checkpoint,
        sink,
        log_sink,
        every_seconds,
        frontier=frontier,
        **settings,
    )


def apply_changes(
    spark: SparkSession, source: str, topic: str, log_topic: str, output: str
) -> DataFrame:
    """Apply the latest change log versions to a job's published messages and write them to a new table."""
    _require_arguments(source=source, topic=topic, log_topic=log_topic, output=output)
    messages_df = read_topic(spark, source, topic, changes.VERSIONED_SCHEMA)
    corrected_df = changes.corrected(
        messages_df, read_topic(spark, source, log_topic, changes.LOG_SCHEMA)
    )
    with appearing_whole(SharedPath(spark, output)) as staging_dir:
        corrected_df.write.parquet(str(staging_dir))
    return spark.read.schema(changes.VERSIONED_SCHEMA).parquet(output)


def numbered_feed(
    spark: SparkSession,
    destination: str,
    topic: str,
    count: int | None = None,
    per_second: int = MESSAGES_PER_SECOND,
) -> Topic:
    """Publish ``Message: 1``, ``Message: 2``, ... in one batch of ``count``, or at a fixed rate until stopped."""
    _require_arguments(destination=destination, topic=topic)
    sink = open_topic(spark, destination, topic)
    checkpoint_dir = new_scratch_path(spark, "feed")
    if count is None:
        NumberedFeed(spark, checkpoint_dir, sink, per_second).run_until_stopped(
            trigger_seconds=1
        )
    else:
        messages_df = build_numbered_messages(spark.range(1, count + 1).toDF("seq_no"))
        sink.send_values(messages_df, JobIdentity.of(spark, checkpoint_dir).release(0))
    return sink


def relay_lines(
    spark: SparkSession,
    source: str,
    destination: str,
    topic: str,
    *,
    checkpoint: str | None = None,
    once: bool = False,
    source_options: Mapping[str, str] | None = None,
) -> Topic:
    """Publish each line of a stream to a topic as a plain value so that it can be replayed."""
    _require_arguments(source=source, destination=destination, topic=topic)
    values_df = stream_lines(spark, source, source_options).select(
        F.col("line").alias("msg_value")
    )
    sink = open_topic(spark, destination, topic)
    run(
        PlainSender(values_df, checkpoint or new_scratch_path(spark, "relay"), sink),
        1,
        once,
    )
    return sink


def read_enriched(
    spark: SparkSession,
    source: str,
    topic: str,
    folder: str,
    *,
    once: bool = False,
    source_options: Mapping[str, str] | None = None,
) -> EnrichedTable:
    """Parse the enrichment output topic into a typed, deduplicated table in ``folder``."""
    _require_arguments(source=source, topic=topic, folder=folder)
    return run(
        EnrichedTable(
            subscribe_with_origins(spark, source, topic, source_options), folder
        ),
        10,
        once,
    )


def run[Job: StreamJob](job: Job, trigger_seconds: float, once: bool) -> Job:
    return job.run_available() if once else job.run_until_stopped(trigger_seconds)


def _build_enrichment(
    spark: SparkSession,
    source: str,
    topics: str,
    folder: str,
    output: Output,
    *,
    clock: Clock | None = None,
    source_options: Mapping[str, str] | None = None,
    **settings,
) -> Enrichment:
    use_wall_clock = _uses_wall_clock(clock, source)
    messages_df, frontier = open_subscription(
        spark, source, topics, folder, source_options, use_wall_clock
    )
    job_class = WallClockEnrichment if use_wall_clock else Enrichment
    return job_class(
        decode_messages(messages_df), folder, output, frontier=frontier, **settings
    )


def _uses_wall_clock(clock: Clock | None, source: str) -> bool:
    return clock == "wall" if clock else source.startswith(KAFKA_SCHEME)


def _require_arguments(**arguments: object) -> None:
    missing = [name for name, value in arguments.items() if not value]
    if missing:
        raise ValueError(f"missing required argument: {', '.join(missing)}")
