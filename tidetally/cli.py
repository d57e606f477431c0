"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidetally import jobs
from tidetally.functions.periods import HOUR, MINUTE, WORD_BATCH_SECONDS, Timing
from tidetally.operators.feeds import MESSAGES_PER_SECOND
from tidetally.operators.passages import CONTEXT_LINES
from tidetally.operators.text_files import DEFAULT_LITERALS
from tidetally.plans.catalog import PLANS, stores_output
from tidetally.session import build_session
from tidetally.sinks.tables import write_table
from tidetally.sources.lines import stream_lines
from tidetally.sources.topics import (
    ALL_TOPICS,
    KAFKA_SCHEME,
    decode_messages,
    extract_value_lines,
    with_record_timestamp,
)
from tidetally.streaming import archive, hosts, words
from tidetally.streaming.batching import InvalidMessage
from tidetally.streaming.job import ask_to_stop
from tidetally.streaming.settings import ChangedSettings
from tidetally.streaming.subscription import open_subscription

# Jobs available to the `follow` command: name -> (job class, input stream type).
STREAMING_JOBS = {
    "host-counts": (hosts.HostCounts, "messages"),
    "sliding-average": (hosts.SlidingAverages, "messages"),
    "key-sliding-average": (hosts.KeySlidingAverages, "messages"),
    "window-corrections": (hosts.WindowCorrections, "messages"),
    "metric-rollup": (hosts.MetricRollup, "messages"),
    "latest-values": (hosts.LatestValues, "messages"),
    "host-sessions": (hosts.HostSessions, "messages"),
    "silent-hosts": (hosts.HostInactivityAlerts, "messages"),
    "active-hosts": (hosts.ActiveHosts, "messages"),
    "record-archive": (archive.RecordArchive, "messages"),
    "decoding-archive": (archive.DecodingArchive, "raw messages"),
    "word-totals": (words.WordTotals, "message values"),
    "sliding-word-count": (words.SlidingWordCounts, "message values"),
    "top-words": (words.TopWords, "lines"),
    "new-words": (words.NewWords, "lines"),
    "heavy-words": (words.HeavyHitterWords, "lines"),
}

_BROKER_HELP = "kafka://HOST:PORT[,HOST:PORT...] or a folder of stored messages"
_DESTINATION_HELP = "where to publish, if not at the source"
_IDLE_TIMEOUT_HELP = (
    "publish the open batches when the feed has sent nothing for this long"
)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    name = arguments.pop("name")
    command = arguments.pop("command")
    spark = build_session(f"tidetally {name}")
    try:
        command(spark, **arguments)
    except (InvalidMessage, ChangedSettings) as error:
        print(f"tidetally {name}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidetally", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, streaming: bool = False
    ) -> argparse.ArgumentParser:
        summary = _docstring_summary(command)
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=command)
        if streaming:
            sub.add_argument(
                "--once", action="store_true", help="end when the source is used up"
            )
            sub.add_argument(
                "--source-option",
                dest="source_options",
                action=_CollectOptions,
                metavar="NAME=VALUE",
                help="an option of Spark's source, such as maxOffsetsPerTrigger=1000000",
            )
        return sub

    sub = add_command("line-report", jobs.line_report)
    sub.add_argument("path", help="a text file, a folder of them or a pattern")
    sub.add_argument("--literals", nargs="+", default=DEFAULT_LITERALS)

    sub = add_command("index-lines", jobs.index_lines)
    sub.add_argument(
        "path", help="an uncompressed text file, a folder of them or a pattern"
    )
    sub.add_argument("output", help="the table to create")
    sub.add_argument(
        "--without-text",
        dest="with_text",
        action="store_false",
        help="store only where lines are",
    )

    sub = add_command("update-line-index", jobs.update_line_index)
    sub.add_argument(
        "path", help="an uncompressed text file, a folder of them or a pattern"
    )
    sub.add_argument(
        "index", help="the folder of the index, which the first update creates"
    )
    sub.add_argument(
        "--most-runs",
        type=_positive_int,
        default=jobs.INDEX_RUNS,
        help="compact it beyond so many updates",
    )

    sub = add_command("search-files", jobs.search_files)
    sub.add_argument(
        "path", help="an uncompressed text file, a folder of them or a pattern"
    )
    sub.add_argument("terms", help="a text file with one literal on each line")
    sub.add_argument(
        "output", help="the folder to create for matches, passages and counts"
    )
    sub.add_argument(
        "--before",
        type=int,
        default=CONTEXT_LINES,
        help="lines of context before a match",
    )
    sub.add_argument(
        "--after",
        type=int,
        default=CONTEXT_LINES,
        help="lines of context after a match",
    )

    sub = add_command("fetch-lines", _fetch_lines)
    sub.add_argument("index", help="a folder made by index-lines or update-line-index")
    sub.add_argument("first", type=_positive_int)
    sub.add_argument("last", nargs="?", type=_positive_int)

    sub = add_command("socket-word-count", jobs.socket_word_count, streaming=True)
    sub.add_argument("source", help="socket://HOST:PORT or a folder of captured lines")
    _add_word_count_arguments(sub)

    sub = add_command("topic-word-count", jobs.topic_word_count, streaming=True)
    sub.add_argument("source", help=_BROKER_HELP)
    sub.add_argument("topics", help=f"comma-separated names, or {ALL_TOPICS} for all")
    _add_word_count_arguments(sub)
    sub.add_argument(
        "--clock", choices=("wall", "message"), help="what decides a line's batch"
    )

    sub = add_command("final-word-count", _final_word_count, streaming=True)
    sub.add_argument("source", help=_BROKER_HELP)
    sub.add_argument("topics", help=f"comma-separated names, or {ALL_TOPICS} for all")
    sub.add_argument(
        "prefix", help="the path that the name of each batch's folder starts with"
    )
    sub.add_argument("checkpoint", help="the job's checkpoint, manifest and late words")
    sub.add_argument(
        "batch_seconds", nargs="?", type=_positive_int, default=WORD_BATCH_SECONDS
    )
    sub.add_argument(
        "--read-limit",
        type=_positive_int,
        help="the most records of a partition in one round",
    )
    _add_batch_closing_arguments(sub)

    sub = add_command("compact-word-folders", jobs.compact_word_folders)
    sub.add_argument("prefix", help="the prefix that the word count was given")
    sub.add_argument("output", help="the table to create")
    sub.add_argument(
        "--suffix", default="", help="tsv for the folders of socket-word-count"
    )
    sub.add_argument("--batch-seconds", type=_positive_int, default=WORD_BATCH_SECONDS)
    sub.add_argument(
        "--checkpoint",
        help="the word count's, to read its table rather than the folders",
    )
    sub.add_argument(
        "--after", type=int, metavar="EPOCH_SECOND", help="only batches that end later"
    )
    sub.add_argument(
        "--until",
        type=int,
        metavar="EPOCH_SECOND",
        help="only batches that end by then",
    )

    sub = add_command("enrich", _enrich, streaming=True)
    _add_batching_arguments(sub, "output_topic")
    _add_batch_closing_arguments(sub)
    sub.add_argument("--destination", help=_DESTINATION_HELP)
    sub.add_argument(
        "--clock", choices=("wall", "message"), help="what decides a message's batch"
    )
    sub.add_argument(
        "--key-by-host", action="store_true", help="rather than by one constant key"
    )
    sub.add_argument(
        "--own-host-only", action="store_true", help="list only the message's host"
    )
    sub.add_argument(
        "--summary-topic", help="list all hosts there, once per batch, instead"
    )

    sub = add_command("catch-up", _catch_up, streaming=True)
    _add_batching_arguments(sub, "output_topic")
    sub.add_argument(
        "read_limit",
        type=_positive_int,
        help="the most records of a partition in one round",
    )
    sub.add_argument("silence_seconds", type=float, help=_IDLE_TIMEOUT_HELP)
    sub.add_argument("--destination", help=_DESTINATION_HELP)

    sub = add_command("deliver", _deliver, streaming=True)
    _add_batching_arguments(sub, "sender")
    _add_batch_closing_arguments(sub)
    sub.add_argument(
        "--clock", choices=("wall", "message"), help="what decides a message's batch"
    )
    sub.add_argument(
        "--senders",
        type=_positive_int,
        default=jobs.DEFAULT_NUM_SENDERS,
        help="how many work side by side",
    )
    sub.add_argument(
        "--attempts", type=_positive_int, default=3, help="how often a release is tried"
    )
    sub.add_argument(
        "--set-aside",
        action="store_true",
        help="keep what the target refuses for good, and go on",
    )

    sub = add_command("redeliver", _redeliver)
    sub.add_argument("sender")
    sub.add_argument("checkpoint", help="that of the stopped job")
    sub.add_argument(
        "--attempts",
        type=_positive_int,
        default=3,
        help="how often the sending is tried",
    )

    sub = add_command("log-changes", _log_changes, streaming=True)
    _add_batching_arguments(sub, "output_topic", "log_topic")
    _add_batch_closing_arguments(sub)
    sub.add_argument("--destination", help=_DESTINATION_HELP)
    sub.add_argument(
        "--every-seconds",
        type=_positive_int,
        default=HOUR,
        help="the time between two versions",
    )
    sub.add_argument(
        "--by-arrival",
        dest="by_sending_time",
        action="store_false",
        help="not by sending time",
    )

    sub = add_command("apply-changes", jobs.apply_changes)
    sub.add_argument("source", help=_BROKER_HELP)
    sub.add_argument("topic", help="the output topic of log-changes")
    sub.add_argument("log_topic")
    sub.add_argument("output", help="the table to create")

    sub = add_command("read-enriched", jobs.read_enriched, streaming=True)
    sub.add_argument("source", help=_BROKER_HELP)
    sub.add_argument("topic", help="the enrichment's output topic")
    sub.add_argument("folder", help="the job's checkpoint and tables")

    sub = add_command("relay", jobs.relay_lines, streaming=True)
    sub.add_argument("source", help="socket://HOST:PORT or a folder of captured lines")
    sub.add_argument("destination", help=_BROKER_HELP)
    sub.add_argument("topic")
    sub.add_argument(
        "--checkpoint",
        help="a folder from which a later run on captured lines can resume",
    )

    sub = add_command("feed", jobs.numbered_feed)
    sub.add_argument("destination", help=_BROKER_HELP)
    sub.add_argument("topic")
    sub.add_argument(
        "--count", type=_positive_int, help="publish so many at once, then end"
    )
    sub.add_argument("--per-second", type=_positive_int, default=MESSAGES_PER_SECOND)

    sub = add_command("follow", _run_streaming_job, streaming=True)
    sub.add_argument("job", choices=STREAMING_JOBS)
    sub.add_argument(
        "source", help=f"{_BROKER_HELP}; for jobs on lines, a socket or captured lines"
    )
    sub.add_argument("folder", help="the job's checkpoint and tables")
    sub.add_argument("--topics", default=ALL_TOPICS)
    sub.add_argument("--trigger-seconds", type=_positive_int, default=60)

    add_command("stop", ask_to_stop).add_argument(
        "folder", help="the job's checkpoint folder"
    )

    sub = add_command("query", _run_query)
    sub.add_argument("plan", choices=PLANS, metavar="PLAN", help="one of: %(choices)s")
    sub.add_argument("data_dir", help="the folder that holds the tables")
    sub.add_argument(
        "--output", help="the folder for what the plan stores, or else for its result"
    )
    return parser


def _add_word_count_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "prefix", help="the path that the name of each batch's folder starts with"
    )
    parser.add_argument(
        "batch_seconds", nargs="?", type=_positive_int, default=WORD_BATCH_SECONDS
    )
    parser.add_argument(
        "--checkpoint", help="a folder from which a later run can resume"
    )


def _add_batching_arguments(parser: argparse.ArgumentParser, *output_args: str) -> None:
    defaults = Timing()
    parser.add_argument("source", help=_BROKER_HELP)
    parser.add_argument(
        "input_topics", help=f"comma-separated names, or {ALL_TOPICS} for all"
    )
    for name in output_args:
        parser.add_argument(name)
    parser.add_argument("checkpoint", help="the folder from which a later run resumes")
    parser.add_argument(
        "--batch", type=_positive_int, default=defaults.batch, metavar="SECONDS"
    )
    parser.add_argument(
        "--window", type=_positive_int, default=defaults.window, metavar="SECONDS"
    )
    parser.add_argument(
        "--slide", type=_positive_int, default=defaults.slide, metavar="SECONDS"
    )
    parser.add_argument(
        "--skip-invalid", dest="strict", action="store_false", help="rather than fail"
    )


def _add_batch_closing_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--settle-seconds", type=int, default=0, help="keep batches open this long"
    )
    parser.add_argument(
        "--idle-seconds",
        type=int,
        default=MINUTE,
        help="wait for no partition that is further behind",
    )
    parser.add_argument("--silence-seconds", type=float, help=_IDLE_TIMEOUT_HELP)


def _final_word_count(spark: SparkSession, once: bool, **arguments) -> None:
    """Count words per arrival-time batch and write each batch once, when it is complete."""
    job = jobs.final_word_count_job(spark, **arguments)
    jobs.run(job, min(job.batch_seconds, arguments["silence_seconds"] or MINUTE), once)


def _enrich(
    spark: SparkSession, batch: int, window: int, slide: int, **arguments
) -> None:
    """Publish every host message with its batch's host counts and the sliding average."""
    jobs.enrich(spark, timing=Timing(batch, window, slide), **arguments)


def _catch_up(
    spark: SparkSession, batch: int, window: int, slide: int, **arguments
) -> None:
    """Enrich a backlog with rate-limited reads and flush the last batch when the source is idle."""
    jobs.catch_up(spark, timing=Timing(batch, window, slide), **arguments)


def _deliver(
    spark: SparkSession, sender: str, batch: int, window: int, slide: int, **arguments
) -> None:
    """Deliver enriched messages using the sender factory MODULE:NAME."""
    sender_factory = pkgutil.resolve_name(sender)
    jobs.deliver_enriched(
        spark, sender=sender_factory(), timing=Timing(batch, window, slide), **arguments
    )


def _redeliver(spark: SparkSession, sender: str, **arguments) -> None:
    """Retry dead letters using the sender factory MODULE:NAME and show the remaining counts by reason."""
    _show(
        jobs.redeliver(spark, pkgutil.resolve_name(sender)(), **arguments)
        .groupBy("reason")
        .count()
    )


def _log_changes(
    spark: SparkSession, batch: int, window: int, slide: int, once: bool, **arguments
) -> None:
    """Publish enriched messages without waiting for late data, and log each version of their aggregates."""
    job = jobs.change_log_job(spark, timing=Timing(batch, window, slide), **arguments)
    jobs.run(job, min(job.batch_seconds, MINUTE), once)


def _fetch_lines(spark: SparkSession, **arguments) -> None:
    """Print lines from indexed files by line number, without scanning the files."""
    for row in (
        jobs.fetch_lines(spark, **arguments).sort("path", "line_no").toLocalIterator()
    ):
        print(row.line)


def _run_streaming_job(
    spark: SparkSession,
    job: str,
    source: str,
    folder: str,
    topics: str,
    trigger_seconds: int,
    once: bool,
    source_options: dict[str, str] | None,
) -> None:
    """Incrementally update a table from a stream and show it when the job ends."""
    job_class, stream_type = STREAMING_JOBS[job]
    if stream_type == "lines":
        stream_df = stream_lines(spark, source, source_options)
    else:
        raw_df = open_subscription(
            spark, source, topics, folder, source_options
        ).messages
        if issubclass(job_class, archive.RecordArchive) and source.startswith(
            KAFKA_SCHEME
        ):
            raw_df = with_record_timestamp(raw_df)
        stream_df = {
            "raw messages": raw_df,
            "messages": decode_messages(raw_df),
            "message values": extract_value_lines(raw_df),
        }[stream_type]
    _show(jobs.run(job_class(stream_df, folder), trigger_seconds, once).result())


def _run_query(
    spark: SparkSession, plan: str, data_dir: str, output: str | None
) -> None:
    """Run a named plan on a directory of tables and show the first rows of its result."""
    plan_fn = PLANS[plan]
    if stores_output(plan_fn):
        result_df = plan_fn(spark, data_dir, output)
    else:
        result_df = plan_fn(spark, data_dir)
        if output:
            result_df = write_table(result_df, output)
    _show(result_df)


def _show(df: DataFrame) -> None:
    df.show(truncate=80)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(
            f"expected a positive whole number, got {text!r}"
        )
    return int(text)


class _CollectOptions(argparse.Action):
    def __call__(self, parser, namespace, text, option_string=None):
        name, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} expects NAME=VALUE")
        setattr(
            namespace, self.dest, {**(getattr(namespace, self.dest) or {}), name: value}
        )
