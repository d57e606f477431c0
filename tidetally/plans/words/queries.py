"""Word counts over the socket lines, the text topics, the feeds and the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetally import jobs
from tidetally.functions.periods import MINUTE
from tidetally.operators import words
from tidetally.operators.text_files import repartition_file_lines
from tidetally.sources.tables import read_table, stream_table, table_path
from tidetally.sources.topics import ALL_TOPICS, extract_value_lines
from tidetally.storage import new_scratch_path
from tidetally.streaming.words import (
    NewWords,
    SlidingWordCounts,
    TermAlerts,
    TopWords,
    WordTotals,
)

COUNTED_TOPICS = "app_log,support_chat,app_log,audit_log"


def socket_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words in the line stream per 10-second batch, writing one ``.tsv`` folder per batch."""
    output = output or new_scratch_path(spark, "socket-words")
    source = table_path(data_dir, "socket_lines")
    return jobs.socket_word_count(
        spark, source, f"{output}/completed", checkpoint=f"{output}/job", once=True
    ).result()


def topic_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words in the log and chat topics per 10-second batch, writing one folder per batch."""
    output = output or new_scratch_path(spark, "topic-words")
    source = table_path(data_dir, "text_messages")
    return jobs.topic_word_count(
        spark,
        source,
        COUNTED_TOPICS,
        f"{output}/counts",
        checkpoint=f"{output}/job",
        once=True,
    ).result()


def feed_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words in all numbered feeds per minute, writing one folder per batch."""
    output = output or new_scratch_path(spark, "feed-words")
    source = table_path(data_dir, "feed_messages")
    job = jobs.topic_word_count(
        spark,
        source,
        ALL_TOPICS,
        f"{output}/counts",
        MINUTE,
        checkpoint=f"{output}/job",
        once=True,
    )
    return job.result().drop("folder")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into words and their positions, using the same tokenization as the word counts."""
    return words.explode_numbered_words(read_table(spark, data_dir, "socket_lines"))


def word_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word in the files, socket lines and text topics, with one column per source."""
    return words.count_by_source(
        {
            "in_files": repartition_file_lines(
                read_table(spark, data_dir, "log_files")
            ),
            "in_socket": read_table(spark, data_dir, "socket_lines"),
            "in_topics": extract_value_lines(
                read_table(spark, data_dir, "text_messages")
            ),
        }
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words whose count at least triples from one minute to the next."""
    return words.find_trending_words(read_table(spark, data_dir, "socket_lines"))


def top_words_per_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the ten most frequent words of each 10-second batch."""
    lines = stream_table(spark, data_dir, "socket_lines")
    return (
        TopWords(lines, output or new_scratch_path(spark, "top-words"))
        .run_available()
        .result()
    )


def new_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count previously unseen words in each batch of the line stream."""
    lines = stream_table(spark, data_dir, "socket_lines")
    return (
        NewWords(lines, output or new_scratch_path(spark, "new-words"))
        .run_available()
        .result()
    )


def sliding_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the text topics' word counts over 30-second windows that slide every 10 seconds."""
    lines = extract_value_lines(stream_table(spark, data_dir, "text_messages"))
    job = SlidingWordCounts(lines, output or new_scratch_path(spark, "sliding-words"))
    return job.run_available().result()


def running_word_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of cumulative word counts per topic."""
    lines = extract_value_lines(stream_table(spark, data_dir, "text_messages"))
    return (
        WordTotals(lines, output or new_scratch_path(spark, "word-totals"))
        .run_available()
        .result()
    )


def term_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the line stream and write one alert per batch and matched watch term."""
    lines = stream_table(spark, data_dir, "socket_lines")
    terms = read_table(spark, data_dir, "watch_terms")
    return (
        TermAlerts(lines, output or new_scratch_path(spark, "term-alerts"), terms)
        .run_available()
        .result()
    )
