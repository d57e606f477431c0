"""Loading, searching and indexing the text files in ``log_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.operators import text_files
from tidetally.operators.passages import extract_passages
from tidetally.operators.terms import TermMatcher, count_term_lines
from tidetally.sinks.match_folders import write_matches
from tidetally.sinks.tables import build_once, write_table
from tidetally.sources.tables import read_table
from tidetally.storage import materialize, new_scratch_path


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def _index(spark: SparkSession, data_dir: str, folder: str | None) -> DataFrame:
    def build() -> DataFrame:
        return text_files.bucket_index(
            text_files.build_word_index(
                text_files.repartition_file_lines(_files(spark, data_dir))
            )
        )

    return build_once(
        spark,
        folder or new_scratch_path(spark, "index"),
        text_files.INDEX_SCHEMA,
        build,
        ["bucket"],
    )


def text_file_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the files into a table of numbered lines, regardless of line-ending style."""
    return write_table(
        text_files.split_into_lines(_files(spark, data_dir)),
        output or new_scratch_path(spark, "lines"),
    )


def matching_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lines that contain 'a' or 'b', with their positions, partitioned by search literal."""
    matches = text_files.lines_containing(
        text_files.split_into_lines(_files(spark, data_dir))
    )
    return write_matches(matches, output or new_scratch_path(spark, "matches"))


def term_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and files that contain each watch term in a single scan."""
    return count_term_lines(
        text_files.repartition_file_lines(_files(spark, data_dir)),
        read_table(spark, data_dir, "watch_terms"),
    )


def term_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each watch term's matches with two lines of context, merging contiguous passages."""
    files = _files(spark, data_dir)
    matcher = TermMatcher(read_table(spark, data_dir, "watch_terms"))
    matches = materialize(
        matcher.matches(text_files.repartition_file_lines(files), "file_id", "line_no")
    )
    line_counts = (
        text_files.split_into_lines(files)
        .groupBy("file_id")
        .agg(F.count("*").alias("n_lines"))
    )
    return extract_passages(matches, materialize(line_counts), "file_id")


def word_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an inverted index so searches avoid rescanning the files. An existing index at ``output`` is reused."""
    return _index(spark, data_dir, output).drop("bucket")


def indexed_word_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up each watch term's lines in the inverted index at ``output``, building it if missing."""
    return text_files.find_words(
        _index(spark, data_dir, output), read_table(spark, data_dir, "watch_terms")
    )
