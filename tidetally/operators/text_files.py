"""Line numbering, matching and indexing for stored text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.functions import text
from tidetally.functions.numbers import floor_div

# Literals to search for when the caller specifies none.
DEFAULT_LITERALS = ("a", "b")

INDEX_SCHEMA = (
    "word STRING, file_id BIGINT, n BIGINT, line_nos ARRAY<BIGINT>, bucket INT"
)

_LINES_PER_BLOCK = 1_000
_INDEX_BUCKETS = 64


def split_into_lines(files: DataFrame) -> DataFrame:
    """Split each file's full text into (file_id, line_no, file_path, line) rows."""
    exploded = files.select(
        "file_id",
        "file_path",
        F.posexplode(text.lines(F.col("file_text"))).alias("index", "line"),
    )
    return exploded.select(
        "file_id",
        (F.col("index").cast("bigint") + 1).alias("line_no"),
        "file_path",
        "line",
    )


def repartition_file_lines(files: DataFrame) -> DataFrame:
    """Apply ``split_into_lines`` and repartition by block of lines to spread large files across tasks."""
    return split_into_lines(files).repartition(
        "file_id", floor_div(F.col("line_no"), _LINES_PER_BLOCK)
    )


def count_matching_lines(
    lines: DataFrame, literals: Sequence[str] = DEFAULT_LITERALS
) -> DataFrame:
    """Return one row with a ``lines_with_<literal>`` count per literal and a ``report``, in a single scan."""
    if not literals:
        raise ValueError("name at least one literal")
    counts = [F.count_if(F.col("line").contains(literal)) for literal in literals]
    # Example report: "Lines with a: 7, lines with b: 5".
    clauses = [
        F.concat(
            F.lit(f"{'lines' if i else 'Lines'} with {literal}: "), n.cast("string")
        )
        for i, (literal, n) in enumerate(zip(literals, counts, strict=True))
    ]
    return lines.agg(
        *(
            n.alias(f"lines_with_{literal}")
            for literal, n in zip(literals, counts, strict=True)
        ),
        F.concat_ws(", ", *clauses).alias("report"),
    )


def lines_containing(
    lines: DataFrame, literals: Sequence[str] = DEFAULT_LITERALS
) -> DataFrame:
    """Return one row per matching (line, literal) pair, with the literal in ``needle``."""
    unique_literals = F.array(*map(F.lit, dict.fromkeys(literals)))
    return lines.withColumn("needle", F.explode(unique_literals)).filter(
        F.contains("line", "needle")
    )


def build_word_index(lines: DataFrame) -> DataFrame:
    """Build an inverted index with the occurrence count ``n`` and ascending ``line_nos`` per word and file."""
    occurrences = lines.select(
        F.explode(text.split_on_spaces(F.col("line"))).alias("word"),
        "file_id",
        "line_no",
    )
    # Each collected array is bounded by the size of its file, which already fit in a single value.
    return occurrences.groupBy("word", "file_id").agg(
        F.count("*").alias("n"),
        F.sort_array(F.collect_set("line_no")).alias("line_nos"),
    )


def bucket_index(index: DataFrame) -> DataFrame:
    """Partition the index by ``bucket`` for writing, sorted so that output files are ordered by word."""
    bucketed = index.withColumn("bucket", _bucket("word")).hint("rebalance", "bucket")
    return bucketed.sortWithinPartitions("bucket", "word", "file_id")


def find_words(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return (term_id, file_id, line_no) for every line that contains a term as a whole word.

    If the index is stored in the ``bucket_index`` layout, only the terms' buckets are read.
    """
    buckets = [
        bucket for (bucket,) in terms.select(_bucket("term")).distinct().collect()
    ]
    postings = index.filter(F.col("bucket").isin(buckets)).join(
        terms, F.col("word") == F.col("term")
    )
    return postings.select("term_id", "file_id", F.explode("line_nos").alias("line_no"))


def _bucket(word_col: str) -> Column:
    return F.pmod(F.xxhash64(word_col), F.lit(_INDEX_BUCKETS)).cast("int")
