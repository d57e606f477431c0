"""Small test corpora. All texts, names and addresses are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, create_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
COMMON_WORDS = ("the", "of", "and", "to", "a", "in", "is", "that")
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "ve", "dor", "ni", "pe", "qua", "zo")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "key",
    "node",
    "size",
    "spans",
    "words",
    "cell",
    "rate",
    "copies",
    "quality",
    "reference",
    "language",
    "block",
    "ids",
    "path",
    "blob_id",
    "host",
    "page",
    "band",
    "count",
    "kept",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two  spaces   before and after  ",
    "tab\tvertical\x0bfeed\x0creturn\r\nline\n\n\nend \n",
    "no\u00a0break \u00a0 em\u2003 \u2003\nnext\u0085 line \u3000 wide\u2028",
    "marker ▁inside▁ ▁▁ it, <s> and </s> <|endoftext|>  <|endoftext|> too",
    "Ünïcödé É é ﬁ Ａ 漢字 テスト 😀😀 e\u0301 \x00 \x1c \ufffd İ K",
    "it's we'll 'quoted' 3.14,5 a.b,c ...and, so.",
    "x" * 3000,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    words = [generate_word() for _ in range(n_words)]
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, n_words, words_per_line)
    )


def assign_doc_ids(texts: Sequence[str | None], start_id: int = 0) -> list[tuple]:
    return list(enumerate(texts, start_id))


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with unusual and very long texts, a null id, a duplicate row and a reused id."""
    duplicate_row = (50, generate_text(1, 40))
    return [
        *assign_doc_ids(EDGE_CASE_TEXTS),
        (None, generate_text(2, 30)),
        duplicate_row,
        duplicate_row,
        (51, generate_text(3, 20)),
        (51, generate_text(4, 25)),
        (-7, generate_text(5, 30_000)),
    ]


def sample_rows() -> list[tuple]:
    """Return the (doc_id, text) rows of the smallest sample table."""
    table = pq.read_table(f"{data_dir('sf0.001')}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) rows, with conflicting extra columns."""
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_conflicting_columns(
        create_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(n_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates. Pass arrays as lists and structs as tuples."""
    actual = Counter(repr(_normalize_value(row)) for row in actual_df.collect())
    expected = Counter(map(repr, expected))
    assert (
        actual == expected
    ), f"{list(actual - expected)!s:.500} instead of {list(expected - actual)!s:.500}"


def _normalize_value(value: object) -> object:
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value
