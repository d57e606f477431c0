"""Corpus-wide deduplication of multi-line spans, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.llm.columns import WORD_PATTERN, document_key, let
from tidetally.storage import materialize

WINDOW_LINES = 3


def find_repeated_spans(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return (key, spans) for each document with duplicates, where spans are the disjoint line ranges to remove.

    Each window's first occurrence is found by aggregation, so even a window that appears in a third of
    all documents shuffles only one row per partition. Spark splits skewed partitions in the join back.
    """
    hashed = docs.select(
        document_key().alias("key"),
        F.inline(_hash_windows(F.col("text"), window_lines)),
    )
    windows = materialize(hashed)
    position = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key", "first")
    first_occurrences = windows.groupBy("high", "low").agg(
        F.min(position).alias("earliest"), F.count("*").alias("n")
    )
    repeated = materialize(first_occurrences.filter(F.col("n") > 1).drop("n"))
    duplicates = windows.join(repeated.hint("shuffle_hash"), ["high", "low"]).filter(
        position != F.col("earliest")
    )
    ranges = duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("covered")
    )
    return ranges.select("key", _merge_windows(F.col("covered")).alias("spans"))


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return (doc, text, spans, n_removed) for each row, with the row as a struct and its deduplicated text.

    Lines are split on LF. A window is ``window_lines`` consecutive lines that contain a word, skipping
    blank lines, and is matched exactly by a 128-bit hash. Windows are ordered by doc_id and position,
    and all but the first occurrence are removed, including within a single document. ``spans`` holds
    the 0-based first and last line of each removed range.

    Texts that are null, empty or shorter than a window are unchanged, and long texts are never truncated.
    Null IDs sort last. Rows with the same doc_id and text count as one document and get the same result.
    Extra columns may have any names. Empty input yields an empty result.
    """
    spans = materialize(find_repeated_spans(docs, window_lines))
    keyed_docs = docs.select(F.struct("*").alias("doc"), document_key().alias("key"))
    joined = keyed_docs.join(spans.hint("shuffle_hash"), "key", "left")
    text = F.col("doc.text")
    removed_spans = F.col("spans")
    n_removed = F.aggregate(
        removed_spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["last"] - span["first"] + 1,
    )
    return joined.select(
        "doc",
        F.when(removed_spans.isNull(), text)
        .otherwise(_remove_spans(text, removed_spans))
        .alias("text"),
        F.coalesce(removed_spans, F.array()).alias("spans"),
        F.coalesce(n_removed, F.lit(0)).alias("n_removed"),
    )


def _hash_windows(text: Column, window_lines: int) -> Column:
    """Return (high, low, first, last) for each sliding window: the two halves of its hash and its line range."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")
        return F.when(
            line.rlike(WORD_PATTERN), F.struct(line_number.alias("number"), *hashes)
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            window = [lines[index + offset] for offset in range(window_lines)]
            return F.struct(
                F.xxhash64(*(line["a"] for line in window)).alias("high"),
                F.xxhash64(*(line["b"] for line in window)).alias("low"),
                first_line["number"].alias("first"),
                window[-1]["number"].alias("last"),
            )

        return F.transform(
            F.slice(lines, 1, F.greatest(F.size(lines) - window_lines + 1, F.lit(0))),
            hash_window,
        )

    return let(
        F.array_compact(F.transform(F.split(text, "\n"), hash_line)), build_windows
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows. Assumes both their first and last lines are in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right["first"] > left["last"] + 1, F.lit(True))

    starts = F.filter(
        windows, lambda span, index: has_gap(F.get(windows, index - 1), span)
    )
    ends = F.filter(
        windows, lambda span, index: has_gap(span, F.get(windows, index + 1))
    )
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)), F.transform(spans, lambda span: span["last"] + 1)
        )
        ends = F.concat(spans["first"], F.array(F.size(lines)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n")
