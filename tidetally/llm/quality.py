"""Text quality filters based on simple counts and distance from per-language reference distributions.

Each language's reference consists of two histograms over its documents that pass the base rules. One
holds the median proportion of each character class, which is robust to low-quality outliers. The other
holds the most frequent words, with a final bin for all others. All-caps text, tables, markup and keyword
lists have a large Jensen-Shannon distance from one or both.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidetally.llm.arrays import (
    Ragged,
    dictionary_encode_words,
    split_batches,
    mix64,
    slices_by_size,
    window_hashes,
)
from tidetally.llm.columns import sanitize_text
from tidetally.operators.ordering import top_per_group
from tidetally.storage import materialize

CLASSES = (
    "lower",
    "upper",
    "other_letter",
    "digit",
    "space",
    "stop",
    "exclamation",
    "markup",
    "symbol",
    "control",
)
MARKUP = "#*$%&|<>"

_CHUNK_BYTES = 4 << 20
_REPEAT_NGRAM_SIZE = 5
# Quantization steps for character class proportions. Bounds the size of the histogram used for the median.
_SHARE_STEPS = 800
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    f"{', '.join(f'{name} BIGINT' for name in _COUNT_COLUMNS)}, base_failed BOOLEAN, "
    "class_distance DOUBLE, word_distance DOUBLE, kept BOOLEAN"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, with two safeguards for short texts, whose histograms are noisy.

    Each distance check is skipped below its minimum word count. Otherwise, the squared distance may
    exceed the squared threshold by the expected sampling noise for that number of words.
    """

    fewest_words: int = 10
    repeat_percent: int = 20
    common_words: int = 24
    class_limit: float = 0.18
    word_limit: float = 0.30
    fewest_words_for_classes: int = 20
    fewest_words_for_words: int = 50


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate (text, lang) rows into materialized (lang, class_counts, common_words, word_counts) references."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 2 * _CHUNK_BYTES):
            yield from _count_by_language(batch, rules)

    partial_counts = docs.select(
        sanitize_text().alias("text"), F.col("lang").cast("string")
    ).mapInArrow(count_partition, "lang STRING, kind STRING, item STRING, n BIGINT")
    kind = F.col("kind")
    n = F.col("n")
    step = F.col("step")
    totals = partial_counts.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    with_steps = totals.withColumn(
        "step", F.when(kind.isin(*CLASSES), F.col("item").cast("int"))
    )
    # Each (class, step) is its own group, so only words are truncated, and each task emits only its local top k.
    top_items = top_per_group(
        with_steps,
        ["lang", "kind", "step"],
        [F.desc("n"), "item"],
        max(rules.common_words, 1),
        "rank",
    )

    window = Window.partitionBy("lang", "kind")
    median_candidates = top_items.withColumn(
        "step",
        F.when(2 * F.sum(n).over(window.orderBy(step)) >= F.sum(n).over(window), step),
    )
    is_common = (kind == "word") & (F.col("rank") <= rules.common_words)
    language_stats = median_candidates.groupBy("lang").agg(
        F.array(
            *(F.min(F.when(kind == name, F.col("step"))) for name in CLASSES)
        ).alias("class_counts"),
        F.sort_array(
            F.collect_list(F.when(is_common, F.struct("rank", "item", "n")))
        ).alias("common"),
        F.sum(F.when(kind == "total", n).when(is_common, -n)).alias("others"),
    )
    word_counts = F.array_append("common.n", F.col("others")).alias("word_counts")
    return materialize(
        language_stats.select(
            "lang",
            "class_counts",
            F.col("common.item").alias("common_words"),
            word_counts,
        )
    )


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return (doc, quality) for each row: the row as a struct, and metrics computed from its text and lang.

    ``quality`` contains n_words, word_chars (code points in words), n_symbols (``MARKUP`` characters),
    n_dup_lines (non-blank lines that duplicate an earlier one), n_repeat_words (words covered by repeated
    5-grams), base_failed (too few words or too much repetition), both distances, and kept.
    If ``references`` is omitted, it is built from ``docs``.

    Null and empty texts have no words and fail; long texts are never truncated. A distance is null, and
    its check is skipped, if the text is too short or its language has no reference. The same applies to
    the word distance when the language is null. Duplicate rows are preserved, and each counts toward the
    references. Extra columns may have any names. Empty input yields an empty result.
    """
    references = (
        build_language_references(docs, rules) if references is None else references
    )

    @F.arrow_udf(_METRICS_SCHEMA)
    def metrics_udf(texts: pa.Array, reference: pa.Array) -> pa.Array:
        chunks = slices_by_size(Ragged.of_bytes(texts).lengths + 16, _CHUNK_BYTES)
        return pa.concat_arrays(
            [
                _compute_metrics(texts[chunk], reference[chunk], rules)
                for chunk in chunks
            ]
        )

    keyed_docs = docs.select(
        F.struct("*").alias("doc"), _language_key().alias("language")
    )
    keyed_references = references.select(
        _language_key().alias("language"), F.struct("*").alias("reference")
    )
    joined = keyed_docs.join(keyed_references, "language", "left")
    return joined.select(
        "doc", metrics_udf(sanitize_text("doc.text"), "reference").alias("quality")
    )


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    return assess_quality(docs, references, rules).where("quality.kept").select("doc.*")


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, in [0, 1], between each row of counts and the reference counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def _language_key() -> Column:
    return F.struct(F.col("lang").cast("string").alias("lang"))


def _classify_char(character: str) -> str:
    if character in string.whitespace:
        return "space"
    if character in MARKUP:
        return "markup"
    if character in "!¡！":
        return "exclamation"
    category = unicodedata.category(character)
    letter_classes = {"Ll": "lower", "Lu": "upper", "Lt": "upper"}
    major_classes = {
        "L": "other_letter",
        "M": "other_letter",
        "N": "digit",
        "P": "stop",
        "S": "symbol",
    }
    return letter_classes.get(category) or major_classes.get(category[0], "control")


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        Ragged.of_bytes(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    alphabet = np.union1d(np.arange(128), code_points[code_points >= 128])
    class_lookup = np.zeros(alphabet[-1] + 1, np.int32)
    class_lookup[alphabet] = [
        CLASSES.index(_classify_char(chr(code_point))) for code_point in alphabet
    ]
    bins = (
        np.repeat(
            np.arange(len(texts)) * len(CLASSES), pc.utf8_length(texts).to_numpy()
        )
        + class_lookup[code_points]
    )
    return np.bincount(bins, minlength=len(texts) * len(CLASSES)).reshape(
        len(texts), -1
    )


def _count_repeated_words(words: Ragged) -> np.ndarray:
    row_indices = words.owners()
    # Hash each word with its row index so that n-grams only match within the same text.
    word_hashes = mix64(
        row_indices.astype(np.uint64) << np.uint64(32) | words.values.astype(np.uint64)
    )
    starts, ngram_hashes = window_hashes(
        Ragged(word_hashes, words.offsets), _REPEAT_NGRAM_SIZE
    )
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    duplicate_starts = starts[
        pc.is_in(ngram_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    is_repeated = np.zeros(len(row_indices), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_repeated[duplicate_starts + offset] = True
    return np.bincount(row_indices[is_repeated], minlength=len(words.lengths))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _fails_base_rules(
    n_words: np.ndarray, n_repeat_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words < rules.fewest_words) | (
        100 * n_repeat_words > rules.repeat_percent * n_words
    )


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase each word and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(vocabulary.cast(pa.string())), string.punctuation)


def _count_by_language(
    batch: pa.RecordBatch, rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    words, vocabulary = dictionary_encode_words(batch["text"])
    base_passed = ~_fails_base_rules(words.lengths, _count_repeated_words(words), rules)
    class_counts = _count_char_classes(batch["text"])
    normalized = _normalize_words(vocabulary).dictionary_encode()
    languages = batch["lang"].dictionary_encode(null_encoding="encode")
    for lang_id, lang in enumerate(languages.dictionary):
        rows = np.flatnonzero(base_passed & (languages.indices.to_numpy() == lang_id))
        if not len(rows):
            continue
        word_ids = words.take(rows).values
        word_counts = np.bincount(
            normalized.indices.to_numpy()[word_ids],
            minlength=len(normalized.dictionary),
        )
        seen_ids = np.flatnonzero(
            (word_counts > 0) & (pc.binary_length(normalized.dictionary).to_numpy() > 0)
        )
        histograms = [
            ("total", [""], [len(word_ids)]),
            ("word", normalized.dictionary.take(seen_ids), word_counts[seen_ids]),
        ]
        quantized = (
            _SHARE_STEPS
            * class_counts[rows]
            // np.maximum(class_counts[rows].sum(axis=1, keepdims=True), 1)
        )
        for name, doc_steps in zip(CLASSES, quantized.T, strict=True):
            steps, doc_counts = np.unique(doc_steps, return_counts=True)
            histograms.append((name, pa.array(steps).cast(pa.string()), doc_counts))
        for kind, items, counts in histograms:
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "kind": pa.repeat(kind, len(counts)),
                    "item": items,
                    "n": counts,
                }
            )


def _compute_metrics(
    texts: pa.Array, references: pa.Array, rules: QualityRules
) -> pa.Array:
    words, vocabulary = dictionary_encode_words(texts)
    class_counts = _count_char_classes(texts)
    normalized = _normalize_words(vocabulary)
    n_repeat_words = _count_repeated_words(words)
    n_words = words.lengths
    n_chars = class_counts.sum(axis=1)
    base_failed = _fails_base_rules(n_words, n_repeat_words, rules)

    class_distance, word_distance = np.full((2, len(texts)), np.nan)
    has_reference = references.is_valid().to_numpy(zero_copy_only=False)
    lang_ids = (
        references.field("lang")
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    for lang_id in np.unique(lang_ids[has_reference]):
        rows = np.flatnonzero(has_reference & (lang_ids == lang_id))
        reference = references[rows[0]].as_py()
        class_distance[rows] = jensen_shannon(
            class_counts[rows], np.array(reference["class_counts"])
        )
        if reference["lang"] is not None:
            n_bins = len(reference["word_counts"])
            lang_words = words.take(rows)
            bin_lookup = pc.index_in(
                normalized, pa.array(reference["common_words"], pa.string())
            ).fill_null(n_bins - 1)
            counts = np.bincount(
                lang_words.owners() * n_bins + bin_lookup.to_numpy()[lang_words.values],
                minlength=len(rows) * n_bins,
            )
            word_distance[rows] = jensen_shannon(
                counts.reshape(-1, n_bins), np.array(reference["word_counts"])
            )
    class_distance[n_words < rules.fewest_words_for_classes] = np.nan
    word_distance[n_words < rules.fewest_words_for_words] = np.nan

    def exceeds_threshold(
        distance: np.ndarray, threshold: float, bins: int
    ) -> np.ndarray:
        return distance**2 > threshold**2 + (bins - 1) / (
            8 * np.log(2) * np.maximum(n_words, 1)
        )

    is_outlier = exceeds_threshold(class_distance, rules.class_limit, len(CLASSES))
    is_outlier |= exceeds_threshold(
        word_distance, rules.word_limit, rules.common_words + 1
    )
    metrics = {
        "n_words": n_words,
        "word_chars": n_chars - class_counts[:, CLASSES.index("space")],
        "n_symbols": class_counts[:, CLASSES.index("markup")],
        "n_dup_lines": list(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist())
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "class_distance": pa.array(class_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
        "kept": ~base_failed & ~is_outlier,
    }
    return pa.record_batch(metrics).to_struct_array()
