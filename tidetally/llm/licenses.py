"""License detection using MinHash LSH over short sliding windows, with built-in Spark functions only.

A notice is a tiny part of its document, so a whole-document signature would miss it. Documents and
templates are split into windows of a few shingles instead. LSH band collisions with a template produce
candidate locations, which are verified by counting that template's shingles in every nearby span.
Verification runs row by row over blocks of words, so memory use does not grow with the number of notices.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidetally.functions.numbers import floor_to
from tidetally.llm.columns import document_key, let, sanitize_text
from tidetally.llm.license_templates import PROPRIETARY, TEMPLATES
from tidetally.storage import broadcast_if_few, materialize

_SHINGLE_WORDS = 3
_BLOCK_WORDS = 32
# Treat "All rights reserved" as part of a copyright line if a license follows within this many words.
_GRANT_WORDS = 60


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings: windows of ``window`` shingles start every ``stride`` shingles, with one MinHash per band.

    Templates use a stride of 1, so an excerpt of ``window + stride - 1`` shingles shares a full window
    with its template and is guaranteed to collide.
    """

    window: int = 4
    stride: int = 2
    recall: float = 0.999

    @property
    def bands(self) -> int:
        """Number of bands needed to reach ``recall`` in the worst case, a single-shingle template.

        The per-band collision probability is the template's Jaccard similarity with a window containing it,
        which is at least 1 / ``window``. Additional shingles and overlapping windows only increase recall.
        """
        return math.ceil(math.log(1 - self.recall) / math.log(1 - 1 / self.window))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | DataFrame = TEMPLATES,
    containment: float = 0.9,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Find license notices in rows of (doc_id, text).

    Returns (key, first_word, last_word, license, template, containment) for each notice, where
    ``key.doc_id`` is the document ID. ``templates`` is either a sequence of (license, text) pairs, indexed
    from 0, or a DataFrame of (template, license, text) of any size.

    Text is tokenized into lowercase alphanumeric words, indexed from 0, so line breaks, comment markers and
    punctuation are ignored. A match starts at the beginning of a run of a template's three-word shingles,
    contains at least ``containment`` of its distinct shingles, and exceeds its length by no more than the
    amount allowed to be missing. Overlapping matches are ranked by matched minus missing shingles, with ties
    going to the earliest. "All rights reserved" is not reported if a license follows it.

    Null, empty and very short texts have no notices, and long texts are never truncated. Null IDs are
    kept. Rows with the same doc_id and text count as one document. Other columns are ignored, regardless
    of name. Empty input produces empty output.
    """
    if banding.stride > banding.window:
        raise ValueError("windows must not leave gaps")
    templates_df = _materialize_templates(docs.sparkSession, templates, containment)
    keyed = docs.select(document_key().alias("key"), sanitize_text().alias("text"))

    template_words = templates_df.select(
        F.struct("template", "reach").alias("owner"), "words"
    )
    index = materialize(
        _compute_bands(template_words, "owner", banding, stride=1)
        .select("band", "owner.*")
        .distinct()
    )
    bands = _compute_bands(
        keyed.select("key", _tokenize(F.col("text")).alias("words")),
        "key",
        banding,
        banding.stride,
    )
    pos, max_span = F.col("at"), F.col("reach")
    block_bounds = (
        floor_to(bound, _BLOCK_WORDS)
        for bound in (
            F.greatest(pos - max_span, F.lit(0)),
            pos + banding.window + max_span,
        )
    )
    hits = (
        bands.join(broadcast_if_few(index), "band")
        .select("key", "template", *block_bounds)
        .distinct()
    )
    blocks = F.explode(F.sequence("first", "last", F.lit(_BLOCK_WORDS))).alias("block")
    candidates = materialize(
        hits.toDF("key", "template", "first", "last")
        .select("key", "template", blocks)
        .distinct()
    )
    matches = _count_matched_shingles(
        _find_occurrences(keyed, candidates, templates_df)
    ).filter(F.col("containment") >= containment)
    return _select_notices(matches)


def _materialize_templates(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]] | DataFrame,
    containment: float,
) -> DataFrame:
    """Materialize (template, license, words, reach), where ``reach`` is the maximum match length in shingles."""
    if not isinstance(templates, DataFrame):
        licenses, texts = zip(*templates, strict=True)
        template_ids = pa.array(range(len(templates)), pa.int32())
        templates = spark.createDataFrame(
            pa.table({"template": template_ids, "license": licenses, "text": texts})
        )
    tokenized = templates.select(
        "template", "license", _tokenize(sanitize_text()).alias("words")
    )
    n_words = F.size("words")
    max_span = (
        n_words - _SHINGLE_WORDS + 1 + F.ceil(n_words * (1 - containment)).cast("int")
    )
    templates_df = materialize(tokenized.withColumn("reach", max_span))
    if not templates_df.filter(n_words < _SHINGLE_WORDS).isEmpty():
        raise ValueError(f"a template needs at least {_SHINGLE_WORDS} words")
    return templates_df


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(0))
    )
    return F.transform(
        start_words,
        lambda _, i: F.array_join(F.slice(words, i + 1, _SHINGLE_WORDS), " "),
    )


def _compute_bands(
    tokenized: DataFrame, owner: str, banding: BandingConfig, stride: int
) -> DataFrame:
    """Return (owner, at, band) for each LSH band of each window, where ``at`` is the window's start position.

    Avoids higher-order functions so that this and the following join compile into one loop over the words.
    """
    words = F.col("words")
    last_shingle_pos = F.size(words) - _SHINGLE_WORDS
    last_start = F.greatest(last_shingle_pos - banding.window + stride, F.lit(0))
    starts = F.when(
        last_shingle_pos >= 0, F.sequence(F.lit(0), last_start, F.lit(stride))
    )
    windows = tokenized.select(owner, "words", F.explode(starts).alias("at"))

    def hash_shingle(offset: int) -> Column:
        start = F.least(F.col("at") + offset, last_shingle_pos)
        return F.xxhash64(*(words[start + i] for i in range(_SHINGLE_WORDS))).alias(
            f"shingle_{offset}"
        )

    hashed = windows.select(owner, "at", *map(hash_shingle, range(banding.window)))
    seeds = [random.Random(band).getrandbits(63) for band in range(banding.bands)]
    seeded = hashed.withColumn("seed", F.explode(F.lit(seeds)))
    permuted = (
        F.xxhash64(F.col(f"shingle_{offset}").bitwiseXOR(F.col("seed")))
        for offset in range(banding.window)
    )
    return seeded.select(owner, "at", F.least(*permuted).alias("band"))


def _find_occurrences(
    docs: DataFrame, candidates: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Find the positions (``at``) of each template's shingles within its (key, template, block) candidates."""

    def slice_blocks(words: Column) -> Column:
        size = _BLOCK_WORDS + _SHINGLE_WORDS - 1
        return F.transform(
            "blocks",
            lambda i: F.struct(
                i.alias("block"), F.slice(words, i + 1, size).alias("words")
            ),
        )

    blocks_by_doc = materialize(
        candidates.groupBy("key").agg(F.collect_set("block").alias("blocks"))
    )
    texts = docs.join(
        broadcast_if_few(blocks_by_doc.select("key")), "key", "left_semi"
    ).dropDuplicates(["key"])
    blocks = texts.join(blocks_by_doc, "key").select(
        "key", F.inline(let(_tokenize(F.col("text")), slice_blocks))
    )
    shingles = blocks.join(candidates, ["key", "block"]).select(
        "key",
        "template",
        "block",
        F.posexplode(_build_shingles(F.col("words"))).alias("place", "shingle"),
    )
    template_sets = templates_df.withColumn(
        "own", F.array_distinct(_build_shingles(F.col("words")))
    ).withColumn("size", F.size("own"))
    template_shingles = materialize(
        template_sets.withColumn("shingle", F.explode("own")).drop("words", "own")
    )
    return shingles.join(template_shingles, ["template", "shingle"]).withColumn(
        "at", F.col("block") + F.col("place")
    )


def _count_matched_shingles(occurrences: DataFrame) -> DataFrame:
    """Count the distinct shingles (``found``) in the span that starts at each run of occurrences.

    An occurrence counts toward the spans that cover it and start after the same shingle's previous occurrence.
    Those start positions form an interval, so a running sum over interval endpoints scores all spans at once.
    """
    pos = F.col("at")
    template_window = Window.partitionBy("key", "template")
    prev_pos = F.lag(pos).over(
        Window.partitionBy("key", "template", "shingle").orderBy(pos)
    )
    intervals = occurrences.repartition("key").withColumns(
        {
            "counts_from": F.greatest(prev_pos, pos - F.col("reach")) + 1,
            "begins_run": ~F.lag(pos)
            .over(template_window.orderBy(pos))
            .eqNullSafe(pos - 1),
        }
    )
    # An interval ends at the occurrence itself. At the same position, end events sort after start events.
    events = intervals.withColumn("change", F.explode(F.lit([1, -1]))).withColumn(
        "first_word", F.when(F.col("change") > 0, F.col("counts_from")).otherwise(pos)
    )
    preceding = template_window.orderBy("first_word", F.desc("change")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counted = events.withColumns(
        {
            "found": F.sum("change").over(preceding),
            "last_word": F.max(pos).over(preceding) + _SHINGLE_WORDS - 1,
        }
    )
    spans = counted.filter(F.col("begins_run") & (F.col("change") < 0))
    return spans.withColumn("containment", F.col("found") / F.col("size"))


def _select_notices(matches: DataFrame) -> DataFrame:
    first_word = F.col("first_word")
    doc_window = Window.partitionBy("key").orderBy("first_word")
    overlaps = first_word <= F.max("last_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    grouped = matches.withColumn("is_new", ~overlaps.eqNullSafe(True)).withColumn(
        "group", F.count_if("is_new").over(doc_window)
    )
    fields = F.struct("first_word", "last_word", "license", "template", "containment")
    sort_key = F.struct(F.col("size") - 2 * F.col("found"), "first_word", "template")
    best = (
        grouped.groupBy("key", "group")
        .agg(F.min_by(fields, sort_key).alias("best"))
        .select("key", "best.*")
    )
    is_grant = ~F.col("license").eqNullSafe(PROPRIETARY)
    grant_follows = F.bool_or(is_grant).over(doc_window.rangeBetween(0, _GRANT_WORDS))
    return (
        best.withColumn("granted", grant_follows)
        .filter(is_grant | ~F.col("granted"))
        .drop("granted")
    )
