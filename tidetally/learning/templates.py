"""Log template mining.

Words containing a digit are always parameters. Other words are classified by frequency: among lines
of equal length, a template's constant words appear at their position about as often as the template
itself, while parameter values appear there far less often. This approach follows Nagappan and Vouk
(MSR 2010) and needs only counts, avoiding pairwise comparison of lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.functions import text
from tidetally.functions.periods import WORD_BATCH_SECONDS, period_end
from tidetally.storage import materialize

PARAMETER = "<*>"
LEVEL = "<level>"
FREE_TEXT = "<free text>"
RARE = "<rare log line>"
LOG_LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "WARNING", "ERROR", "FATAL")

# Matches a whole word containing a digit, capturing any `name=` prefix so it can be preserved.
_WORD_WITH_DIGIT = r"(?<![^ ])([A-Za-z_]++=)?+[^ 0-9]*+[0-9][^ ]*+"


def count_templates(
    lines: DataFrame,
    batch_seconds: int = WORD_BATCH_SECONDS,
    min_lines: int = 3,
    levels: Sequence[str] | None = LOG_LEVELS,
) -> DataFrame:
    """Return line counts as (batch_end, template, n), counting each line exactly once.

    Log lines are those that start with one of ``levels`` (case-insensitive); the others count as
    ``FREE_TEXT``. If ``levels`` is None, every line is mined as is. A line whose template has fewer
    than ``min_lines`` lines in total counts as ``RARE``.
    """
    batch_end = period_end("ts", batch_seconds).alias("batch_end")
    batch_counts = materialize(
        lines.groupBy(
            batch_end, _mask_parameters(F.col("line"), levels).alias("shape")
        ).agg(F.count("*").alias("n"))
    )
    shape_counts = (
        batch_counts.filter(F.col("shape").isNotNull())
        .groupBy("shape")
        .agg(F.sum("n").alias("lines"))
    )
    templates = materialize(
        _infer_templates(shape_counts, min_lines, None if levels is None else LEVEL)
    )
    template_counts = templates.groupBy("template").agg(F.sum("lines").alias("lines"))
    frequent_templates = templates.join(
        template_counts.filter(F.col("lines") >= min_lines), "template", "left_semi"
    )
    fallback = F.when(F.col("shape").isNull(), FREE_TEXT).otherwise(RARE)
    return (
        batch_counts.join(frequent_templates, "shape", "left")
        .groupBy("batch_end", F.coalesce("template", fallback).alias("template"))
        .agg(F.sum("n").alias("n"))
    )


def _mask_parameters(line: Column, levels: Sequence[str] | None) -> Column:
    """Strip the log level and mask words containing a digit. Return null for non-log lines."""
    level_pattern = (
        r"\A"
        if levels is None
        else rf"(?i)\A *(?:{'|'.join(map(re.escape, levels))})(?= )"
    )
    masked = F.regexp_replace(
        F.regexp_replace(line, level_pattern, ""), _WORD_WITH_DIGIT, f"$1{PARAMETER}"
    )
    return F.when(
        line.rlike(level_pattern), F.array_join(text.split_on_spaces(masked), " ")
    )


def _infer_templates(
    shape_counts: DataFrame, min_lines: int, prefix: str | None
) -> DataFrame:
    """Return (shape, lines, template) for each shape (masked line) with at least one constant word."""
    words = F.split("shape", " ")
    # Key each shape by its hash before exploding, to avoid copying a long line once per word.
    keyed_shapes = shape_counts.withColumn("shape_id", F.sha2("shape", 256))
    exploded = keyed_shapes.select(
        "shape_id",
        "lines",
        F.size(words).alias("length"),
        F.posexplode(words).alias("position", "word"),
    )
    support_keys = ["length", "position", "word"]
    support = materialize(
        exploded.groupBy(*support_keys).agg(F.sum("lines").alias("support"))
    )
    entries = F.sort_array(F.collect_list(F.struct("position", "word", "support")))
    shape_entries = (
        exploded.join(support, support_keys)
        .groupBy("shape_id")
        .agg(entries.alias("entries"))
    )

    def is_unmasked(entry: Column) -> Column:
        return ~entry.word.endswith(PARAMETER)

    def mask_if_rare(entry: Column) -> Column:
        keep_word = ~is_unmasked(entry) | (
            entry.support >= F.greatest(F.col("typical") / 2, F.lit(min_lines))
        )
        return F.when(keep_word, entry.word).otherwise(PARAMETER)

    sorted_supports = F.sort_array(F.filter("entries", is_unmasked).support)
    median_support = F.get(
        sorted_supports, F.floor(F.size(sorted_supports) / 2).cast("int")
    )
    template = F.concat_ws(
        " ", F.lit(prefix), F.transform("entries", mask_if_rare)
    ).alias("template")
    supported_shapes = shape_entries.withColumn("typical", median_support).filter(
        F.col("typical") >= min_lines
    )
    return keyed_shapes.join(
        supported_shapes.select("shape_id", template), "shape_id"
    ).drop("shape_id")
