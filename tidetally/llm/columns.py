"""Column expressions that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The type of `document_key`.
KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def sanitize_text(name: str = "text") -> Column:
    """The text of a document: empty for null, with U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def document_key() -> Column:
    """What tells documents apart even if their ids are null or repeated. Structs join on nulls too."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
