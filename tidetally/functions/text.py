"""UTF-8 decoding, line splitting and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a line and its terminator (CRLF, CR, LF or end of input); no match starts at end of input.
_LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"


def decode(raw: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid byte or truncated sequence with one U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def is_damaged(raw: Column) -> Column:
    """Check whether the bytes are malformed UTF-8. Null input returns false."""
    return raw.isNotNull() & ~F.is_valid_utf8(raw.cast("string"))


def lines(text: Column) -> Column:
    """Split text into lines, dropping terminators and keeping blank lines."""
    return F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 1)


def words(line: Column) -> Column:
    """Tokenize a line using the rules shared by all word counts.

    The only delimiter is a single space. Empty tokens are kept unless trailing, and an empty line
    yields one empty token. A space-only line has no tokens and returns null, which ``explode`` skips.
    """
    trimmed = F.rtrim(line)
    return F.when((line == "") | (trimmed != ""), F.split(trimmed, " "))


def split_on_spaces(line: Column) -> Column:
    """Split a line on spaces and drop empty tokens."""
    return F.array_remove(F.split(line, " "), "")
