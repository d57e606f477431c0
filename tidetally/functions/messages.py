"""Column expressions for parsing, validating and formatting messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A record's position in the broker. Rows with the same position are duplicate deliveries.
POSITION_COLUMNS = ("topic", "partition_no", "msg_offset")
# Total ordering of records: by arrival time, with position as the tiebreaker.
ARRIVAL_ORDER = ("ts", *POSITION_COLUMNS)

# Key and payload formats of published messages. Consumers depend on these exact strings.
ENRICHED_KEY = "SP"
ENRICHED_FORMAT = "Message: (%s,%s), Average Value: %s, Host Counts: %s"
HOST_COUNT_FORMAT = "(%s, Counts: %s) "
RECORD_FORMAT = "(%s,%s)"
NUMBERED_PREFIX = "Message: "

# Stricter than a cast, which would also accept whitespace around the digits.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBERED_PATTERN = rf"\A{NUMBERED_PREFIX}([1-9][0-9]{{0,17}})\z"


def is_valid_key(key: Column) -> Column:
    """Check whether a key identifies a host. An empty key is valid; null and space-only keys are not."""
    return key.isNotNull() & ((key == "") | (F.rtrim(key) != ""))


def host(key: Column) -> Column:
    return F.substring_index(key, " ", 1)


def extract_metric(key: Column) -> Column:
    """Return the key's second field when split on single spaces, or an empty string if there is none."""
    return F.split_part(key, F.lit(" "), F.lit(2))


def reading(value: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer; return null for anything else."""
    return F.when(value.rlike(_INTEGER_PATTERN), value.try_cast("int"))


def rejection_reason(key: Column, value: Column) -> Column:
    """Return a host message's first validation failure, or null if it is valid."""
    return (
        F.when(key.isNull(), "null_key")
        .when(~is_valid_key(key), "blank_key")
        .when(value.isNull(), "null_value")
        .when(~value.rlike(_INTEGER_PATTERN), "not_integer")
        .when(value.try_cast("int").isNull(), "out_of_range")
    )


def fill_template(template: str, *values: Column) -> Column:
    """Replace each ``%s`` in ``template`` with the corresponding value.

    Unlike ``format_string``, this concatenates the UTF-8 bytes directly, which matters for long
    host summaries that are included in every message.
    """
    prefix, *suffixes = template.split("%s")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [value.cast("string"), F.lit(suffix)]
    return F.concat(*parts)


def format_numbered_message(seq_no: Column) -> Column:
    return F.concat(F.lit(NUMBERED_PREFIX), seq_no.cast("string"))


def feed_number(value: Column) -> Column:
    """Extract a feed message's sequence number, or return null if the message is malformed."""
    return F.nullif(F.regexp_extract(value, _NUMBERED_PATTERN, 1), F.lit("")).cast(
        "bigint"
    )
