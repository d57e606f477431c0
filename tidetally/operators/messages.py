"""Validation and parsing of host messages, whose key is ``<host> <metric>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.functions import messages as parts

_COPIES_PER_BLOCK = 65_536


def with_hosts(messages: DataFrame) -> DataFrame:
    """Filter to messages with a valid key and add their ``host``. Values are not validated."""
    key = F.col("msg_key")
    return messages.filter(parts.is_valid_key(key)).withColumn("host", parts.host(key))


def valid_readings(messages: DataFrame) -> DataFrame:
    """Return the valid messages with their ``host``, ``metric`` and integer ``reading``."""
    parsed = with_hosts(messages).withColumns(
        {
            "metric": parts.extract_metric(F.col("msg_key")),
            "reading": parts.reading(F.col("msg_value")),
        }
    )
    return parsed.filter(F.col("reading").isNotNull())


def cpu_readings(messages: DataFrame) -> DataFrame:
    return valid_readings(messages.filter(F.col("msg_key").endswith(" cpu")))


def parse(messages: DataFrame) -> DataFrame:
    """Add ``host``, ``metric`` and ``reading`` to valid messages and a rejection ``reason`` to the rest."""
    key, value = F.col("msg_key"), F.col("msg_value")
    is_valid = F.col("reason").isNull()
    return messages.withColumn(
        "reason", parts.rejection_reason(key, value)
    ).withColumns(
        {
            "host": F.when(is_valid, parts.host(key)),
            "metric": F.when(is_valid, parts.extract_metric(key)),
            "reading": F.when(is_valid, value.try_cast("int")),
        }
    )


def records(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate redelivered messages, returning each record's position and ``columns``."""
    return messages.select(*parts.POSITION_COLUMNS, *columns).distinct()


def with_copy_numbers(messages: DataFrame) -> DataFrame:
    """Add ``copy_no``, which numbers the deliveries of each record from 1."""
    return replicate_records(
        messages.groupBy(*messages.columns).agg(F.count("*").alias("copies")),
        "copies",
        spread=True,
    )


def replicate_records(df: DataFrame, count: str, spread: bool = False) -> DataFrame:
    """Repeat each record as many times as its ``count`` column specifies and add ``copy_no``.

    If ``spread`` is true, repartition so that multiple tasks can generate one record's copies.
    """
    first_copy = F.col("_first_copy")
    blocks = df.withColumn(
        "_first_copy", F.explode(F.sequence(F.lit(1), count, F.lit(_COPIES_PER_BLOCK)))
    )
    if spread:
        blocks = blocks.repartition(*parts.POSITION_COLUMNS, first_copy)
    copy_numbers = F.sequence(
        first_copy, F.least(first_copy + (_COPIES_PER_BLOCK - 1), count)
    )
    return blocks.withColumn("copy_no", F.explode(copy_numbers)).drop(
        "_first_copy", count
    )
