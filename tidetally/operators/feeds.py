"""Feeds of sequentially numbered messages for testing brokers and consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.functions.messages import feed_number, format_numbered_message

MESSAGES_PER_SECOND = 10


def build_numbered_messages(sequence_numbers: DataFrame) -> DataFrame:
    """Build the ``msg_value`` for each ``seq_no``. Feeds send no other fields."""
    return sequence_numbers.select(
        format_numbered_message(F.col("seq_no")).alias("msg_value")
    )


def with_schedule(
    messages: DataFrame, messages_per_second: int = MESSAGES_PER_SECOND
) -> DataFrame:
    """Return feed messages with their ``seq_no`` and scheduled send time, in milliseconds from the feed's start."""
    seq_no = feed_number(F.col("msg_value"))
    due_ms = F.call_function("div", (seq_no - 1) * 1000, F.lit(messages_per_second))
    return messages.select(
        seq_no.alias("seq_no"), "msg_key", "msg_value", due_ms.alias("due_ms")
    )
