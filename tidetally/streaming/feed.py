"""Producer jobs that send value-only messages to a topic: a numbered feed and a line forwarder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.operators.feeds import MESSAGES_PER_SECOND, build_numbered_messages
from tidetally.sinks.topics import Topic
from tidetally.streaming.job import JobIdentity, StreamJob


class PlainSender(StreamJob):
    """Send each row's ``msg_value`` without a key or headers, using the producer's default delivery semantics."""

    def __init__(self, values_df: DataFrame, folder: str, topic: Topic):
        super().__init__(values_df, folder)
        self.topic = topic
        self.identity = JobIdentity.of(self.spark, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.topic.send_values(batch_df, self.identity.release(batch_id))


class NumberedFeed(PlainSender):
    """Publish ``Message: 1``, ``Message: 2`` and so on at a fixed rate, without keys."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        per_second: int = MESSAGES_PER_SECOND,
    ):
        # Each source partition acts as a producer. A low-rate feed needs only one, which preserves ordering.
        num_partitions = min(
            spark.sparkContext.defaultParallelism, 1 + per_second // 100_000
        )
        rate_reader = spark.readStream.format("rate").options(
            rowsPerSecond=per_second, numPartitions=num_partitions
        )
        sequence_df = rate_reader.load().select((F.col("value") + 1).alias("seq_no"))
        super().__init__(build_numbered_messages(sequence_df), folder, topic)
