"""Topic sinks backed by Kafka or by a directory.

Both accept rows with ``msg_key`` and ``msg_value``. Extra columns are written as message headers
on Kafka and as regular columns in a directory.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import UnknownException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.sinks.tables import ReleaseTable
from tidetally.sources.topics import KAFKA_SCHEME
from tidetally.storage import SharedPath

log = logging.getLogger(__name__)

# Producer settings for enriched messages: the partition leader acknowledges each one, and a failed send
# is retried up to 100,000 times with a one-second backoff. The delivery timeout covers all retries.
ACKNOWLEDGED_DELIVERY = {
    "kafka.acks": "1",
    "kafka.retries": "100000",
    "kafka.retry.backoff.ms": "1000",
    "kafka.delivery.timeout.ms": "100000000",
    "kafka.enable.idempotence": "false",
}
# Allow only one in-flight request so that retries cannot reorder messages.
ORDERED_DELIVERY = {
    **ACKNOWLEDGED_DELIVERY,
    "kafka.max.in.flight.requests.per.connection": "1",
}

_PAYLOAD_COLUMNS = ("msg_key", "msg_value", "partition_no")


class KafkaTopic:
    """A Kafka topic with at-least-once delivery: republishing a release sends it again."""

    def __init__(self, brokers: str, name: str):
        self.options = {"kafka.bootstrap.servers": brokers, "topic": name}

    def publish(self, messages: DataFrame, release: str) -> None:
        self._send(messages, ACKNOWLEDGED_DELIVERY)

    def send_values(self, messages: DataFrame, release: str) -> None:
        """Send only ``msg_value``, without key or headers, using the default producer settings."""
        self._send(messages.select("msg_value"), {})

    def publish_in_order(
        self,
        messages: DataFrame,
        release: str,
        order_by: Sequence[str],
        num_partitions: int,
    ) -> None:
        """Send each message to its ``partition_no``, sorted by ``order_by`` within the partition.

        Kafka orders messages by arrival, so each partition needs a single producer and is written by a
        dedicated task.
        """
        partitioned_df = messages.repartitionById(
            num_partitions, F.col("partition_no").cast("int")
        )
        self._send(
            partitioned_df.sortWithinPartitions("partition_no", *order_by),
            ORDERED_DELIVERY,
        )

    def _send(self, messages: DataFrame, producer_options: dict[str, str]) -> None:
        to_kafka(messages).write.format("kafka").options(
            **self.options, **producer_options
        ).save()


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    columns = [
        F.col(f"msg_{part}").alias(part)
        for part in ("key", "value")
        if f"msg_{part}" in messages.columns
    ]
    if "partition_no" in messages.columns:
        columns.append(F.col("partition_no").cast("int").alias("partition"))
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in _PAYLOAD_COLUMNS
    ]
    if headers:
        columns.append(F.array(*headers).alias("headers"))
    return messages.select(*columns)


class FolderTopic:
    """A Parquet-backed topic that ``subscribe`` can read. Writes are idempotent per release."""

    def __init__(
        self, folder: SharedPath, attempts: int = 3, backoff_seconds: float = 1.0
    ):
        self.name = folder.name
        self.table = ReleaseTable(folder)
        self.attempts = attempts
        self.backoff_seconds = backoff_seconds

    def publish(self, messages: DataFrame, release: str) -> None:
        self._retry(lambda: self.table.append(self._stamped(messages), release))

    def send_values(self, messages: DataFrame, release: str) -> None:
        """Write ``msg_value`` without key or headers. Failures are not retried."""
        self.table.append(self._stamped(messages.select("msg_value")), release)

    def publish_in_order(
        self,
        messages: DataFrame,
        release: str,
        order_by: Sequence[str],
        num_partitions: int,
    ) -> None:
        """Write one directory per ``partition_no``, sorted by ``order_by`` when read in file name order.

        Files are range-partitioned on the sort key, so a skewed partition is spread across many tasks.
        """
        df = self._stamped(messages).withColumn("partition", F.col("partition_no"))
        sorted_df = df.sort("partition", *order_by)
        self._retry(
            lambda: self.table.append(sorted_df, release, partition_by=["partition"])
        )

    def read(self, schema: str, releases: Sequence[str] | None = None) -> DataFrame:
        return self.table.read(schema, releases)

    def headers(self) -> list[str]:
        """Return the names of the header columns in the stored messages."""
        release_paths = [
            str(self.table.folder / name) for name in self.table.releases()
        ]
        columns = (
            self.table.folder.spark.read.parquet(
                *release_paths, mergeSchema=True
            ).columns
            if release_paths
            else []
        )
        return [
            name for name in columns if name not in (*_PAYLOAD_COLUMNS, "topic", "ts")
        ]

    def _stamped(self, messages: DataFrame) -> DataFrame:
        return messages.withColumns(
            {"topic": F.lit(self.name), "ts": F.current_timestamp()}
        )

    def _retry(self, send: Callable[[], None]) -> None:
        for _ in range(self.attempts - 1):
            try:
                return send()
            except (OSError, Py4JJavaError, UnknownException) as error:
                log.warning(
                    "publishing to %s failed and is tried again: %s", self.name, error
                )
                time.sleep(self.backoff_seconds)
        return send()


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, destination: str, name: str) -> Topic:
    """Return a sink for topic ``name`` at ``kafka://HOST:PORT[,HOST:PORT...]`` or under a root directory."""
    if destination.startswith(KAFKA_SCHEME):
        return KafkaTopic(destination.removeprefix(KAFKA_SCHEME), name)
    return FolderTopic(SharedPath(spark, destination) / name)
