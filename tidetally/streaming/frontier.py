"""Track a job's read progress through its source.

A rate-limited micro-batch can leave part of the backlog unread, which cannot be detected from its rows.
The frontier compares the job's checkpointed offsets with the source and reports the earliest unread
arrival time. Batches from that time onward are still incomplete.
"""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping
from itertools import islice
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.sources.tables import RAW_MESSAGES_SCHEMA
from tidetally.sources.topics import from_kafka, filter_by_topics
from tidetally.storage import SharedPath

_SUBSCRIPTION_OPTIONS = (
    "subscribe",
    "subscribePattern",
    "startingTimestamp",
    "startingOffsetsByTimestamp",
)


class Frontier(ABC):
    """Track the unread input of the job in ``folder`` as of a given micro-batch."""

    def __init__(self, folder: SharedPath):
        self.checkpoint = folder / "checkpoint"

    @abstractmethod
    def unread_since(self, batch_id: int) -> int | None:
        """Return a lower bound, in epoch seconds, on the arrival times still unread after this micro-batch.

        Returns None if all input has been read. A ``batch_id`` of -1 means before the first micro-batch.
        """

    def advance(self, batch_id: int) -> None:
        """Hook called after a micro-batch is processed, so that the next one can be prepared."""
        return

    def has_moved(self, batch_id: int) -> bool:
        """Return whether the source offsets advanced in this micro-batch."""
        return self.position(batch_id) != self.position(batch_id - 1)

    def position(self, batch_id: int) -> dict:
        """Return the source's end offsets for this micro-batch from the Spark checkpoint."""
        if batch_id < 0:
            return {}
        _version, _metadata, source_offsets, *_ = (
            (self.checkpoint / f"offsets/{batch_id}").read_text().splitlines()
        )
        return (
            json.loads(source_offsets[source_offsets.index("{") :])
            if "{" in source_offsets
            else {}
        )


class MessageFiles:
    """Parquet message files at or under a path, filtered to ``topics``."""

    def __init__(self, spark: SparkSession, path: str, topics: str):
        self.path = SharedPath(spark, path)
        self.topics = topics
        self._earliest: dict[str, int | None] = {}

    def read(self, files: Collection[str]) -> DataFrame:
        escaped_paths = (
            re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", unquote(file)) for file in files
        )
        return filter_by_topics(
            self.path.spark.read.schema(RAW_MESSAGES_SCHEMA).parquet(*escaped_paths),
            self.topics,
        )

    def earliest_outside(self, processed_files: set[str]) -> int | None:
        """Return the earliest arrival time in the unprocessed files. Each is scanned once, for two columns only."""
        unread_files = self.path.data_files() - processed_files
        if uncached_files := unread_files - self._earliest.keys():
            earliest_df = (
                self.read(uncached_files)
                .groupBy("_metadata.file_path")
                .agg(F.min(F.unix_seconds("ts")))
            )
            earliest_by_path = {
                _uri_to_path(file): arrival for file, arrival in earliest_df.collect()
            }
            self._earliest |= {
                file: earliest_by_path.get(_uri_to_path(file))
                for file in uncached_files
            }
        self._earliest = {file: self._earliest[file] for file in unread_files}
        return min(
            (arrival for arrival in self._earliest.values() if arrival is not None),
            default=None,
        )


class FolderFrontier(Frontier):
    """Track the earliest arrival time in unprocessed files, regardless of file processing order.

    Like Spark's file source, this keeps the file names in memory.
    """

    def __init__(self, folder: SharedPath, files: MessageFiles):
        super().__init__(folder)
        self.files = files
        self._taken: set[str] = set()
        self._known_entry = -1

    def unread_since(self, batch_id: int) -> int | None:
        self._follow_log(self.position(batch_id).get("logOffset", -1))
        return self.files.earliest_outside(self._taken)

    def _follow_log(self, end_offset: int) -> None:
        """Read the file source log backward from ``end_offset``. A compacted entry includes all earlier entries."""
        log_dir = self.checkpoint / "sources/0"
        log_files = {
            int(name.removesuffix(".compact")): name for name in log_dir.names()
        }
        for log_offset in range(end_offset, self._known_entry, -1):
            _version, *file_entries = (
                (log_dir / log_files[log_offset]).read_text().split("\n")
            )
            self._taken.update(json.loads(entry)["path"] for entry in file_entries)
            if log_files[log_offset].endswith(".compact"):
                break
        self._known_entry = max(end_offset, self._known_entry)


class KafkaFrontier(Frontier):
    """Track the earliest arrival time among the next unread records of each partition."""

    def __init__(self, folder: SharedPath, kafka_options: Mapping[str, str]):
        super().__init__(folder)
        self.connection = {
            name: value
            for name, value in kafka_options.items()
            if name not in _SUBSCRIPTION_OPTIONS
        }

    def unread_since(self, batch_id: int) -> int | None:
        if not (offsets := self.position(batch_id)):
            return None
        unread_df = (
            self.checkpoint.spark.read.format("kafka")
            .options(**self.options_from(offsets))
            .load()
        )
        return get_earliest_arrival(from_kafka(unread_df))

    def options_from(self, offsets: Mapping[str, Mapping[str, int]]) -> dict[str, str]:
        """Build Kafka options to read all records starting at ``offsets``, which are keyed by topic and partition."""
        partitions = {
            topic: sorted(map(int, partition_offsets))
            for topic, partition_offsets in offsets.items()
        }
        return {
            **self.connection,
            "assign": json.dumps(partitions),
            "startingOffsets": json.dumps(offsets),
        }


def get_earliest_arrival(messages: DataFrame) -> int | None:
    """Return the earliest arrival time, assuming each partition is ordered by arrival.

    Each task reads only its first Arrow batch.
    """
    first_rows_df = messages.select(F.unix_seconds("ts").alias("second")).mapInArrow(
        _take_first_batch, "second BIGINT"
    )
    return first_rows_df.agg(F.min("second")).first()[0]


def _take_first_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return islice(batches, 1)


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
