"""Topic sources backed by Kafka or by a directory of stored messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidetally.functions.text import decode
from tidetally.sources.tables import RAW_MESSAGES_SCHEMA, stream_parquet
from tidetally.storage import SharedPath

KAFKA_SCHEME = "kafka://"
ALL_TOPICS = "*"

# Kafka's CreateTime: the timestamp was set by the producer rather than the broker.
_TIMESTAMP_TYPE_CREATE_TIME = 0
_OFFSETS_PER_TRIGGER = 500_000_000
# Headers that hold a republished message's original topic, partition and offset.
_ORIGIN_HEADERS = {
    "topic": ("origin_topic", "STRING"),
    "partition_no": ("origin_partition_no", "BIGINT"),
    "msg_offset": ("origin_offset", "BIGINT"),
}


def parse_topic_names(topics: str) -> list[str]:
    """Parse a comma-separated list into distinct topic names."""
    names = [name for name in dict.fromkeys(topics.split(",")) if name]
    if not names:
        raise ValueError("name at least one topic")
    return names


def kafka_options(source: str, topics: str) -> dict[str, str]:
    """Build Kafka source options that start at the latest offsets unless a checkpoint exists."""
    subscription = (
        {"subscribePattern": "(?!__).*"}
        if topics == ALL_TOPICS
        else {"subscribe": ",".join(parse_topic_names(topics))}
    )
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": str(_OFFSETS_PER_TRIGGER),
        **subscription,
    }


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``RAW_MESSAGES_SCHEMA``.

    A record has one timestamp. A broker timestamp becomes the arrival time, ``ts``. A producer timestamp
    becomes ``sent_at``, and ``ts`` is then the micro-batch timestamp, which Spark checkpoints.
    """
    is_create_time = F.col("timestampType") == _TIMESTAMP_TYPE_CREATE_TIME
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.when(is_create_time, F.current_timestamp())
        .otherwise(F.col("timestamp"))
        .alias("ts"),
        F.when(is_create_time, F.col("timestamp")).alias("sent_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def subscribe(
    spark: SparkSession,
    source: str,
    topics: str = ALL_TOPICS,
    options: Mapping[str, str] | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Stream raw messages from the comma-separated ``topics``.

    ``source`` is ``kafka://HOST:PORT[,HOST:PORT...]`` or a path to stored messages. A directory is
    read from the beginning. To emulate starting at the latest offsets, pass ``snapshot_dir``: the first
    subscription saves a listing of the existing files there, and exactly those are skipped from then on.
    ``options`` are passed to the Spark source.
    """
    if source.startswith(KAFKA_SCHEME):
        settings = {**kafka_options(source, topics), **(options or {})}
        return from_kafka(spark.readStream.format("kafka").options(**settings).load())
    messages = stream_parquet(spark, source, RAW_MESSAGES_SCHEMA, options)
    if snapshot_dir is not None:
        initial_files = _get_initial_files(
            SharedPath(spark, source), SharedPath(spark, snapshot_dir)
        )
        messages_with_path = messages.withColumn("file", F.col("_metadata.file_path"))
        messages = messages_with_path.join(initial_files, "file", "left_anti").drop(
            "file"
        )
    return filter_by_topics(messages, topics)


def filter_by_topics(messages: DataFrame, topics: str) -> DataFrame:
    return (
        messages
        if topics == ALL_TOPICS
        else messages.filter(F.col("topic").isin(parse_topic_names(topics)))
    )


def read_topic(spark: SparkSession, source: str, topic: str, schema: str) -> DataFrame:
    """Read an entire topic as a batch. ``schema`` selects from ``msg_key``, ``msg_value`` and the headers."""
    if source.startswith(KAFKA_SCHEME):
        settings = {
            **kafka_options(source, topic),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return published_from_kafka(
            spark.read.format("kafka").options(**settings).load(), schema
        )
    topic_dir = (SharedPath(spark, source) / topic).make()
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(str(topic_dir))
    )


def published_from_kafka(records: DataFrame, schema: str) -> DataFrame:
    payload = {"msg_key": decode(F.col("key")), "msg_value": decode(F.col("value"))}
    fields = StructType.fromDDL(schema)
    return records.select(
        *(
            payload.get(f.name, _header(f.name)).try_cast(f.dataType).alias(f.name)
            for f in fields
        )
    )


def subscribe_with_origins(
    spark: SparkSession,
    source: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream republished messages from the beginning, as ``text`` plus the original topic, partition and offset."""
    if source.startswith(KAFKA_SCHEME):
        settings = {
            **kafka_options(source, topic),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return origins_from_kafka(
            spark.readStream.format("kafka")
            .options(**{**settings, **(options or {})})
            .load()
        )
    schema = ", ".join(
        f"{header} {dtype}" for header, dtype in _ORIGIN_HEADERS.values()
    )
    messages = stream_parquet(
        spark,
        str((SharedPath(spark, source) / topic).make()),
        f"{schema}, msg_value BINARY",
        options,
    )
    origin_cols = (
        F.col(header).alias(name) for name, (header, _) in _ORIGIN_HEADERS.items()
    )
    return messages.select(*origin_cols, decode(F.col("msg_value")).alias("text"))


def origins_from_kafka(records: DataFrame) -> DataFrame:
    origin_cols = (
        _header(header).try_cast(dtype).alias(name)
        for name, (header, dtype) in _ORIGIN_HEADERS.items()
    )
    return records.select(*origin_cols, decode(F.col("value")).alias("text"))


def _header(name: str) -> Column:
    return decode(
        F.get(F.filter("headers", lambda entry: entry["key"] == name), 0)["value"]
    )


def with_record_timestamp(messages: DataFrame) -> DataFrame:
    """Set ``ts`` to the Kafka record timestamp, which, unlike the arrival time, is stable across replays."""
    return messages.withColumn("ts", F.coalesce("sent_at", "ts"))


def _get_initial_files(source: SharedPath, snapshot_dir: SharedPath) -> DataFrame:
    spark = source.spark
    snapshot_path = snapshot_dir / "files_at_start"
    if not snapshot_path.exists():
        if not source.exists():
            source.make()
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(str(source))
        )
        with snapshot_dir.workspace() as staging_dir:
            listing.select(F.col("_metadata.file_path").alias("file")).write.parquet(
                str(staging_dir / "files")
            )
            (staging_dir / "files").rename(snapshot_path)
    return spark.read.schema("file STRING").parquet(str(snapshot_path))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the keys and values of raw messages to strings."""
    return messages.withColumns(
        {name: decode(F.col(name)) for name in ("msg_key", "msg_value")}
    )


def extract_value_lines(messages: DataFrame) -> DataFrame:
    """Return (topic, ts, line) for each raw message with a non-null value."""
    value = F.col("msg_value")
    return messages.filter(value.isNotNull()).select(
        "topic", "ts", decode(value).alias("line")
    )
