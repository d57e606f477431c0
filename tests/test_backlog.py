"""Tests that backlogs, rate-limited reads, idle periods and restarts do not change the enrichment output."""

import json
import time

import pytest
from pyspark.sql import functions as F

from tests.made_up import BASE_EPOCH_SECONDS, epoch_micros, add_stream_file
from tests.test_enrichment import ROWS
from tidetally.functions.periods import Timing
from tidetally.sources.topics import kafka_options, subscribe
from tidetally.storage import SharedPath
from tidetally.streaming.frontier import KafkaFrontier, get_earliest_arrival
from tidetally.streaming.hosts import HostCounts, HostSessions

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}
# Each file holds part of the first batch, and the latest message is in the first file.
FILES = [
    [ROWS[8], ROWS[0], ROWS[4]],
    [ROWS[7], ROWS[1], ROWS[5]],
    [ROWS[2], ROWS[3], ROWS[6]],
]


def test_kafka_frontier_reads_from_checkpointed_offsets(spark, tmp_path):
    job_dir = SharedPath(spark, tmp_path)
    offsets = {"metrics": {"1": 70, "0": 5}}
    (job_dir / "checkpoint/offsets/3").write_text(f"v1\n{{}}\n{json.dumps(offsets)}")
    frontier = KafkaFrontier(job_dir, kafka_options("kafka://broker:9092", "metrics"))
    options = frontier.options_from(frontier.position(3))
    assert (json.loads(options["assign"]), json.loads(options["startingOffsets"])) == (
        {"metrics": [0, 1]},
        offsets,
    )
    assert "subscribe" not in options and frontier.unread_since(-1) is None
    unread_df = spark.range(40, 100_000, numPartitions=2).select(
        F.timestamp_seconds("id").alias("ts")
    )
    assert (
        get_earliest_arrival(unread_df),
        get_earliest_arrival(unread_df.limit(0)),
    ) == (40, None)


EXPECTED_PUBLISH_ROUNDS = {"4": [1, 1, 1, 2, 2, 2, 2, 3, None], "100": [1] * 8 + [None]}
