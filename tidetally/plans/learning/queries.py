"""Model training on the input tables and inference on unseen rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetally.functions.messages import POSITION_COLUMNS
from tidetally.functions.text import decode
from tidetally.learning import profiles
from tidetally.learning.faults import score_faults
from tidetally.learning.forecast import forecast_next_minute
from tidetally.learning.router import route_lines
from tidetally.learning.templates import count_templates
from tidetally.operators.messages import cpu_readings, records, valid_readings
from tidetally.sources.tables import read_table
from tidetally.storage import materialize

# Hold out one in every N records from the router's training set for prediction.
HELD_OUT_EVERY = 5


def cpu_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each host's mean CPU reading one minute ahead, over the last 25% of the time range."""
    return forecast_next_minute(
        cpu_readings(read_table(spark, data_dir, "host_messages"))
    )


def fault_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fault score per host and minute, over the last 25% of the time range."""
    readings = valid_readings(read_table(spark, data_dir, "host_messages"))
    return score_faults(readings, read_table(spark, data_dir, "host_faults"))


def host_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the hosts into five clusters by their median readings."""
    readings = valid_readings(read_table(spark, data_dir, "host_messages"))
    return profiles.with_clusters(profiles.host_medians(readings))


def line_topic_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line classifier and predict the topic of each held-out record."""
    value = F.col("msg_value")
    messages = read_table(spark, data_dir, "text_messages").filter(value.isNotNull())
    lines = materialize(records(messages, decode(value).alias("line")))
    is_held_out = F.col("msg_offset") % HELD_OUT_EVERY == 0
    return route_lines(lines.filter(~is_held_out), lines.filter(is_held_out)).select(
        *POSITION_COLUMNS, "predicted_topic"
    )


def line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log templates and count lines per template and batch."""
    return count_templates(read_table(spark, data_dir, "socket_lines"))
