"""Fault scoring per host and minute, trained on operators' fault reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidetally.functions.numbers import floor_to
from tidetally.functions.periods import MICROS_PER_SECOND, MINUTE, period_start
from tidetally.learning.split import get_training_cutoff
from tidetally.storage import materialize

# Maps each host metric to whether it is a percentage.
METRICS = {"cpu": True, "mem": True, "io": False, "drift": False}

_HALF_MINUTE_US = MINUTE * MICROS_PER_SECOND // 2
_BASELINE_MINUTES = 30


def with_fault_labels(host_minutes: DataFrame, faults: DataFrame) -> DataFrame:
    """Add ``faulty``: whether the minute's midpoint falls within a report's [started_at, ended_at).

    Each report is assigned to the first minute it could cover, and a running maximum carries its
    end time forward. This avoids a range join between a host's reports and its minutes.
    """
    first_minute_us = -floor_to(
        _HALF_MINUTE_US - F.unix_micros("started_at"), MINUTE * MICROS_PER_SECOND
    )
    reports = (
        faults.dropna(subset=["host", "ended_at"])
        .groupBy(
            "host",
            (first_minute_us / MICROS_PER_SECOND).cast("bigint").alias("minute_start"),
        )
        .agg(F.unix_micros(F.max("ended_at")).alias("_until_us"))
    )
    latest_end_us = F.max("_until_us").over(
        Window.partitionBy("host").orderBy("minute_start")
    )
    midpoint_us = F.col("minute_start") * MICROS_PER_SECOND + _HALF_MINUTE_US
    return (
        host_minutes.unionByName(reports, allowMissingColumns=True)
        .withColumn("faulty", F.coalesce(midpoint_us < latest_end_us, F.lit(False)))
        .filter(F.col("_until_us").isNull())
        .drop("_until_us")
    )


def score_faults(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Train on the earlier minutes and assign each later (host, minute) a fault ``score`` from 0 to 1.

    The features are each metric's level in the minute and its increase over the host's own rolling
    baseline, so a consistently busy host is not scored as faulty.
    """
    levels = [
        F.avg(_robust_scale(metric, is_percentage)).alias(metric)
        for metric, is_percentage in METRICS.items()
    ]
    host_minutes = readings.groupBy(
        "host", period_start("ts", MINUTE).alias("minute_start")
    ).agg(*levels)
    features = _build_features(list(METRICS))
    labelled = materialize(
        with_fault_labels(host_minutes, faults).withColumns(features)
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)

    cutoff = get_training_cutoff(labelled)
    train_df = examples.filter(F.col("minute_start") < cutoff).withColumn(
        "label", F.col("faulty").cast("double")
    )
    test_df = examples.filter(F.col("minute_start") >= cutoff)
    fault_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if 0 < fault_rate < 1:
        model = LogisticRegression(regParam=0.01, maxIter=15, tol=1e-4).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = test_df.withColumn("score", F.lit(fault_rate))
    return scored.select("host", "minute_start", "faulty", "score")


def _robust_scale(metric: str, is_percentage: bool) -> Column:
    """Scale the metric's readings so that outliers from a broken probe cannot dominate."""
    reading = F.col("reading").cast("double")
    if is_percentage:
        scaled = F.when(reading.between(0, 100), reading / 100)
    else:
        scaled = F.signum(reading) * F.log1p(F.abs(reading))
    return F.when(F.col("metric") == metric, scaled)


def _build_features(metrics: Sequence[str]) -> dict[str, Column]:
    host_window = Window.partitionBy("host").orderBy("minute_start")
    features = {}
    for metric in metrics:
        baseline = F.avg(metric).over(host_window.rowsBetween(-_BASELINE_MINUTES, -1))
        # Forward-fill a missing metric from the host's previous two minutes.
        level = F.last(metric, ignorenulls=True).over(host_window.rowsBetween(-2, 0))
        features[f"{metric}_level"] = level
        features[f"{metric}_known"] = level.isNotNull().cast("double")
        features[f"{metric}_rise"] = level - baseline
    return {name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()}
