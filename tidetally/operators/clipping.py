"""Sigma-clipped means, computed by iteratively removing outliers until none remain.

A key's retained values always form a single range, and the next range is derived from their count, sum
and sum of squares. Clipping runs on per-key histograms. A small histogram is processed within one task;
a high-cardinality key takes one distributed pass per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.storage import materialize

MAX_TASK_HISTOGRAM_SIZE = 100_000

_RESULT_SCHEMA = "msg_key STRING, n BIGINT, n_kept BIGINT, rounds INT, mean_value DOUBLE, min_kept INT, max_kept INT"


def clipped_means(
    readings: DataFrame,
    deviations: int = 3,
    short_histogram: int = MAX_TASK_HISTOGRAM_SIZE,
) -> DataFrame:
    """Return each key's mean after clipping until all values are within ``deviations`` standard deviations.

    ``rounds`` is the number of iterations that removed values.
    """
    if deviations < 1:
        raise ValueError("less than one standard deviation could remove every value")
    histogram = materialize(
        readings.groupBy("msg_key", "reading").agg(F.count("*").alias("times"))
    )
    cardinalities = histogram.groupBy("msg_key").count()
    high_cardinality_keys = materialize(
        cardinalities.filter(F.col("count") > short_histogram).select("msg_key")
    )
    if high_cardinality_keys.isEmpty():
        return _clip_in_tasks(histogram, deviations)
    low_cardinality_means = _clip_in_tasks(
        histogram.join(high_cardinality_keys, "msg_key", "left_anti"), deviations
    )
    return low_cardinality_means.unionByName(
        _clip_in_passes(
            materialize(histogram.join(high_cardinality_keys, "msg_key")), deviations
        )
    )


def _allowed_range(
    n: np.ndarray, total: np.ndarray, sum_squares: np.ndarray, deviations: int
) -> np.ndarray:
    """Return the inclusive integer bounds within ``deviations`` standard deviations of each mean.

    The input arrays hold Python integers, since exact squares need more than 64 bits.
    """
    scaled_margin = np.frompyfunc(isqrt, 1, 1)(
        deviations**2 * (n * sum_squares - total * total)
    )
    return np.array(
        [-((scaled_margin - total) // n), (total + scaled_margin) // n], np.int64
    )


def _clip(histograms: pa.RecordBatch, deviations: int) -> pa.RecordBatch:
    """Sigma-clip a batch of histograms sorted by ascending value, vectorizing each iteration across keys."""
    values, frequencies = (
        histograms[name].flatten().to_numpy().astype(np.int64)
        for name in ("values", "times")
    )
    lengths = histograms["values"].value_lengths().to_numpy()
    prefix_sums = np.zeros((3, len(values) + 1), object)
    prefix_sums[:, 1:] = np.cumsum(
        [
            frequencies.astype(object) * values.astype(object) ** power
            for power in range(3)
        ],
        axis=1,
    )
    # Offset each key's values into a disjoint range so that one searchsorted call handles all keys.
    key_offsets = np.arange(len(lengths)) << 33
    shifted = values + np.repeat(key_offsets, lengths)

    start = np.cumsum(lengths) - lengths
    stop = np.cumsum(lengths)
    rounds = np.zeros(len(lengths), np.int32)
    n = prefix_sums[0, stop] - prefix_sums[0, start]
    active = np.arange(len(lengths))
    while len(active):
        prev_start = start[active]
        prev_stop = stop[active]
        bounds = _allowed_range(
            *(prefix_sums[:, prev_stop] - prefix_sums[:, prev_start]), deviations
        )
        low, high = (
            np.clip(bounds, values[prev_start], values[prev_stop - 1])
            + key_offsets[active]
        )
        start[active], stop[active] = np.searchsorted(shifted, low), np.searchsorted(
            shifted, high, side="right"
        )
        active = active[(start[active] != prev_start) | (stop[active] != prev_stop)]
        rounds[active] += 1
    n_kept, total, _ = prefix_sums[:, stop] - prefix_sums[:, start]
    statistics = [
        n.astype(np.int64),
        n_kept.astype(np.int64),
        rounds,
        (total / n_kept).astype(float),
    ]
    min_max = [values[start].astype(np.int32), values[stop - 1].astype(np.int32)]
    return pa.record_batch(
        [histograms["msg_key"], *statistics, *min_max],
        [column.split()[0] for column in _RESULT_SCHEMA.split(", ")],
    )


def _clip_in_tasks(histogram: DataFrame, deviations: int) -> DataFrame:
    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_clip(batch, deviations) for batch in batches)

    entries = F.sort_array(F.collect_list(F.struct("reading", "times")))
    key_histograms = histogram.groupBy("msg_key").agg(
        entries.reading.alias("values"), entries.times.alias("times")
    )
    return key_histograms.mapInArrow(clip_batches, _RESULT_SCHEMA)


def _clip_in_passes(histogram: DataFrame, deviations: int) -> DataFrame:
    @F.arrow_udf("low BIGINT, high BIGINT")
    def compute_bounds(n: pa.Array, total: pa.Array, sum_squares: pa.Array) -> pa.Array:
        moments = (
            np.array(list(map(int, column.to_pylist())), object)
            for column in (n, total, sum_squares)
        )
        return pa.StructArray.from_arrays(
            list(_allowed_range(*moments, deviations)), ["low", "high"]
        )

    value = F.col("reading").cast("decimal(10,0)")
    frequency = F.col("times").cast("decimal(17,0)")
    inliers = histogram.withColumns(
        {"rounds": F.lit(0), "n": F.lit(None).cast("bigint")}
    )
    converged_parts = []
    while True:
        statistics = inliers.groupBy("msg_key", "rounds", "n").agg(
            F.sum("times").alias("n_kept"),
            F.sum(frequency * value).alias("total"),
            F.sum(frequency * value * value).alias("squares"),
            F.min("reading").alias("min_kept"),
            F.max("reading").alias("max_kept"),
        )
        state = materialize(
            statistics.withColumns(
                {
                    "n": F.coalesce("n", "n_kept"),
                    "next": compute_bounds("n_kept", "total", "squares"),
                }
            )
        )
        has_converged = (F.col("next.low") <= F.col("min_kept")) & (
            F.col("max_kept") <= F.col("next.high")
        )
        converged_parts.append(state.filter(has_converged))
        unconverged = state.filter(~has_converged).select(
            "msg_key",
            "n",
            (F.col("rounds") + 1).alias("rounds"),
            F.greatest("next.low", "min_kept").alias("low"),
            F.least("next.high", "max_kept").alias("high"),
        )
        if unconverged.isEmpty():
            break
        in_range = F.col("reading").between(F.col("low"), F.col("high"))
        inliers = histogram.join(unconverged, "msg_key").filter(in_range)

    result = converged_parts[0]
    for part in converged_parts[1:]:
        result = result.unionByName(part)
    mean_value = (F.col("total").cast("double") / F.col("n_kept")).alias("mean_value")
    return result.select(
        "msg_key", "n", "n_kept", "rounds", mean_value, "min_kept", "max_kept"
    )
