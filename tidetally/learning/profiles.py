"""Clustering of hosts by their median readings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.operators.quantiles import exact_quantiles
from tidetally.storage import materialize

PROFILE_METRICS = ("cpu", "mem", "io", "drift")

_FINE_CLUSTERS = 64
_RESTARTS = 50
_MAX_ITERATIONS = 50
_SEED = 1


def host_medians(
    readings: DataFrame, metrics: Sequence[str] = PROFILE_METRICS, min_readings: int = 5
) -> DataFrame:
    """Return each metric's lower median for hosts with at least ``min_readings`` of every metric."""
    is_host_metric_key = F.col("msg_key") == F.concat_ws(" ", "host", "metric")
    valid_readings = readings.filter(
        is_host_metric_key & (F.col("host") != "") & F.col("metric").isin(*metrics)
    )
    medians = exact_quantiles(
        valid_readings, ["host", "metric"], "reading", {"median": 50}
    )
    columns = [
        F.max(F.when(F.col("metric") == name, F.col("median"))).alias(name)
        for name in metrics
    ]
    return (
        medians.filter(F.col("n") >= min_readings)
        .groupBy("host")
        .agg(*columns)
        .dropna()
    )


def with_clusters(
    profiles: DataFrame, k: int = 5, columns: Sequence[str] = PROFILE_METRICS
) -> DataFrame:
    """Add ``cluster_no`` by running k-means on ``columns`` scaled to unit variance.

    A single k-means run can converge to a poor local optimum, and each restart would rescan all hosts.
    Instead, one distributed run finds many fine-grained clusters, and only their centroids are reclustered
    with many restarts (Guha et al., IEEE TKDE 2003). Each host is then assigned to the nearest centroid.
    """
    profiles = materialize(profiles)
    n, *stddevs = profiles.agg(F.count("*"), *map(F.stddev_pop, columns)).first()
    scaled = [
        F.col(name) / stddev
        for name, stddev in zip(columns, stddevs, strict=True)
        if stddev
    ]
    if n < 2 or not scaled:
        return profiles.withColumn("cluster_no", F.lit(0))
    points = profiles.select(array_to_vector(F.array(*scaled)).alias("features"))
    fine_model = KMeans(k=max(_FINE_CLUSTERS, 2 * k), maxIter=5, seed=_SEED).fit(points)
    centroids = np.array(fine_model.clusterCenters())
    sizes = np.array(fine_model.summary.clusterSizes[: len(centroids)], dtype=float)
    return profiles.withColumn(
        "cluster_no", _nearest_centroid(scaled, _weighted_kmeans(centroids, sizes, k))
    )


def _nearest_centroid(point: Sequence[Column], centroids: np.ndarray) -> Column:
    distances = F.array(
        *(
            sum(F.pow(x - c, 2) for x, c in zip(point, centroid, strict=True))
            for centroid in centroids.tolist()
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the best ``k`` centroids for a small set of weighted points across k-means++ restarts."""
    points, weights = points[weights > 0], weights[weights > 0]
    if len(np.unique(points, axis=0)) <= k:
        return points
    rng = np.random.default_rng(_SEED)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(points, size=1, p=weights / weights.sum())
        while len(centroids) < k:
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        for _ in range(_MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            previous_centroids = centroids.copy()
            for cluster in np.unique(labels):
                centroids[cluster] = np.average(
                    points[labels == cluster], 0, weights[labels == cluster]
                )
            if np.array_equal(centroids, previous_centroids):
                break
        return centroids

    runs = (run_kmeans() for _ in range(_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
