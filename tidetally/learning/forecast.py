"""One-minute-ahead forecasting of each key's mean CPU reading."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidetally.functions.periods import MINUTE, period_start
from tidetally.learning.split import get_training_cutoff
from tidetally.storage import materialize

LOWEST, HIGHEST = 0, 100

# Prior weights: a fixed smoothing rule that the fitted weights are regularised towards.
SMOOTHING_RULE = {
    "to_closing": 0.2,
    "to_recent": 0.1,
    "to_usual": 0.15,
    "to_usual_if_noisy": 0.1,
    "to_middle": 0.0,
}
# The prior carries the weight of 50 examples in which every feature is 5 points.
_PRIOR_STRENGTH = 50 * 5**2


def forecast_next_minute(readings: DataFrame) -> DataFrame:
    """Train on the earlier minutes and predict each later minute whose preceding minute has data.

    A linear model predicts the change from the previous minute's mean towards the key's last
    reading and its short- and long-term moving averages. Features use only earlier minutes. The fit is
    a ridge regression towards ``SMOOTHING_RULE``, so it works with little or no training data.
    """
    minute_stats = (
        readings.filter(F.col("reading").between(LOWEST, HIGHEST))
        .groupBy("msg_key", period_start("ts", MINUTE).alias("minute_start"))
        .agg(
            F.avg("reading").alias("actual"),
            F.count("*").alias("n"),
            F.max(F.struct("ts", "reading")).getField("reading").alias("closing"),
        )
    )
    key_window = Window.partitionBy("msg_key").orderBy("minute_start")
    previous = F.lag("actual").over(key_window)
    baseline_delta = F.avg("actual").over(key_window.rowsBetween(-30, -1)) - previous
    features = {
        "to_closing": F.lag("closing").over(key_window) - previous,
        "to_recent": F.avg("actual").over(key_window.rowsBetween(-3, -1)) - previous,
        "to_usual": baseline_delta,
        # A mean of few readings is noisy, so it reverts more strongly to the baseline.
        "to_usual_if_noisy": baseline_delta / F.lag("n").over(key_window),
        "to_middle": (LOWEST + HIGHEST) / 2 - previous,
    }
    is_consecutive = (
        F.lag("minute_start").over(key_window) == F.col("minute_start") - MINUTE
    )
    targets = {
        "previous": previous,
        "move": F.col("actual") - previous,
        "follows": is_consecutive,
    }
    features_df = materialize(minute_stats.withColumns({**features, **targets}))
    examples = features_df.filter("follows")
    cutoff = get_training_cutoff(features_df)

    weights = _fit(examples.filter(F.col("minute_start") < cutoff))
    predicted_delta = sum(weight * F.col(name) for name, weight in weights.items())
    predicted = F.least(
        F.greatest(F.col("previous") + predicted_delta, F.lit(LOWEST)), F.lit(HIGHEST)
    )
    test_df = examples.filter(F.col("minute_start") >= cutoff)
    return test_df.select(
        "msg_key", "minute_start", "actual", "previous", predicted.alias("predicted")
    )


def _fit(train_df: DataFrame) -> dict[str, float]:
    """Solve the ridge normal equations, aggregating their sums in one pass over the training data."""
    names = list(SMOOTHING_RULE)
    prior = np.array(list(SMOOTHING_RULE.values()))
    products = (
        F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
        for a in names
        for b in (*names, "move")
    )
    sums = np.array(train_df.agg(*products).first()).reshape(len(names), -1)
    weights = np.linalg.solve(
        sums[:, :-1] + _PRIOR_STRENGTH * np.eye(len(names)),
        sums[:, -1] + _PRIOR_STRENGTH * prior,
    )
    return dict(zip(names, weights.tolist(), strict=True))
