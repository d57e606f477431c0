"""Time-based train/test splitting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetally.functions.periods import MINUTE

TRAINING_SHARE = 0.75


def get_training_cutoff(df: DataFrame, train_fraction: float = TRAINING_SHARE) -> int:
    """Return the ``minute_start`` at ``train_fraction`` of the time range, or 0 for empty input."""
    first, last = df.agg(F.min("minute_start"), F.max("minute_start")).first()
    if first is None:
        return 0
    return first + math.floor(train_fraction * (last - first) / MINUTE) * MINUTE
