"""Time bucketing for batches, windows and calendar periods.

Periods are half-open, epoch-aligned and identified by an epoch second, so results do not depend on
the session time zone or the job's start time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidetally.functions.numbers import floor_div, floor_to

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

WORD_BATCH_SECONDS = 10


@dataclass(frozen=True)
class Timing:
    """Batch interval, sliding window duration and slide interval, in seconds."""

    batch: int = 2
    window: int = 30
    slide: int = 10

    def __post_init__(self) -> None:
        if min(self.batch, self.window, self.slide) <= 0:
            raise ValueError(f"lengths must be positive: {self}")
        if self.slide % self.batch or self.window % self.slide:
            raise ValueError(
                f"a slide must hold whole batches and a window whole slides: {self}"
            )

    @property
    def panes(self) -> int:
        """Number of panes per window, where each pane spans one slide interval."""
        return self.window // self.slide

    def pane_end(self, batch_end: Column) -> Column:
        """Return the end time of the pane containing the batch."""
        return floor_to(batch_end - 1, self.slide) + self.slide

    def window_ends(self, pane_end: Column) -> Column:
        """Return the end times of all windows containing the pane."""
        return F.sequence(
            pane_end, pane_end + (self.window - self.slide), F.lit(self.slide)
        )


def period_start(ts: Column | str, period_seconds: int) -> Column:
    """Return the start of the period containing ``ts``, in epoch seconds."""
    return floor_to(F.unix_seconds(ts), period_seconds)


def period_end(ts: Column | str, period_seconds: int) -> Column:
    """Return the exclusive end of the period containing ``ts``, in epoch seconds."""
    return period_start(ts, period_seconds) + period_seconds


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(F.unix_seconds(ts), DAY).cast("int"))


def grain_periods(epoch_second: Column) -> Column:
    """Return the minute, hour and day containing an epoch second, as (grain, period_start) structs."""
    return F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                floor_to(epoch_second, duration).alias("period_start"),
            )
            for grain, duration in GRAINS.items()
        )
    )


def sending_time() -> Column:
    """Return the event time ``sent_at``, falling back to ``ts`` if it is null or later than ``ts``."""
    return F.least("sent_at", "ts")
