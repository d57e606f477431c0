"""Exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def rounded_mean(total: Column, n: Column) -> Column:
    """Round ``total / n`` to the nearest integer, with ties upward (-2.5 gives -2); return null if n is 0."""
    return F.when(
        n > 0, floor_div(total, n) + (F.pmod(total, n) * 2 >= n).cast("bigint")
    )
