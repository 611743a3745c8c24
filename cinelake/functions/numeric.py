"""Numeric column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def half_up(col: Column, digits: int) -> Column:
    """Decimal half-up rounding of the value's shortest decimal text.

    Spark's `round` on a double rounds the shortest decimal representation
    half away from zero, as Java's `%.2f` does, so 1.005 gives 1.01.
    """
    return F.round(col, digits)


def jround(col: Column, digits: int) -> Column:
    """floor(x * 10^d + 0.5) / 10^d: halves go up, also for negatives (-6.25 -> -6.2)."""
    if digits == 0:
        return F.floor(col + F.lit(0.5))
    scale = float(10**digits)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def is_finite(col: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(INF))


def finite_or_zero(col: Column) -> Column:
    """Null, NaN and infinities become 0.0."""
    return F.when(is_finite(col), col).otherwise(F.lit(0.0))


def pages(total: Column, page_size: int) -> Column:
    """ceil(total / page_size) as a whole number; 0 pages when there is nothing."""
    return F.floor((total + F.lit(page_size - 1)) / F.lit(page_size)).cast("bigint")
