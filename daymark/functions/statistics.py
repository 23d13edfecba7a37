"""Aggregates that return null for constant series instead of an error or floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def pearson(x: Column | str, y: Column | str, min_rows: int = 3) -> Column:
    """Compute the correlation of two non-null columns; null for too few rows or constant input."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    is_defined = (
        (F.count("*") >= min_rows) & has_multiple_values(x) & has_multiple_values(y)
    )
    return F.when(is_defined, clamp(correlation, -1.0, 1.0))
