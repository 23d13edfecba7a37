"""Column expressions for cleaning numeric measures and comparing prices."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from daymark.functions.columns import as_column


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def finite_columns(*names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies :func:`finite` to the named columns."""
    return {name: finite(name) for name in names}


def positive(value: Column | str) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    value = as_column(value)
    return F.when((value > 0) & (value < math.inf), value)


def pct_change(current: Column | str, base: Column | str) -> Column:
    """Return the percent change from ``base``, or null if either input is null or ``base`` is 0."""
    return (F.try_divide(current, base) - 1) * 100
