"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a ``Column``. A ``Column`` is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe to select even if it contains a dot."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword, for use in ``select``, ``agg`` and ``struct``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def sql(**expressions: str) -> list[Column]:
    """Alias each SQL expression to its keyword, like :func:`alias_columns`."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def explode_variants(variants: Iterable[Mapping[str, Column | str]]) -> Column:
    """Explode each row into one row per variant. All variants must have the same field names."""
    return F.inline(
        F.array(*(F.struct(*alias_columns(**variant)) for variant in variants))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reuse it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def flat_map(array: Column | str, func: Callable[[Column], Column]) -> Column:
    """Map each element to an array with ``func`` and concatenate the results in order."""
    return F.flatten(F.transform(array, lambda element: func(element)))
