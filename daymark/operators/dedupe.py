"""Deduplication by key.

These operators all deduplicate by aggregation. Map-side partial aggregation reduces the rows
before the shuffle, so no single task receives every duplicate of a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import quoted


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    copies: str | None = None,
) -> DataFrame:
    """Keep the entire row with the maximum ``order`` for each key. Nulls sort lowest.

    If ``copies`` is given, add a column of that name with the key's input row count.
    """
    return _deduplicate_by_key(df, key, F.max_by, order, copies)


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    copies: str | None = None,
) -> DataFrame:
    """Like :func:`last_per_key`, but keep the row with the minimum ``order``."""
    return _deduplicate_by_key(df, key, F.min_by, order, copies)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order: Sequence[Column | str],
    copies: str | None,
) -> DataFrame:
    value_struct = F.struct(*(quoted(name) for name in df.columns if name not in key))
    deduplicated = df.groupBy(*key).agg(
        agg_func(value_struct, F.struct(*order)).alias("_kept"),
        F.count("*").alias("_copies"),
    )
    columns = [name if name in key else f"_kept.{quoted(name)}" for name in df.columns]
    return deduplicated.select(
        *columns, *([F.col("_copies").alias(copies)] if copies else [])
    )


def exclude_keys(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``lookup``, which may contain duplicate keys."""
    return df.join(lookup.select(*key).distinct(), list(key), "left_anti")


def flag_keys(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``lookup``."""
    lookup_keys = lookup.select(*key).distinct().withColumn(flag_col, F.lit(True))
    return df.join(lookup_keys, list(key), "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
