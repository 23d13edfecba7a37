"""Prices and returns by calendar day.

The daily table is append-only, so a key can have any number of rows, and the one with the highest
``row_id`` is current. Rows are first deduplicated by aggregation. That leaves at most one row per
asset and calendar day, which bounds the size of every per-asset window partition.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daymark.functions.columns import explode_variants
from daymark.functions.numbers import finite, pct_change, positive
from daymark.functions.times import Day
from daymark.schemas import HORIZONS, KEY, RETURN_COLUMNS


def asset_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-asset window over day offsets ``start`` to ``end``. Gaps shrink the window."""
    return (
        Window.partitionBy("id").orderBy(F.unix_date("date")).rangeBetween(start, end)
    )


def value_at_day_offset(value: Column | str, days: int) -> Column:
    """Return the asset's value exactly ``days`` later (earlier if negative), or null if missing."""
    return F.max(value).over(asset_day_window(days, days))


def previous_month_value(value_col: str) -> Column:
    """Return the previous calendar month's value, given one row per asset and ``month_start``."""
    month_window = Window.partitionBy("id").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(month_window), 1) == F.col(
        "month_start"
    )
    return F.when(is_consecutive, F.lag(value_col).over(month_window))


def join_by_date(df: DataFrame, per_date: DataFrame) -> DataFrame:
    """Broadcast join a table with one row per date, which is small because dates are few."""
    return df.join(F.broadcast(per_date), "date")


def current_measures(daily: DataFrame, *measures: str) -> DataFrame:
    """Return ``measures`` from each key's current row. Nulls never fall back to an older row."""
    return daily.groupBy(*KEY).agg(
        *(F.max_by(finite(name), "row_id").alias(name) for name in measures)
    )


def with_returns(prices: DataFrame) -> DataFrame:
    """Compute the return columns from ``current_price``, given one row per asset and day."""
    return prices.withColumns(
        {
            name: pct_change(
                "current_price", value_at_day_offset("current_price", -days)
            )
            for days, name in RETURN_COLUMNS.items()
        }
    )


def count_assets(daily: DataFrame) -> int:
    """Count distinct assets, an upper bound on the number of current rows per date."""
    return daily.select("id").distinct().count()


def collect_distinct_dates(df: DataFrame, date_col: Column | str = "date") -> list[Day]:
    """Collect the sorted distinct dates. The result size is bounded by the date range."""
    return sorted(count_rows_per_date(df, date_col))


def count_rows_per_date(
    df: DataFrame, date_col: Column | str = "date"
) -> dict[Day, int]:
    """Return the row count for each non-null date."""
    counts = df.groupBy(F.unix_date(date_col)).count().collect()
    return {
        np.datetime64(epoch_day, "D"): count
        for epoch_day, count in counts
        if epoch_day is not None
    }


def shift_dates(days: Iterable[Day], offsets: Iterable[int]) -> list[Day]:
    """Shift each of ``days`` by each day offset and return the sorted distinct dates."""
    return sorted(
        {np.datetime64(day, "D") + offset for day, offset in product(days, offsets)}
    )


def with_base_dates(days: Iterable[Day]) -> list[Day]:
    """Return ``days`` plus exactly the base dates needed to compute their returns, sorted."""
    return shift_dates(days, [0, *(-horizon for horizon in HORIZONS)])


def base_keys(keys: DataFrame) -> DataFrame:
    """Return the base price keys needed to compute returns, one per input key and horizon."""
    dates = F.array(*(F.date_sub("date", days) for days in HORIZONS))
    return keys.select("id", F.explode(dates).alias("date"))


def with_base_prices(new_rows: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``base_<n>``, the price n days earlier, to rows whose keys are not yet in ``daily``.

    Base prices come from both stored and new rows, so backfill order does not affect the result.
    """
    stored = current_measures(daily, "current_price")
    combined = new_rows.withColumn("_new", F.lit(True)).unionByName(
        stored, allowMissingColumns=True
    )
    base_prices = {
        f"base_{days}": value_at_day_offset("current_price", -days) for days in HORIZONS
    }
    return combined.withColumns(base_prices).filter("_new").drop("_new")


def with_returns_against(new_rows: DataFrame, daily: DataFrame) -> DataFrame:
    """Add the return columns to rows that are about to be appended to ``daily``."""
    returns = {
        name: pct_change("current_price", f"base_{days}")
        for days, name in RETURN_COLUMNS.items()
    }
    base_cols = (f"base_{days}" for days in HORIZONS)
    return with_base_prices(new_rows, daily).withColumns(returns).drop(*base_cols)


def recompute_dependent_returns(df: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Recompute returns whose base price is in ``new_rows``, keeping only the affected rows."""
    dependent_dates = explode_variants(
        {"date": F.date_add("date", days), "days": F.lit(days)} for days in HORIZONS
    )
    price_aggs = (
        F.expr(f"max(IF(days = {n}, current_price, NULL)) AS base_{n}")
        for n in HORIZONS
    )
    base_prices = (
        new_rows.select("id", "current_price", dependent_dates)
        .groupBy(*KEY)
        .agg(*price_aggs)
    )
    returns = {
        name: F.coalesce(pct_change("current_price", f"base_{days}"), name)
        for days, name in RETURN_COLUMNS.items()
    }
    return (
        df.join(base_prices, KEY)
        .withColumns(returns)
        .drop(*(f"base_{days}" for days in HORIZONS))
    )


def get_valid_closes(daily: DataFrame, *measures: str) -> DataFrame:
    """Return the keys whose current price is finite and positive, with that price as ``close``."""
    return (
        current_measures(daily, "current_price", *measures)
        .select(*KEY, positive("current_price").alias("close"), *measures)
        .filter("close IS NOT NULL")
    )


def with_offset_closes(
    prices: DataFrame, before: Iterable[int] = (), after: Iterable[int] = ()
) -> DataFrame:
    """Add the closes exactly n days earlier and later as ``before_<n>`` and ``after_<n>``."""
    lag_cols = {
        f"before_{days}": value_at_day_offset("close", -days) for days in before
    }
    lead_cols = {f"after_{days}": value_at_day_offset("close", days) for days in after}
    return prices.withColumns(lag_cols | lead_cols)


def daily_returns(daily: DataFrame) -> DataFrame:
    """Compute ``return_pct`` and ``log_return`` where a day and the previous day have a close."""
    return (
        with_offset_closes(get_valid_closes(daily), before=[1])
        .filter("before_1 IS NOT NULL")
        .select(
            *KEY,
            pct_change("close", "before_1").alias("return_pct"),
            F.expr("ln(close / before_1) AS log_return"),
        )
    )


def horizon_returns(prices: DataFrame) -> DataFrame:
    """Compute ``return_pct`` per close and ``horizon_days`` where the earlier close exists."""
    per_horizon = explode_variants(
        {
            "horizon_days": F.lit(days),
            "return_pct": pct_change("close", f"before_{days}"),
        }
        for days in HORIZONS
    )
    with_lags = with_offset_closes(prices, before=HORIZONS)
    return with_lags.select(*KEY, per_horizon).filter("return_pct IS NOT NULL")
