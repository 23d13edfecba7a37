"""Brute-force reference calculations over the daily table, using dense pandas matrices."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tests.builders import day, make_df


def load_close_matrix(data_dir: str) -> pd.DataFrame:
    """Load closing prices with one row per calendar day and one column per asset."""
    daily_df = pd.read_parquet(f"{data_dir}/daily_markets.parquet").sort_values(
        "row_id"
    )
    daily_df = daily_df.drop_duplicates(["id", "date"], keep="last")
    prices = daily_df.pivot(index="date", columns="id", values="current_price")
    prices = prices.reindex(pd.date_range(prices.index.min(), prices.index.max()).date)
    return prices.where(np.isfinite(prices) & (prices > 0)).rename_axis("date")


def log_returns(closes: pd.DataFrame, days: int = 1) -> pd.DataFrame:
    return np.log(closes / closes.shift(days))


def percent_returns(closes: pd.DataFrame, days: int = 1) -> pd.DataFrame:
    return (closes / closes.shift(days) - 1) * 100


def unit_vectors(returns: pd.DataFrame) -> pd.DataFrame:
    vectors = returns.loc[
        :, (returns.count() >= 30) & (returns.abs().max() > 0)
    ].fillna(0)
    return vectors / np.linalg.norm(vectors, axis=0)


def to_long_format(**matrices: pd.DataFrame) -> pd.DataFrame:
    """Unpivot to one row per date and asset that has a value in every matrix."""
    return pd.DataFrame(
        {name: matrix.stack() for name, matrix in matrices.items()}
    ).dropna()


def make_daily_df(spark: SparkSession, returns: pd.DataFrame) -> DataFrame:
    """Build a synthetic daily table, starting on 2025-01-01, from the given log returns."""
    prices = np.exp(np.vstack([np.zeros(returns.shape[1]), returns.cumsum()]))
    rows = (
        {
            "id": asset_id,
            "date": day("2025-01-01") + dt.timedelta(days=n),
            "current_price": price,
        }
        for n, day_prices in enumerate(prices)
        for asset_id, price in zip(returns.columns, day_prices)
    )
    return make_df(spark, "daily_markets", rows)
