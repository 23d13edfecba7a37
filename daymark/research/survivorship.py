"""Measure the survivorship bias from selecting a universe at the end of a period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import sql
from daymark.functions.numbers import positive
from daymark.operators.calendar import current_measures, value_at_day_offset
from daymark.operators.ranking import top_n_per_group
from daymark.research.market import cumulative_growth
from daymark.schemas import FROZEN_RANK

BASKET_SIZE = 50


def compute_bias(
    universe: DataFrame, daily: DataFrame, basket_size: int = BASKET_SIZE
) -> DataFrame:
    """Compare mean daily returns of the frozen top assets and the prior day's top by market cap.

    ``bias_factor`` is the cumulative growth of the frozen basket relative to the live one.
    Constituents without a return are excluded from the mean and not replaced.
    """
    frozen_basket = universe.orderBy(F.asc_nulls_last(FROZEN_RANK), "id").limit(
        basket_size
    )
    close = positive("current_price")
    returns = current_measures(daily, "current_price", "market_cap").select(
        "id",
        F.date_add("date", 1).alias("day"),
        positive("market_cap").alias("cap"),
        (value_at_day_offset(close, 1) / close - 1).alias("change"),
    )
    returns = returns.join(
        frozen_basket.selectExpr("id", "true AS frozen"), "id", "left"
    )
    live_basket = top_n_per_group(
        returns.dropna(subset="cap"),
        ["day"],
        [F.desc("cap"), "id"],
        basket_size,
        "rank",
    )
    live_aggs = sql(
        shared_assets="count(frozen)",
        live_assets="count(change)",
        live_return="avg(change)",
    )
    frozen_aggs = sql(frozen_assets="count(change)", frozen_return="avg(change)")
    basket_returns = (
        live_basket.groupBy("day")
        .agg(*live_aggs)
        .join(returns.filter("frozen").groupBy("day").agg(*frozen_aggs), "day")
    )
    return (
        basket_returns.dropna()
        .withColumnRenamed("day", "date")
        .withColumn(
            "excess", F.expr("try_divide(1 + frozen_return, 1 + live_return) - 1")
        )
        .select(
            "date",
            "shared_assets",
            "frozen_assets",
            "live_assets",
            "frozen_return",
            "live_return",
            cumulative_growth("excess").alias("bias_factor"),
        )
    )
