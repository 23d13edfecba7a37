"""Market index, bull and bear cycles, regimes and asset betas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, sql
from daymark.functions.statistics import pearson, has_multiple_values
from daymark.operators.calendar import (
    get_valid_closes,
    daily_returns,
    value_at_day_offset,
    join_by_date,
)

BASE_LEVEL = 100
REGIME_DAYS = 30
MIN_BETA_RETURNS = 30


def index(daily: DataFrame) -> DataFrame:
    """Compute daily market return (weighted by prior-day market cap), breadth and index level."""
    prior_day_cols = {
        "before_1": value_at_day_offset("close", -1),
        "weight": value_at_day_offset("market_cap", -1),
    }
    constituents = (
        get_valid_closes(daily, "market_cap")
        .withColumns(prior_day_cols)
        .filter("weight > 0")
    )
    daily_stats = constituents.groupBy("date").agg(
        *sql(
            assets="count(*)",
            advancers="count_if(close > before_1)",
            decliners="count_if(close < before_1)",
            market_return="sum(weight * (close / before_1 - 1)) / sum(weight)",
        )
    )
    return daily_stats.withColumn(
        "index_level", BASE_LEVEL * cumulative_growth("market_return")
    )


def cumulative_growth(return_col: str) -> Column:
    """Compound returns into a cumulative growth factor. Expects one row per date."""
    return F.product(1 + F.col(return_col)).over(Window.orderBy("date"))


def detect_cycles(daily: DataFrame, reversal_threshold: float = 0.2) -> DataFrame:
    """Segment the market index into alternating bull and bear phases.

    A phase ends when the index reverses by ``reversal_threshold`` from its peak or trough. Turning
    points are path-dependent, so they are computed with a fold over the index in date order. The
    index is already aggregated to one row per calendar day.
    """
    is_bull = "size(so_far.turns) % 2 = 0"
    is_reversal = f"""IF({is_bull}, day.level <= {1 - reversal_threshold}D * so_far.extreme,
                                day.level >= {1 + reversal_threshold}D * so_far.extreme)"""
    running_extreme = f"IF({is_bull}, greatest(so_far.extreme, day.level), least(so_far.extreme, day.level))"
    turning_points = f"""aggregate(
        days,
        struct(CAST(array() AS ARRAY<DATE>) AS turns, 0D AS extreme),
        (so_far, day) -> IF({is_reversal},
            struct(array_append(so_far.turns, day.date) AS turns, day.level AS extreme),
            struct(so_far.turns AS turns, {running_extreme} AS extreme)),
        so_far -> so_far.turns)"""
    return (
        index(daily)
        .agg(*sql(days="sort_array(collect_list(struct(date, index_level AS level)))"))
        .withColumn("turns", F.expr(turning_points))
        .select("turns", F.inline("days"))
        .withColumn("phase_no", F.expr("1 + size(filter(turns, turn -> turn <= date))"))
        .groupBy("phase_no", *sql(phase="IF(phase_no % 2 = 1, 'bull', 'bear')"))
        .agg(
            *sql(
                start_date="min(date)",
                end_date="max(date)",
                low_level="min(level)",
                high_level="max(level)",
            )
        )
    )


def with_regime(shifted_closes: DataFrame) -> DataFrame:
    """Add each date's ``regime``: 'bull' if most assets gained over the last 30 days, else 'bear'.

    ``shifted_closes`` must include ``before_30``. Dates where it is null for all assets are dropped.
    """
    lag_col = f"before_{REGIME_DAYS}"
    regime = f"""CASE WHEN 2 * count_if(close > {lag_col}) > count({lag_col}) THEN 'bull'
                      WHEN count({lag_col}) > 0 THEN 'bear' END"""
    regimes = (
        shifted_closes.groupBy("date")
        .agg(*sql(regime=regime))
        .filter("regime IS NOT NULL")
    )
    return join_by_date(shifted_closes, regimes)


def compute_betas(daily: DataFrame) -> DataFrame:
    """Compute each asset's beta and R-squared against the equal-weighted market return."""
    returns = daily_returns(daily)
    market_returns = returns.groupBy("date").agg(F.avg("return_pct").alias("market"))
    slope = F.try_divide(F.covar_pop("return_pct", "market"), F.var_pop("market"))
    return (
        join_by_date(returns, market_returns)
        .groupBy("id")
        .agg(
            *alias_columns(
                observations=F.count("*"),
                beta=F.when(has_multiple_values("market"), slope),
                r_squared=pearson("return_pct", "market") ** 2,
                volatility=F.stddev_samp("return_pct"),
            )
        )
        .filter(F.col("observations") >= MIN_BETA_RETURNS)
    )
