"""Aggregated tables for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import sql
from daymark.functions.numbers import pct_change
from daymark.operators.calendar import (
    get_valid_closes,
    horizon_returns,
    previous_month_value,
)
from daymark.operators.ranking import top_n_per_group
from daymark.schemas import IDENTITY

RETURN_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000


def get_top_movers(universe: DataFrame, daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers and losers among tracked assets for each date and horizon."""
    tracked_closes = get_valid_closes(daily).join(universe, "id", "left_semi")
    returns = (
        horizon_returns(tracked_closes)
        .filter("return_pct != 0")
        .withColumn("side", F.expr("IF(return_pct > 0, 'gainer', 'loser')"))
    )
    group_cols = ["date", "horizon_days", "side"]
    ranked = top_n_per_group(
        returns, group_cols, [F.abs("return_pct").desc(), "id"], top_n, "place"
    )
    return ranked.join(universe, "id").select(
        *group_cols, "place", *IDENTITY, "return_pct"
    )


def summarize_monthly(daily: DataFrame) -> DataFrame:
    """Compute each asset's price range, return and mean volume per calendar month."""
    monthly_stats = (
        get_valid_closes(daily, "total_volume")
        .repartition("id")
        .groupBy("id", F.trunc("date", "month").alias("month_start"))
        .agg(
            *sql(
                priced_days="count(*)",
                first_price="min_by(close, date)",
                last_price="max_by(close, date)",
                low_price="min(close)",
                high_price="max(close)",
                mean_volume="avg(total_volume) FILTER (WHERE total_volume >= 0)",
            )
        )
    )
    monthly_return = pct_change("last_price", previous_month_value("last_price")).alias(
        "return_pct"
    )
    return monthly_stats.select(
        *monthly_stats.drop("mean_volume").columns, monthly_return, "mean_volume"
    )


def estimate_return_quantiles(daily: DataFrame) -> DataFrame:
    """Estimate quantiles of asset returns per date and horizon using mergeable sketches."""
    quantiles = F.percentile_approx(
        "return_pct", list(RETURN_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        horizon_returns(get_valid_closes(daily))
        .groupBy("date", "horizon_days")
        .agg(
            F.count("*").alias("assets"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RETURN_QUANTILES)
            ),
        )
    )
