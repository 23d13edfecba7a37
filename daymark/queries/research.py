"""Momentum, volatility and co-movement queries over the full daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daymark.queries.schedule import TRAIN_THROUGH
from daymark.research import (
    comovement,
    forecasts,
    garch,
    market,
    momentum,
    regimes,
    similarity,
    survivorship,
    twins,
    volatility,
)
from daymark.sources.warehouse import Warehouse


def _read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.at(spark, data_dir).daily.read()


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cap-weighted market index and market breadth."""
    return market.index(_read_daily(spark, data_dir))


def market_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the index into bull and bear phases using a 20% reversal threshold."""
    return market.detect_cycles(_read_daily(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's beta and R-squared against the market."""
    return market.compute_betas(_read_daily(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's loading on the first principal component of returns."""
    return comovement.compute_market_factor(_read_daily(spark, data_dir))


def market_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three market regimes and summarize momentum within each."""
    return regimes.summarize_momentum_by_regime(_read_daily(spark, data_dir))


def market_regime_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regime assigned to each date, with the model's input features."""
    return regimes.assign_regimes(_read_daily(spark, data_dir))


def momentum_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each asset's trailing return predicts its forward return."""
    return momentum.compute_persistence(_read_daily(spark, data_dir))


def momentum_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize momentum persistence in bull and bear markets."""
    return momentum.summarize_by_cycle(_read_daily(spark, data_dir))


def momentum_without_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bull and bear market momentum, keeping one asset per near-duplicate group."""
    return momentum.summarize_by_cycle(
        twins.drop_near_duplicate_assets(_read_daily(spark, data_dir))
    )


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 7-day forward returns by quintile of 7-day trailing return."""
    return momentum.summarize_quintiles(_read_daily(spark, data_dir))


def momentum_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week transition probabilities between momentum quintiles."""
    return momentum.compute_quintile_transitions(_read_daily(spark, data_dir))


def momentum_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation between trailing and forward returns."""
    return momentum.rank_correlation(_read_daily(spark, data_dir))


def momentum_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly returns and turnover for a top-quintile momentum portfolio."""
    return momentum.portfolio(_read_daily(spark, data_dir))


def momentum_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the directional hit rate with a 95% bootstrap confidence interval."""
    return momentum.bootstrap_hit_rate(_read_daily(spark, data_dir))


def momentum_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress 7-day forward returns on the three trailing returns for each date."""
    return momentum.fit_cross_sectional_regression(_read_daily(spark, data_dir))


def return_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize streaks of consecutive up or down days by length."""
    return momentum.streaks(_read_daily(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's rolling 30-day volatility."""
    return volatility.rolling(_read_daily(spark, data_dir))


def volatility_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets by the coefficient of variation of their rolling volatility."""
    return volatility.rank_by_consistency(_read_daily(spark, data_dir))


def volatility_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month rank correlation of asset volatility."""
    return volatility.compute_rank_stability(_read_daily(spark, data_dir))


def volatility_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's volatility in bull and bear markets."""
    return volatility.compute_volatility_by_regime(_read_daily(spark, data_dir))


def volatility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into four clusters by volatility level and consistency."""
    return volatility.clusters(_read_daily(spark, data_dir))


def volatility_garch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per asset to estimate the impact and persistence of shocks."""
    return garch.fit(_read_daily(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown and recovery date."""
    return volatility.max_drawdown(_read_daily(spark, data_dir))


def twin_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of assets with nearly identical returns."""
    return twins.find_near_duplicate_groups(_read_daily(spark, data_dir))


def approx_similar_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset pairs with similar returns. The search is approximate and may miss a few."""
    return similarity.find_similar_pairs(_read_daily(spark, data_dir))


def top_asset_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's three most correlated peers among the 50 largest tracked assets."""
    warehouse = Warehouse.at(spark, data_dir)
    return comovement.find_top_correlations(
        warehouse.universe.read(), warehouse.daily.read()
    )


def momentum_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a gain over the next week, for dates after the training period."""
    return forecasts.direction(_read_daily(spark, data_dir), TRAIN_THROUGH).predictions


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next week's forecast and realized volatility, for dates after the training period."""
    return forecasts.volatility(_read_daily(spark, data_dir), TRAIN_THROUGH).predictions


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the frozen top 50 assets outperform the point-in-time top 50."""
    return survivorship.compute_bias(
        Warehouse.at(spark, data_dir).universe.read(), _read_daily(spark, data_dir)
    )
