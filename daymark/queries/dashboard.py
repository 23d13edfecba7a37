"""Dashboard queries for assets, rankings and price changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daymark.functions.times import utc_instant
from daymark.jobs import publish
from daymark.jobs.backfill import DEFAULT_TOP_ASSETS
from daymark.queries.schedule import DAILY_RUN_TIME, FREEZE_DAY, RETRY_RUN_TIME, TODAY
from daymark.reports import assets, dashboard
from daymark.schemas import KEY, MEASURES, RETURNS
from daymark.session import create_scratch_dir
from daymark.sources.listing import parse_listings
from daymark.sources.warehouse import Warehouse


def export_dashboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily table with recomputed returns to the dashboard CSV files and read them back."""
    export = publish.export_dashboard(Warehouse.at(spark, data_dir).branch())
    return publish.read_dashboard(spark, export.path, as_text=["date", "last_run_utc"])


def dashboard_refresh(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Run today's daily and retry jobs and read the data published to the dashboard's fixed path."""
    warehouse = Warehouse.at(spark, data_dir).branch()
    path = f"{create_scratch_dir(spark)}/dashboard"
    run_timestamps = utc_instant(today, DAILY_RUN_TIME), utc_instant(
        today, RETRY_RUN_TIME
    )
    publish.run_daily_refresh(warehouse, today, *run_timestamps, path)
    return publish.read_dashboard(spark, path).select(*KEY, *MEASURES, *RETURNS)


def dashboard_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each date and horizon."""
    warehouse = Warehouse.at(spark, data_dir)
    return dashboard.get_top_movers(warehouse.universe.read(), warehouse.daily.read())


def dashboard_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each asset's monthly price range, return and volume."""
    return dashboard.summarize_monthly(Warehouse.at(spark, data_dir).daily.read())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate return quantiles across assets for each date."""
    return dashboard.estimate_return_quantiles(
        Warehouse.at(spark, data_dir).daily.read()
    )


def top_n_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 assets by market cap for each listing date."""
    warehouse = Warehouse.at(spark, data_dir).branch()
    return publish.freeze_universe(warehouse, FREEZE_DAY, DEFAULT_TOP_ASSETS)


def resolve_symbols(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Match tracked symbols against today's listing to identify ambiguous or missing ones."""
    warehouse = Warehouse.at(spark, data_dir)
    listed_assets = parse_listings(warehouse.pages.read(), today)
    return assets.resolve_symbols(warehouse.universe.read(), listed_assets)


def universe_drift(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Report which assets stayed in, left or entered the top N since the universe was frozen."""
    warehouse = Warehouse.at(spark, data_dir)
    listed_assets = parse_listings(warehouse.pages.read(), today)
    return assets.compute_universe_drift(warehouse.universe.read(), listed_assets)


def daily_cap_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily market-cap rank and share."""
    return assets.compute_market_cap_ranks(Warehouse.at(spark, data_dir).daily.read())


def asset_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each asset's symbol and name history with validity periods (SCD Type 2)."""
    return assets.build_name_history(Warehouse.at(spark, data_dir).daily.read())
