"""Queries for backfills and the price history table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.numbers import finite_columns
from daymark.functions.times import utc_instant
from daymark.jobs import backfill as job
from daymark.jobs import maintenance
from daymark.operators import row_offsets
from daymark.operators.dedupe import first_per_key
from daymark.operators.ranking import number_rows
from daymark.plans import backfill as plan
from daymark.queries.schedule import DAILY_RUN_TIME, TODAY
from daymark.reports import quality
from daymark.schemas import IDENTITY, MEASURES
from daymark.sources import charts, listing, series
from daymark.sources.warehouse import Warehouse


def backfill_full(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Backfill and return the history of the top 50 assets by market cap in today's listing."""
    return job.backfill_largest(Warehouse.at(spark, data_dir).branch(), today).history


def backfill_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the history of every tracked asset."""
    return job.backfill_universe(Warehouse.at(spark, data_dir).branch()).history


def backfill_targeted(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Backfill the symbols missing from the history table and return the merged history."""
    return job.backfill_symbols(Warehouse.at(spark, data_dir).branch(), today).history


def backfill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill status and row count for each tracked asset."""
    return job.summarize_universe(Warehouse.at(spark, data_dir).branch())


def history_to_daily(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Seed the daily table from the stored history and return it."""
    warehouse = Warehouse.at(spark, data_dir).branch()
    return maintenance.seed_daily_from_history(
        warehouse, utc_instant(today, DAILY_RUN_TIME)
    )


def returns_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns for each history row at lags of 1, 7 and 30 rows."""
    history = Warehouse.at(spark, data_dir).history.read()
    prices = history.select("row_id", "id", "timestamp_utc", "current_price")
    return row_offsets.history_returns(prices)


def returns_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where row-based lags do not match the calendar-day horizons of the return columns."""
    return quality.offset_audit(Warehouse.at(spark, data_dir).history.read())


def filter_symbols(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return all assets in today's listing whose symbol matches a tracked asset with no history."""
    warehouse = Warehouse.at(spark, data_dir)
    missing_symbols = plan.find_symbols_without_history(
        warehouse.universe.read(), warehouse.history.read()
    )
    return listing.filter_by_symbols(
        listing.parse_listings(warehouse.pages.read(), today), missing_symbols
    )


def project_history(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Preview the history rows for every asset in today's listing, without writing anything."""
    warehouse = Warehouse.at(spark, data_dir)
    listed_assets = listing.parse_listings(warehouse.pages.read(), today)
    return plan.build_history_rows(
        plan.load(listed_assets, warehouse.payloads.read())
    ).drop("sample_no")


def union_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the samples from each asset's latest backfill response, including untracked assets."""
    backfills = charts.filter_by_job(
        Warehouse.at(spark, data_dir).payloads.read(), "backfill"
    )
    return series.extract_aligned_samples(charts.get_latest_responses(backfills, "id"))


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each history row a zero-based index within its asset's time series."""
    timestamps = (
        Warehouse.at(spark, data_dir)
        .history.read()
        .select("id", *row_offsets.HISTORY_ORDER)
    )
    numbered = number_rows(timestamps, ["id"], row_offsets.HISTORY_ORDER, "sample_no")
    return numbered.withColumn("sample_no", F.col("sample_no") - 1)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate history by asset and timestamp, returning the first row and row count per key."""
    history = Warehouse.at(spark, data_dir).history.read()
    rows = history.select("row_id", *IDENTITY, "timestamp_utc", *MEASURES)
    deduplicated = first_per_key(
        rows, ["id", "timestamp_utc"], ["row_id"], copies="copies"
    )
    return deduplicated.withColumns(finite_columns(*MEASURES))


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate row-based returns, overwrite the history table and read it back."""
    table = Warehouse.at(spark, data_dir).branch().history
    table.replace(row_offsets.history_returns(table.read_whole()))
    return table.read_whole().withColumns(finite_columns(*MEASURES))
