"""Maintenance queries and data quality reports for the daily table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.times import utc_instant
from daymark.jobs import maintenance, repair
from daymark.operators.calendar import current_measures, with_returns
from daymark.queries.schedule import FREEZE_DAY, REBUILD_RUN_TIME, TODAY
from daymark.reports import quality
from daymark.schemas import IDENTITY, KEY, MEASURES
from daymark.sources.warehouse import Warehouse


def rebuild_daily_table(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Rebuild the daily table from all landed responses."""
    warehouse = Warehouse.at(spark, data_dir).branch()
    return maintenance.rebuild_daily(
        warehouse, utc_instant(today, REBUILD_RUN_TIME)
    ).rows


def repair_gaps(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return tracked assets' missing dates with any backfill from responses, history or feed."""
    warehouse = Warehouse.at(spark, data_dir).branch()
    return repair.repair_gaps(warehouse, today, utc_instant(today, REBUILD_RUN_TIME))


def compact_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily table to one row per asset and date."""
    compacted = maintenance.compact_daily(Warehouse.at(spark, data_dir).branch())
    return compacted.select(
        *IDENTITY, "date", *MEASURES, "last_run_utc", "row_id", "copies"
    )


def restate_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrections made to returns whose base price was later backfilled or revised."""
    return maintenance.restate_returns(Warehouse.at(spark, data_dir).branch())


def union_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the union of the history and daily tables, then read it back."""
    return maintenance.archive_prices(Warehouse.at(spark, data_dir).branch()).select(
        "source",
        "row_id",
        *IDENTITY,
        "market_cap_rank",
        "timestamp_utc",
        "timestamp_ms",
        "date",
        *MEASURES,
        "note",
        "last_run_utc",
    )


def returns_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's price with its returns over exactly 1, 7 and 30 calendar days."""
    return with_returns(last_price_per_day(spark, data_dir))


def last_price_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price from the most recently appended row for each asset and date."""
    return current_measures(Warehouse.at(spark, data_dir).daily.read(), "current_price")


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per asset and date, including rows with no price."""
    daily = Warehouse.at(spark, data_dir).daily.read()
    return daily.groupBy(*KEY).agg(F.count("*").alias("copies"))


def safe_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change from the first to the last price of each duplicated key."""
    return quality.find_price_revisions(Warehouse.at(spark, data_dir).daily.read())


def coverage_by_asset(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Count each tracked asset's stored, queued and lost days since the universe was frozen."""
    warehouse = Warehouse.at(spark, data_dir)
    tables = warehouse.universe.read(), warehouse.daily.read(), warehouse.queue.read()
    return quality.compute_coverage(*tables, FREEZE_DAY, today)


def missing_day_spans(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Find the gaps in each asset's daily time series."""
    warehouse = Warehouse.at(spark, data_dir)
    return quality.find_gaps(warehouse.daily.read(), warehouse.queue.read(), today)


def fill_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily table's ingestion latency by date."""
    return quality.compute_fill_latency(Warehouse.at(spark, data_dir).daily.read())


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price spikes and missing, non-positive or stale prices in the daily table."""
    return quality.suspect_prices(Warehouse.at(spark, data_dir).daily.read())
