"""Batch queries over the price sample feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.times import date_of_ms
from daymark.operators import midnight
from daymark.operators.calendar import with_returns
from daymark.queries.schedule import FREEZE_DAY, TODAY
from daymark.reports import feed, quality
from daymark.schemas import KEY, RETURNS
from daymark.sources.warehouse import Warehouse


def nearest_midnight(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return each asset's nearest sample to every midnight since the universe freeze."""
    return feed.get_midnight_samples(
        Warehouse.at(spark, data_dir).feed.read(), FREEZE_DAY, today
    )


def midnight_returns(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute each asset's midnight prices and 1-, 7- and 30-day returns since the universe freeze."""
    prices = nearest_midnight(spark, data_dir, today).withColumnRenamed(
        "price", "current_price"
    )
    return with_returns(prices).select(*KEY, "distance_ms", "current_price", *RETURNS)


def intraday_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC bars and realized volatility."""
    return feed.build_daily_bars(Warehouse.at(spark, data_dir).feed.read())


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records per day and estimate distinct assets, distinct samples and arrival delays."""
    return feed.profile_arrivals(Warehouse.at(spark, data_dir).feed.read())


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past and ongoing feed gaps longer than a day, with the asset's usual sampling interval."""
    return feed.find_outages(Warehouse.at(spark, data_dir).feed.read())


def feed_misquotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples whose price is inconsistent with the price implied by their market cap."""
    return feed.find_misquotes(Warehouse.at(spark, data_dir).feed.read())


def reconcile_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored midnight prices against the feed."""
    warehouse = Warehouse.at(spark, data_dir)
    return quality.reconcile_prices(warehouse.daily.read(), warehouse.feed.read())


def attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked asset's latest sample, enriched with its symbol, name and frozen rank."""
    warehouse = Warehouse.at(spark, data_dir)
    return feed.get_latest_quotes(warehouse.universe.read(), warehouse.feed.read())


def midnight_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time between each midnight and each asset's nearest sample, if within 12 hours."""
    timestamps = (
        Warehouse.at(spark, data_dir)
        .feed.read()
        .select("id", "timestamp_ms", "sample_id")
    )
    return midnight.nearest_within_half_day(timestamps, "sample_id").select(
        *KEY, "timestamp_ms", "distance_ms"
    )


def epoch_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feed record's epoch time to a UTC timestamp and date, and add its arrival delay."""
    return (
        Warehouse.at(spark, data_dir)
        .feed.read()
        .select(
            "sample_id",
            "id",
            F.timestamp_millis("timestamp_ms").alias("timestamp_utc"),
            date_of_ms("timestamp_ms").alias("date"),
            feed.delay_ms().alias("delay_ms"),
        )
    )
