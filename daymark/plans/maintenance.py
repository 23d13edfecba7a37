"""Repair, compact and rebuild the daily table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, sql, explode_variants
from daymark.functions.numbers import finite, finite_columns, pct_change
from daymark.functions.times import timestamp_literal
from daymark.operators import midnight
from daymark.operators.calendar import value_at_day_offset, with_returns
from daymark.operators.dedupe import flag_keys, last_per_key
from daymark.operators.distribution import broadcast_if_small, join_skewed
from daymark.schemas import (
    DAILY_COLUMNS,
    HORIZONS,
    IDENTITY,
    KEY,
    MEASURES,
    RETURNS,
    RETURN_COLUMNS,
    SAMPLE_MEASURES,
)
from daymark.session import checkpoint
from daymark.sources import charts, series


def current_rows(daily: DataFrame, copies: str | None = None) -> DataFrame:
    """Return the last appended row per key, without filling its nulls from earlier versions."""
    return last_per_key(daily, KEY, ["row_id"], copies).withColumns(
        finite_columns(*MEASURES)
    )


def flag_current(daily: DataFrame) -> DataFrame:
    """Add ``is_current``: whether a row is the last appended for its key."""
    latest_row_ids = daily.groupBy(*KEY).agg(F.max("row_id").alias("row_id"))
    return flag_keys(daily, latest_row_ids, ["row_id"], "is_current")


def find_stale_returns(daily: DataFrame) -> DataFrame:
    """Find returns in current rows whose base day was filled or revised after they were written.

    ``old_return`` uses the base price as of write time and ``new_return`` uses the current one.
    ``applied`` is true if the row already holds the new return.
    """
    prices = daily.select(
        *KEY, "row_id", finite("current_price").alias("price"), *RETURNS
    )
    current = prices.groupBy(*KEY).agg(
        *(F.max_by(name, "row_id").alias(name) for name in ["price", *RETURNS]),
        *sql(row_id="max(row_id)", first_row_id="min(row_id)"),
    )
    version = F.struct("row_id", "first_row_id", "price")
    with_bases = current.withColumns(
        {f"base_{n}": value_at_day_offset(version, -n) for n in HORIZONS}
    )
    per_horizon = explode_variants(
        {"horizon_days": F.lit(n), "base": f"base_{n}", "stored_return": name}
        for n, name in RETURN_COLUMNS.items()
    )
    stale = checkpoint(
        with_bases.select(*KEY, "row_id", "price", per_horizon).filter(
            "base.row_id > row_id"
        )
    )

    # Only revised base rows need an as-of lookup; late-arriving ones have no earlier version.
    correction_key = ["row_id", "horizon_days"]
    revised = stale.filter("base.first_row_id < row_id").selectExpr(
        "id", "date_sub(date, horizon_days) AS date", *correction_key
    )
    old_bases = (
        join_skewed(
            prices.withColumnRenamed("row_id", "written"),
            revised,
            KEY,
            salt_by="written",
        )
        .filter("written < row_id")
        .groupBy(*correction_key)
        .agg(*sql(old_base="max_by(price, written)"))
    )
    new_return = pct_change("price", "base.price")
    return stale.join(old_bases, correction_key, "left").select(
        *KEY,
        *correction_key,
        pct_change("price", "old_base").alias("old_return"),
        new_return.alias("new_return"),
        new_return.eqNullSafe(F.col("stored_return")).alias("applied"),
    )


def apply_return_corrections(daily: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace stale returns with their corrections, leaving all other values unchanged."""
    by_horizon = F.map_from_entries(
        F.collect_list(F.struct("horizon_days", "new_return"))
    )
    row_corrections = broadcast_if_small(
        corrections.groupBy("row_id").agg(by_horizon.alias("_new"))
    )
    restated = {
        name: F.when(F.map_contains_key("_new", days), F.col("_new")[days]).otherwise(
            F.col(name)
        )
        for days, name in RETURN_COLUMNS.items()
    }
    return (
        daily.join(row_corrections, "row_id", "left").withColumns(restated).drop("_new")
    )


def build_daily_from_history(history: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Downsample the history to one row per asset and day with data, adding calendar returns."""
    samples = history.select(
        *IDENTITY,
        "row_id",
        F.unix_millis("timestamp_utc").alias("timestamp_ms"),
        *MEASURES,
    )
    return to_daily_table(midnight.nearest_for_sampled_dates(samples, "row_id"), run_ts)


def build_daily_from_responses(
    assets: DataFrame, responses: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """Build daily rows for tracked assets from responses with ``samples`` deduplicated by time.

    The latest response takes precedence on overlap, so ingesting one twice has no effect.
    """
    newest_first = F.struct(-F.unix_micros("fetched_at"), F.bitwise_not("payload_id"))
    samples = responses.select("id", newest_first.alias("age"), F.inline("samples"))
    daily_samples = midnight.nearest_for_sampled_dates(
        samples.drop("low", "high"), "age"
    )
    tracked = daily_samples.join(assets.select(*IDENTITY), "id")
    return to_daily_table(tracked.withColumnRenamed("price", "current_price"), run_ts)


def to_daily_table(daily_samples: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Convert one sample per asset and day to daily rows with returns and the run timestamp."""
    cleaned = daily_samples.withColumns(
        finite_columns(*MEASURES) | {"last_run_utc": timestamp_literal(run_ts)}
    )
    return with_returns(cleaned).select(*DAILY_COLUMNS)


def consolidated_samples(payloads: DataFrame) -> DataFrame:
    """Deduplicate samples by asset and timestamp, keeping the one from the latest response.

    The ``payloads`` column counts the responses containing that timestamp, and ``revised`` is true
    if their prices differ.
    """
    samples = charts.decode(payloads).select(
        "id", *charts.LANDING_ORDER, F.inline(series.first_samples())
    )
    latest_sample = F.max_by(
        F.struct(*SAMPLE_MEASURES, "payload_id"), F.struct(*charts.LANDING_ORDER)
    )
    is_revised = F.expr("coalesce(min(low) < max(high), false)")
    return (
        samples.groupBy("id", "timestamp_ms")
        .agg(
            *alias_columns(
                newest=latest_sample, payloads=F.count("*"), revised=is_revised
            )
        )
        .select("id", "timestamp_ms", "newest.*", "payloads", "revised")
    )
