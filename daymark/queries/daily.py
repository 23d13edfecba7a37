"""Queries for the daily job, its individual steps and its run reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, sql
from daymark.functions.numbers import finite_columns
from daymark.functions.times import iso_stamp, utc_date, utc_instant
from daymark.jobs import daily as job
from daymark.jobs.retry import run_retry
from daymark.operators.calendar import (
    current_measures,
    collect_distinct_dates,
    with_base_prices,
)
from daymark.operators.dedupe import exclude_keys
from daymark.operators.distribution import prefilter_by_keys
from daymark.plans import daily as plan
from daymark.plans.rows import daily_rows, build_filled_rows
from daymark.queries.schedule import (
    BACKLOG_DAYS,
    DAILY_RUN_TIME,
    FREEZE_DAY,
    RETRY_RUN_TIME,
    TODAY,
)
from daymark.schemas import HORIZONS, IDENTITY, KEY, MEASURES, QUEUE_COLUMNS
from daymark.session import checkpoint
from daymark.sources.charts import filter_by_job
from daymark.sources.warehouse import Warehouse


def _run_daily_job(warehouse: Warehouse, today: dt.date) -> job.DailyRun:
    return job.run_daily(warehouse, today, utc_instant(today, DAILY_RUN_TIME))


def _compute_outcomes(warehouse: Warehouse, *run_dates: dt.date) -> DataFrame:
    run_timestamps = {day: utc_instant(day, DAILY_RUN_TIME) for day in run_dates}
    return plan.outcomes(
        warehouse.universe.read(),
        warehouse.payloads.read(),
        warehouse.daily.read(run_dates),
        run_timestamps,
    )


def daily_update(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Run today's daily job and return the appended rows."""
    return _run_daily_job(Warehouse.at(spark, data_dir).branch(), today).appended


def daily_catch_up(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Catch up on the last five daily runs in one batch and return the appended rows."""
    start_date = today - dt.timedelta(days=BACKLOG_DAYS - 1)
    warehouse = Warehouse.at(spark, data_dir).branch()
    return job.catch_up(warehouse, start_date, today, DAILY_RUN_TIME).appended


def queue_upsert(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Upsert today's final failures into the retry queue and return the updated queue."""
    warehouse = Warehouse.at(spark, data_dir).branch()
    failures = checkpoint(
        plan.build_failure_entries(_compute_outcomes(warehouse, today))
    )
    merged = job.queue_failures(warehouse, failures, utc_instant(today, DAILY_RUN_TIME))
    return merged.select(*QUEUE_COLUMNS)


def daily_then_retry(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Run the daily job, then the retry job, and return each expected key's outcome and price."""
    base_warehouse = Warehouse.at(spark, data_dir)
    warehouse = base_warehouse.branch()
    tracked_keys = base_warehouse.universe.read().select(
        "id", F.lit(today).alias("date")
    )
    expected_keys = base_warehouse.queue.read().select(*KEY).union(tracked_keys)
    rows_by_outcome = {
        "already_have": current_measures(
            prefilter_by_keys(base_warehouse.daily.read(), expected_keys, KEY),
            "current_price",
        ),
        "daily": _run_daily_job(warehouse, today).appended,
        "retry": run_retry(
            warehouse, today, utc_instant(today, RETRY_RUN_TIME)
        ).appended,
    }
    labelled_dfs = (
        df.select(*KEY, F.lit(outcome).alias("outcome"), "current_price")
        for outcome, df in rows_by_outcome.items()
    )
    resolved = reduce(DataFrame.union, labelled_dfs)
    return (
        expected_keys.distinct()
        .join(resolved, KEY, "left")
        .fillna({"outcome": "queued"})
    )


def attempt_log(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return the status of each tracked asset in each pass of today's run."""
    attempts = plan.attempt_log(_compute_outcomes(Warehouse.at(spark, data_dir), today))
    return attempts.drop("date", "last_run_utc")


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts and a health flag for each date with fetched daily responses."""
    warehouse = Warehouse.at(spark, data_dir)
    daily_payloads = filter_by_job(warehouse.payloads.read(), "daily")
    run_dates = [
        day.item()
        for day in collect_distinct_dates(daily_payloads, utc_date("fetched_at"))
    ]
    return plan.health(_compute_outcomes(warehouse, *run_dates), run_dates)


def enqueue_missed_days(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return the queue rows added for dates since the universe freeze that were neither stored nor queued."""
    warehouse = Warehouse.at(spark, data_dir).branch()
    yesterday = today - dt.timedelta(days=1)
    return job.enqueue_missed_days(
        warehouse, FREEZE_DAY, yesterday, utc_instant(today, DAILY_RUN_TIME)
    )


def pending_keys(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return the tracked assets with no row for today, which the first pass must fetch."""
    warehouse = Warehouse.at(spark, data_dir)
    expected_keys = warehouse.universe.read().select(
        *IDENTITY, F.lit(today).alias("date")
    )
    return exclude_keys(expected_keys, warehouse.daily.read([today]), KEY).select(
        *expected_keys.columns
    )


def second_pass(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return the assets retried in today's second pass, with prices for those that succeed."""
    retried = _compute_outcomes(Warehouse.at(spark, data_dir), today).filter(
        "first_error IS NOT NULL"
    )
    return retried.select(
        *IDENTITY, *sql(recovered="sample IS NOT NULL", current_price="sample.price")
    )


def failures_to_queue(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Build retry queue entries for the assets that fail both of today's passes."""
    return plan.build_failure_entries(
        _compute_outcomes(Warehouse.at(spark, data_dir), today)
    )


def project_daily(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Preview the rows that today's run would append, without writing anything."""
    warehouse = Warehouse.at(spark, data_dir)
    return daily_rows(
        _compute_outcomes(warehouse, today), warehouse.daily_around([today])
    )


def prior_prices(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Look up the stored base prices used to compute returns for today's new rows."""
    warehouse = Warehouse.at(spark, data_dir)
    new_rows = build_filled_rows(_compute_outcomes(warehouse, today))
    enriched = with_base_prices(new_rows, warehouse.daily_around([today]))
    return enriched.select(
        *KEY, "current_price", *(f"base_{days}" for days in HORIZONS)
    )


def sink_append(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Append today's rows and read back the full daily table, including existing rows."""
    warehouse = Warehouse.at(spark, data_dir).branch()
    warehouse.daily.append(project_daily(spark, data_dir, today))
    return warehouse.daily.read().drop("row_id").withColumns(finite_columns(*MEASURES))


def run_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run timestamp in the daily table in ISO format, with its row count and date range."""
    daily = (
        Warehouse.at(spark, data_dir).daily.read().filter("last_run_utc IS NOT NULL")
    )
    runs = daily.groupBy("last_run_utc").agg(
        *sql(rows="count(*)", first_date="min(date)", last_date="max(date)")
    )
    timestamp_cols = alias_columns(
        stamp=iso_stamp("last_run_utc"), run_date=utc_date("last_run_utc")
    )
    return runs.select(*timestamp_cols, "rows", "first_date", "last_date")
