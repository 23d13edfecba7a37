"""Queries for the retry job, its individual steps and the retry queue state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns
from daymark.functions.times import timestamp_literal, utc_instant
from daymark.jobs import retry as job
from daymark.operators import queue
from daymark.plans import retry as plan
from daymark.plans.rows import daily_rows
from daymark.queries.schedule import DAILY_RUN_TIME, RETRY_RUN_TIME, TODAY
from daymark.reports import quality
from daymark.schemas import HORIZONS, KEY, QUEUE_COLUMNS, RETURNS
from daymark.sources.warehouse import Warehouse


def _run_retry_job(spark: SparkSession, data_dir: str, today: dt.date) -> job.RetryRun:
    warehouse = Warehouse.at(spark, data_dir).branch()
    return job.run_retry(warehouse, today, utc_instant(today, RETRY_RUN_TIME))


def _compute_outcomes(warehouse: Warehouse, today: dt.date) -> DataFrame:
    keys = queue.with_resolved_flag(warehouse.queue.read(), warehouse.daily.read())
    return plan.evaluate_single_run(
        keys, warehouse.payloads.read(), today, utc_instant(today, RETRY_RUN_TIME)
    )


def _read_pending_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.at(spark, data_dir)
    return queue.get_pending_keys(warehouse.queue.read(), warehouse.daily.read())


def retry_drain(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Run today's retry job and return the appended rows."""
    return _run_retry_job(spark, data_dir, today).appended


def queue_after_drain(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Run today's retry job and return the remaining queue."""
    return _run_retry_job(spark, data_dir, today).queue.select(*QUEUE_COLUMNS)


def retry_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay retries in 12-hour runs.

    Return each pending key's attempt count and the run that filled it, if any.
    """
    run = job.replay_retries(Warehouse.at(spark, data_dir).branch())
    return run.outcomes.filter("NOT resolved").selectExpr(
        *KEY,
        "IF(sample IS NULL, NULL, last_run_utc) AS filled_in",
        "sample.price AS current_price",
        "coalesce(attempts, 0) + failed_tries AS attempts",
    )


def retry_plan(spark: SparkSession, data_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Plan the requests for the next retry run, longest-waiting asset first."""
    warehouse = Warehouse.at(spark, data_dir)
    return plan.plan_requests(warehouse.queue.read(), warehouse.daily.read(), today)


def split_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the queue, assign FIFO positions and flag keys already in the daily table."""
    warehouse = Warehouse.at(spark, data_dir)
    keys = queue.with_resolved_flag(
        warehouse.queue.read(), warehouse.daily.read(), copies="copies"
    )
    return queue.with_queue_position(
        keys.select(
            *KEY, "row_id", "status", "attempts", "first_seen_utc", "copies", "resolved"
        )
    )


def queue_aging(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Summarize the retry backlog by missing date."""
    warehouse = Warehouse.at(spark, data_dir)
    return quality.compute_queue_aging(
        warehouse.queue.read(), warehouse.daily.read(), today
    )


def dedup_latest_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the queue, keeping the latest attempt for each key."""
    return queue.get_latest_attempts(Warehouse.at(spark, data_dir).queue.read())


def queue_oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending keys with their FIFO queue positions."""
    return queue.with_queue_position(
        _read_pending_keys(spark, data_dir).select(*KEY, "first_seen_utc")
    )


def fill_first_seen(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return all queue rows, defaulting null ``first_seen_utc`` to today's daily run time."""
    run_ts = timestamp_literal(utc_instant(today, DAILY_RUN_TIME))
    return queue.fill_first_seen(Warehouse.at(spark, data_dir).queue.read(), run_ts)


def lookback_days(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute each pending key's lookback window in days and whether it covers the key's date."""
    days = queue.lookback_days("date", today)
    lookback_cols = alias_columns(
        lookback_days=days, reachable=F.datediff(F.lit(today), "date") <= days
    )
    return _read_pending_keys(spark, data_dir).select(*KEY, *lookback_cols)


def date_offsets(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute each pending key's age and the base date for each return horizon."""
    base_dates = (
        F.date_sub("date", days).alias(f"base_date_{days}") for days in HORIZONS
    )
    age = F.datediff(F.lit(today), "date").alias("age_days")
    return _read_pending_keys(spark, data_dir).select(*KEY, age, *base_dates)


def returns_chained_fill(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute prices and returns for today's backfilled rows.

    Rows backfilled in the same run can supply base prices for one another.
    """
    warehouse = Warehouse.at(spark, data_dir)
    backfilled = daily_rows(_compute_outcomes(warehouse, today), warehouse.daily.read())
    return backfilled.select(*KEY, "current_price", *RETURNS)


def dequeue_resolved(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return the keys that today's retry job dequeues, with the reason for each."""
    outcomes = _compute_outcomes(Warehouse.at(spark, data_dir), today)
    return outcomes.filter("resolved OR sample IS NOT NULL").selectExpr(
        *KEY, "IF(resolved, 'already_have', 'filled') AS reason"
    )


def queue_mark_failed(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return keys that fail today's retry with a 12-hour tolerance around each key's midnight."""
    warehouse = Warehouse.at(spark, data_dir)
    keys = queue.with_resolved_flag(warehouse.queue.read(), warehouse.daily.read())
    run_ts = utc_instant(today, RETRY_RUN_TIME)
    tolerance = dt.timedelta(hours=12)
    outcomes = plan.evaluate_single_run(
        keys, warehouse.payloads.read(), today, run_ts, tolerance
    )
    return plan.remaining(outcomes).select(*QUEUE_COLUMNS)


def run_totals(spark: SparkSession, data_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Count the filled, removed, remaining and failed keys for today's retry job."""
    return plan.summarize_outcomes(
        _compute_outcomes(Warehouse.at(spark, data_dir), today)
    )
