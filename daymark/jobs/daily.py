"""Daily job: append each tracked asset's midnight snapshot and queue failed loads for retry."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from daymark.functions.times import date_range, timestamp_literal, utc_instant
from daymark.operators import queue
from daymark.plans import daily as plan
from daymark.plans.rows import daily_rows
from daymark.schemas import DAILY_COLUMNS, QUEUE_COLUMNS
from daymark.session import checkpoint
from daymark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """A run's appended rows, resulting retry queue, attempt log and health metrics per run date."""

    appended: DataFrame
    queue: DataFrame
    attempts: DataFrame
    health: list[Row]

    @property
    def healthy(self) -> bool:
        return all(stats.healthy for stats in self.health)


def run_daily(warehouse: Warehouse, run_date: dt.date, run_ts: dt.datetime) -> DailyRun:
    """Run the daily load for a single date.

    The universe must exist; any other missing table is treated as empty. Rows are appended before
    the queue is written, and existing keys are skipped, so rerunning the job recovers from an
    interruption at any point.
    """
    return _run(warehouse, {run_date: run_ts})


def catch_up(
    warehouse: Warehouse, start_date: dt.date, end_date: dt.date, run_time: dt.time
) -> DailyRun:
    """Load a date range in one pass, with the same result as running each day in order.

    Each day is timestamped at ``run_time`` UTC, and its new prices serve as base prices for the
    returns of later days.
    """
    if end_date < start_date:
        raise ValueError(f"{end_date} is before {start_date}")
    days = date_range(start_date, end_date)
    return _run(warehouse, {day: utc_instant(day, run_time) for day in days})


def _run(warehouse: Warehouse, run_timestamps: plan.RunTimestamps) -> DailyRun:
    warehouse = warehouse.for_one_job()
    assets = warehouse.tracked_assets()
    daily = warehouse.daily_around(run_timestamps)
    payloads = warehouse.payloads.read(missing_ok=True)
    outcomes = checkpoint(plan.outcomes(assets, payloads, daily, run_timestamps))
    health = sorted(plan.health(outcomes, run_timestamps).collect())

    new_rows = daily_rows(outcomes, daily)
    if any(stats.ok_first_pass or stats.ok_second_pass for stats in health):
        new_rows = warehouse.daily.append(new_rows).select(*DAILY_COLUMNS)

    failure_dates = [stats.run_date for stats in health if stats.queued]
    run_ts = run_timestamps[min(failure_dates or run_timestamps)]
    merged_queue = queue_failures(
        warehouse, plan.build_failure_entries(outcomes), run_ts, bool(failure_dates)
    )

    attempts = warehouse.output("attempt_log").append(plan.attempt_log(outcomes))
    for stats in health:
        log.log(
            logging.INFO if stats.healthy else logging.WARNING,
            "daily run: %s",
            stats.asDict(),
        )
    return DailyRun(new_rows, merged_queue, attempts, health)


def queue_failures(
    warehouse: Warehouse,
    failures: DataFrame,
    run_ts: dt.datetime,
    has_failures: bool | None = None,
) -> DataFrame:
    """Merge materialized failures into the queue and return it. Skip the write if none failed."""
    if has_failures is None:
        has_failures = not failures.isEmpty()
    existing_queue = warehouse.queue.read_whole(missing_ok=True)
    merged_queue = queue.fill_first_seen(
        queue.merge(existing_queue, failures), timestamp_literal(run_ts)
    )
    return (
        warehouse.queue.replace(merged_queue).drop("row_id")
        if has_failures
        else merged_queue
    )


def enqueue_missed_days(
    warehouse: Warehouse, start_date: dt.date, end_date: dt.date, run_ts: dt.datetime
) -> DataFrame:
    """Enqueue and return each tracked asset's dates in the range that are not stored or queued."""
    missed_entries = plan.build_missed_day_entries(
        warehouse.tracked_assets(),
        warehouse.daily.read(date_range(start_date, end_date), missing_ok=True),
        warehouse.queue.read(missing_ok=True),
        start_date,
        end_date,
        run_ts,
    )
    return warehouse.queue.append(missed_entries).select(*QUEUE_COLUMNS)
