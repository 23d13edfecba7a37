"""Retry job: backfill queued days, then rewrite the queue."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from daymark.operators import queue
from daymark.operators.calendar import base_keys, count_rows_per_date, with_base_dates
from daymark.operators.distribution import prefilter_by_keys
from daymark.plans import retry as plan
from daymark.plans.rows import daily_rows
from daymark.schemas import HORIZONS, KEY
from daymark.session import checkpoint
from daymark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryRun:
    """Result of a retry run: per-key outcomes, appended rows, remaining queue and key counts."""

    outcomes: DataFrame
    appended: DataFrame
    queue: DataFrame
    filled: int = 0
    removed: int = 0
    remaining: int = 0
    failed: int = 0


def run_retry(
    warehouse: Warehouse,
    run_date: dt.date,
    run_timestamp: dt.datetime,
    tolerance: dt.timedelta | None = None,
) -> RetryRun:
    """Backfill queued days from each asset's latest retry response on ``run_date``.

    If ``tolerance`` is set, a day stays queued unless a sample falls within that interval of the
    day's midnight.
    """
    payloads_df = warehouse.payloads.read(missing_ok=True)
    return process_queue(
        warehouse,
        lambda keys_df: plan.evaluate_single_run(
            keys_df, payloads_df, run_date, run_timestamp, tolerance
        ),
    )


def replay_retries(warehouse: Warehouse) -> RetryRun:
    """Replay the retry job as if it had run in every half-day window with landed retry responses."""
    payloads_df = warehouse.payloads.read(missing_ok=True)
    return process_queue(
        warehouse, lambda keys_df: plan.evaluate_half_day_runs(keys_df, payloads_df)
    )


def process_queue(
    warehouse: Warehouse, evaluate_keys: Callable[[DataFrame], DataFrame]
) -> RetryRun:
    """Apply ``evaluate_keys`` to the queued keys and write the outcomes.

    A missing or empty queue is a no-op; otherwise the daily table must exist. Backfilled rows are
    appended before the queue is updated. If the job fails between the two writes, the next run
    finds those keys already stored and only dequeues them.
    """
    warehouse = warehouse.for_one_job()
    queue_df = warehouse.queue.read_whole(missing_ok=True)
    counts_by_date = count_rows_per_date(queue_df)
    if not counts_by_date:
        log.info("retry run: the queue is empty")
        daily_df = warehouse.daily.read(counts_by_date, missing_ok=True)
        outcomes_df = evaluate_keys(queue.with_resolved_flag(queue_df, daily_df))
        return RetryRun(
            outcomes_df, daily_rows(outcomes_df, daily_df), plan.remaining(outcomes_df)
        )

    warehouse.daily.check()
    daily_df = warehouse.daily.read(with_base_dates(counts_by_date))
    outcomes_df = checkpoint(
        evaluate_keys(
            queue.with_resolved_flag(
                queue_df, daily_df, size=sum(counts_by_date.values())
            )
        )
    )
    totals = plan.summarize_outcomes(outcomes_df).first()

    base_keys_df = base_keys(outcomes_df.filter("sample IS NOT NULL"))
    daily_df = prefilter_by_keys(
        daily_df, base_keys_df, KEY, at_most=totals.filled * len(HORIZONS)
    )
    appended_df = daily_rows(outcomes_df, daily_df)
    remaining_df = plan.remaining(outcomes_df)
    if totals.filled:
        appended_df = warehouse.daily.append(appended_df).drop("row_id")
    if totals.removed or totals.failed:
        remaining_df = warehouse.queue.replace(remaining_df).drop("row_id")
    log.info("retry run: %s", totals.asDict())
    return RetryRun(outcomes_df, appended_df, remaining_df, **totals.asDict())
