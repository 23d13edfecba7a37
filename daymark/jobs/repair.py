"""Repair job: backfill gaps that the retry job never saw or can no longer fill."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame

from daymark.functions.times import timestamp_literal
from daymark.operators.calendar import base_keys
from daymark.operators.distribution import prefilter_by_keys
from daymark.plans import repair as plan
from daymark.plans.rows import daily_rows
from daymark.schemas import HORIZONS, KEY, MEASURES, RETURNS
from daymark.session import checkpoint
from daymark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Extra column in the daily table that records the source of a repaired row.
REPAIRED_FROM = "repaired_from"


def repair_gaps(
    warehouse: Warehouse, end_date: dt.date, run_timestamp: dt.datetime
) -> DataFrame:
    """Backfill missing days for tracked assets from the payloads, history and feed tables.

    Rows are appended before all repaired keys are dequeued, so a failure between the two writes is
    recovered by rerunning the job. Returns every gap with its backfilled values, or nulls if it
    could not be filled.
    """
    warehouse = warehouse.for_one_job()
    warehouse.daily.check()
    daily_df = warehouse.daily.read()
    gaps_df = checkpoint(
        plan.find_missing_days(warehouse.tracked_assets(), daily_df, end_date)
    )
    source_tables = warehouse.payloads, warehouse.history, warehouse.feed
    outcomes_df = checkpoint(
        plan.select_fill_samples(
            gaps_df, *(table.read(missing_ok=True) for table in source_tables)
        )
    )
    filled_df = outcomes_df.filter("sample IS NOT NULL").withColumnRenamed(
        "source", REPAIRED_FROM
    )
    filled_count = filled_df.count()
    base_df = prefilter_by_keys(
        daily_df, base_keys(filled_df), KEY, filled_count * len(HORIZONS)
    )
    new_rows_df = daily_rows(
        filled_df.withColumn("last_run_utc", timestamp_literal(run_timestamp)),
        base_df,
        REPAIRED_FROM,
    )
    if filled_count:
        new_rows_df = warehouse.daily.append(new_rows_df)
    _dequeue_repaired(warehouse)
    log.info("repair: filled %d missing days", filled_count)
    report_df = outcomes_df.select(*KEY, "source", "sample.distance_ms")
    return report_df.join(new_rows_df.select(*KEY, *MEASURES, *RETURNS), KEY, "left")


def _dequeue_repaired(warehouse: Warehouse) -> None:
    if warehouse.queue.exists() and REPAIRED_FROM in warehouse.daily.check().names:
        queue_df = warehouse.queue.read_whole()
        repaired_df = warehouse.daily.read_whole().dropna(subset=REPAIRED_FROM)
        resolved_keys_df = checkpoint(
            repaired_df.select(*KEY).intersect(queue_df.select(*KEY).distinct())
        )
        if not resolved_keys_df.isEmpty():
            warehouse.queue.change(resolved_keys_df, queue_df.filter("false"))
