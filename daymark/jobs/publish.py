"""Jobs that publish CSV exports. Each run replaces the previous run's files."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.times import iso_stamp
from daymark.jobs.daily import run_daily
from daymark.jobs.retry import run_retry
from daymark.operators.calendar import with_returns
from daymark.plans.maintenance import current_rows
from daymark.schemas import (
    DAILY_COLUMNS,
    DAILY_MARKETS,
    FROZEN_RANK,
    IDENTITY,
    RETURNS,
    TEXT,
    TableSchema,
    columns_of_type,
)
from daymark.session import checkpoint
from daymark.sources import listing
from daymark.sources.csv_export import CsvExport
from daymark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def export_dashboard(warehouse: Warehouse, path: str | None = None) -> CsvExport:
    """Export current daily rows with recomputed returns to ``path`` or ``outputs/dashboard``."""
    rows = with_returns(current_rows(warehouse.daily.read().drop(*RETURNS)))
    export = CsvExport(warehouse.spark, path) if path else warehouse.export("dashboard")
    formatted = rows.withColumn("last_run_utc", iso_stamp("last_run_utc"))
    export.replace(formatted.select(*DAILY_COLUMNS))
    return export


def read_dashboard(
    spark: SparkSession, path: str, as_text: Sequence[str] = ()
) -> DataFrame:
    """Read the export at ``path`` with the daily schema, keeping ``as_text`` columns as strings."""
    column_types = DAILY_MARKETS.types | columns_of_type(TEXT, as_text)
    table_schema = TableSchema(
        "dashboard", {name: column_types[name] for name in DAILY_COLUMNS}
    )
    return CsvExport(spark, path).read(table_schema.schema)


def run_daily_refresh(
    warehouse: Warehouse,
    run_date: dt.date,
    daily_run_ts: dt.datetime,
    retry_run_ts: dt.datetime,
    path: str | None = None,
) -> bool:
    """Run the daily and retry jobs, publishing after each. Return whether daily was healthy."""
    warehouse = warehouse.for_one_job()
    is_healthy = run_daily(warehouse, run_date, daily_run_ts).healthy
    export_dashboard(warehouse, path)
    run_retry(warehouse, run_date, retry_run_ts)
    export_dashboard(warehouse, path)
    return is_healthy


def freeze_universe(
    warehouse: Warehouse, snapshot_date: dt.date, count: int
) -> DataFrame:
    """Export the largest assets on ``snapshot_date`` as a universe file.

    Returns the largest assets for every listing date, to show how they drift from the snapshot.
    """
    top_assets = checkpoint(
        listing.largest(listing.parse_listings(warehouse.pages.read()), count)
    )
    snapshot = top_assets.filter(F.col("listing_date") == snapshot_date)
    universe = snapshot.select(*IDENTITY, F.col("cap_rank").alias(FROZEN_RANK))
    if universe.isEmpty():
        log.error("no listing landed on %s, so no universe was exported", snapshot_date)
    else:
        warehouse.export("universe").replace(universe.sortWithinPartitions(FROZEN_RANK))
    return top_assets
