"""Jobs that rewrite a whole table. Readers see the previous data until the write completes."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.numbers import finite_columns
from daymark.jobs.intake import ORIGINAL_IF_INVALID, quarantine_payloads
from daymark.operators.distribution import repartition_for_decoding
from daymark.plans import maintenance as plan
from daymark.schemas import MEASURES, RETURNS
from daymark.session import checkpoint
from daymark.sources import charts, series
from daymark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rebuild:
    """The rebuilt daily rows, and whether they were ``written`` to the daily table."""

    rows: DataFrame
    written: bool


def compact_daily(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the daily table by key, recording each key's original row count in ``copies``."""
    daily = warehouse.daily.read_whole().drop("copies")
    return warehouse.daily.replace(plan.current_rows(daily, copies="copies"))


def restate_returns(warehouse: Warehouse) -> DataFrame:
    """Recompute returns whose base price arrived late or was revised, and return the corrections.

    The table is rewritten only if at least one correction has not been applied yet.
    """
    daily = warehouse.daily.read_whole()
    corrections = checkpoint(plan.find_stale_returns(daily))
    pending_corrections = corrections.filter("NOT applied")
    if not pending_corrections.isEmpty():
        warehouse.daily.replace(
            plan.apply_return_corrections(daily, pending_corrections)
        )
    return corrections.drop("row_id", "applied")


def seed_daily_from_history(warehouse: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Overwrite the daily table with the backfilled history as a baseline for the daily job."""
    rows = plan.build_daily_from_history(warehouse.history.read(), run_ts)
    return warehouse.daily.replace(rows).drop("row_id")


def rebuild_daily(warehouse: Warehouse, run_ts: dt.datetime) -> Rebuild:
    """Rebuild the daily table from all landed responses, quarantining invalid ones.

    If no tracked asset has a usable response, the existing table is left unchanged.
    """
    assets = warehouse.tracked_assets()
    decoded = charts.decode(
        repartition_for_decoding(warehouse.payloads.read(), "payload_id")
    )
    samples = series.first_samples().alias("samples")
    responses = checkpoint(
        decoded.select(
            "id", *charts.LANDING_ORDER, "verdict", samples, F.expr(ORIGINAL_IF_INVALID)
        )
    )
    quarantine_payloads(warehouse, responses)
    rows = plan.build_daily_from_responses(assets, responses, run_ts)
    if responses.filter("verdict = 'ok'").join(assets, "id", "left_semi").isEmpty():
        log.error("rebuild: no response is usable, so the daily table was not replaced")
        return Rebuild(rows, written=False)
    return Rebuild(warehouse.daily.replace(rows).drop("row_id"), written=True)


def consolidate_payloads(warehouse: Warehouse) -> DataFrame:
    """Merge all overlapping responses and write one sample series per asset."""
    samples = plan.consolidated_samples(
        repartition_for_decoding(warehouse.payloads.read(), "payload_id")
    )
    return warehouse.output("consolidated_samples").replace(samples)


def archive_prices(warehouse: Warehouse) -> DataFrame:
    """Archive the union of the history and daily tables, keeping all rows and columns of both."""
    history = warehouse.history.read_whole().withColumn("source", F.lit("history"))
    daily = warehouse.daily.read_whole().withColumn("source", F.lit("daily"))
    combined = history.unionByName(daily, allowMissingColumns=True)
    cleaned = combined.withColumns(finite_columns(*MEASURES, *RETURNS))
    return warehouse.output("price_archive").replace(cleaned)
