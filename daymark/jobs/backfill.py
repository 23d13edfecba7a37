"""Backfill jobs: fully reload the history table, or merge selected assets into it."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from daymark.operators.distribution import prefilter_by_keys
from daymark.plans import backfill as plan
from daymark.session import checkpoint
from daymark.sources import listing
from daymark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# How many of the largest listed assets to include in an initial load and in a symbol lookup.
DEFAULT_TOP_ASSETS = 50
SYMBOL_SEARCH_DEPTH = 100


@dataclass(frozen=True)
class BackfillRun:
    """The resulting history and per-asset status. ``written`` is False if no asset loaded."""

    history: DataFrame
    summary: DataFrame
    written: bool


def backfill_largest(
    warehouse: Warehouse, listing_date: dt.date, count: int = DEFAULT_TOP_ASSETS
) -> BackfillRun:
    """Overwrite the history table with a backfill of the largest assets on ``listing_date``."""
    assets = listing.largest(
        listing.parse_listings(warehouse.pages.read(), listing_date), count
    )
    loaded = _load_listed_assets(warehouse, assets, count)
    return _write_history(
        warehouse, loaded, plan.build_history_rows(loaded).drop("sample_no")
    )


def backfill_universe(warehouse: Warehouse) -> BackfillRun:
    """Overwrite the history table with a backfill of all tracked assets."""
    assets = plan.get_ranked_universe(warehouse.tracked_assets())
    loaded = checkpoint(plan.load(assets, warehouse.payloads.read()))
    return _write_history(
        warehouse, loaded, plan.build_history_rows(loaded).drop("sample_no")
    )


def backfill_symbols(
    warehouse: Warehouse,
    listing_date: dt.date,
    symbols: Iterable[str] | None = None,
    search_depth: int = SYMBOL_SEARCH_DEPTH,
) -> BackfillRun:
    """Look up ``symbols`` among the ``search_depth`` largest assets and merge in their history.

    ``symbols`` defaults to those of tracked assets with no history. The history table must exist.
    Existing rows take precedence over new ones, and extra columns are preserved.
    """
    history = warehouse.history.read_whole()
    if symbols is None:
        symbols_df = plan.find_symbols_without_history(
            warehouse.tracked_assets(), history
        )
    else:
        symbols_df = warehouse.spark.createDataFrame(
            [(s,) for s in symbols], "symbol STRING"
        )
    top_assets = listing.largest(
        listing.parse_listings(warehouse.pages.read(), listing_date), search_depth
    )
    loaded = _load_listed_assets(
        warehouse, listing.filter_by_symbols(top_assets, symbols_df), search_depth
    )
    return _write_history(
        warehouse, loaded, plan.merge(history, plan.build_history_rows(loaded))
    )


def summarize_universe(warehouse: Warehouse) -> DataFrame:
    """Dry-run a universe backfill: export the per-asset summary without writing any history."""
    assets = plan.get_ranked_universe(warehouse.tracked_assets())
    summary = checkpoint(plan.summary(plan.load(assets, warehouse.payloads.read())))
    warehouse.export("backfill_summary").replace(summary)
    return summary


def _load_listed_assets(
    warehouse: Warehouse, assets: DataFrame, max_assets: int
) -> DataFrame:
    assets = checkpoint(assets)
    return checkpoint(
        plan.load(
            assets,
            prefilter_by_keys(warehouse.payloads.read(), assets, ["id"], max_assets),
        )
    )


def _write_history(
    warehouse: Warehouse, loaded: DataFrame, history: DataFrame
) -> BackfillRun:
    summary = plan.summary(loaded)
    if summary.filter("status = 'ok'").isEmpty():
        log.error("backfill: no asset could be loaded, so nothing was written")
        return BackfillRun(history, summary, written=False)
    stored_history = warehouse.history.replace(history).drop("row_id")
    log.info(
        "backfill: summary in %s", warehouse.export("backfill_summary").replace(summary)
    )
    return BackfillRun(stored_history, summary, written=True)
