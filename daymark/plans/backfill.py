"""Backfill each asset's history from a single response."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.numbers import finite_columns
from daymark.operators.dedupe import first_per_key, exclude_keys
from daymark.operators.row_offsets import with_row_returns
from daymark.schemas import FROZEN_RANK, HISTORY_COLUMNS, IDENTITY, MEASURES, RETURNS
from daymark.sources import charts, series

ASSET_COLUMNS = [*IDENTITY, "market_cap_rank"]


def get_ranked_universe(universe: DataFrame) -> DataFrame:
    """Return the tracked assets, using their frozen rank as ``market_cap_rank``."""
    return universe.select(*IDENTITY, F.col(FROZEN_RANK).alias("market_cap_rank"))


def find_symbols_without_history(universe: DataFrame, history: DataFrame) -> DataFrame:
    """Return the symbols of tracked assets that have no history rows."""
    return (
        exclude_keys(universe, history, ["id"])
        .filter("symbol IS NOT NULL")
        .select("symbol")
    )


def load(assets: DataFrame, payloads: DataFrame) -> DataFrame:
    """Parse each asset's latest backfill response to ``status``, ``rows``, ``error`` and ``ticks``.

    A well-formed response without samples is 'ok' with zero rows, since a new asset has no history.
    """
    responses = charts.get_latest_responses(
        charts.filter_by_job(payloads, "backfill"), "id"
    )
    return charts.decode(
        charts.join_responses(assets.select(*ASSET_COLUMNS), responses, ["id"])
    ).select(
        *ASSET_COLUMNS,
        F.expr("IF(sound, 'ok', 'error') AS status"),
        F.nvl(series.sample_count(), F.lit(0)).alias("rows"),
        F.expr("IF(sound, '', failure) AS error"),
        series.ticks().alias("ticks"),
    )


def summary(loaded: DataFrame) -> DataFrame:
    """Return the load status and row count for each asset."""
    return loaded.drop("ticks")


def build_history_rows(loaded: DataFrame) -> DataFrame:
    """Build one history row per sample, with its ``sample_no`` and row-offset returns.

    An asset's rows all come from one response, which bounds the window partition size. Responses
    are repartitioned before they are exploded to keep the shuffle small.
    """
    samples = series.explode_samples(loaded.repartition("id"), *ASSET_COLUMNS)
    prices = samples.withColumnRenamed("price", "current_price")
    asset_window = Window.partitionBy("id").orderBy("sample_no")
    return with_row_returns(prices, asset_window).select(*HISTORY_COLUMNS, "sample_no")


def merge(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new rows into the history, deduplicating by asset and timestamp.

    Keeps the first stored row, or the first new row if none is stored. Columns present on only one
    side are preserved. The merge is idempotent.
    """
    combined = history.unionByName(new_rows, allowMissingColumns=True)
    # Stored rows have a null sample_no, so they sort before all new rows.
    merged = first_per_key(combined, ["id", "timestamp_utc"], ["sample_no", "row_id"])
    return merged.drop("sample_no", "row_id").withColumns(
        finite_columns(*MEASURES, *RETURNS)
    )
