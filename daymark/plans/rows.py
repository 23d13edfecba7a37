"""Convert selected samples to rows of the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daymark.operators.calendar import with_returns_against
from daymark.schemas import DAILY_COLUMNS, IDENTITY

SAMPLE_AS_MEASURES = [
    "sample.price AS current_price",
    "sample.market_cap AS market_cap",
    "sample.total_volume AS total_volume",
]


def build_filled_rows(outcomes: DataFrame, *keep: str) -> DataFrame:
    """Build a row for each key with a ``sample``, using the key's date rather than the sample's."""
    return outcomes.filter("sample IS NOT NULL").selectExpr(
        *IDENTITY, "date", *SAMPLE_AS_MEASURES, "last_run_utc", *keep
    )


def daily_rows(outcomes: DataFrame, daily: DataFrame, *keep: str) -> DataFrame:
    """Build the rows to append for keys with a ``sample``, computing returns against ``daily``."""
    return with_returns_against(build_filled_rows(outcomes, *keep), daily).select(
        *DAILY_COLUMNS, *keep
    )
