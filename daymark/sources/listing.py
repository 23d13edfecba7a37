"""Decode landed pages of the market listing.

A page is valid (``sound``) if the request succeeded and its body is a JSON array of objects. Pages
are fetched sequentially while rankings change, so an asset can appear on several pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.numbers import finite
from daymark.functions.text import parse_json
from daymark.functions.times import in_date_range, utc_date
from daymark.operators.dedupe import last_per_key
from daymark.operators.distribution import with_computed
from daymark.operators.ranking import top_n_per_group
from daymark.schemas import IDENTITY

_PAGE_SCHEMA = """ARRAY<STRUCT<
    id: STRING, symbol: STRING, name: STRING, market_cap_rank: INT, market_cap: DOUBLE>>"""


def decode(pages: DataFrame) -> DataFrame:
    """Add each page's parsed ``objects`` and its validity flag, ``sound``."""
    objects = F.when(F.isnull("error"), parse_json(F.col("body"), _PAGE_SCHEMA))
    is_valid = F.expr("coalesce(forall(objects, object -> object IS NOT NULL), false)")
    return with_computed(pages, objects=objects).withColumn("sound", is_valid)


def entries(decoded_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per object with an id; ``entry_no`` is its 1-based position."""
    return (
        decoded_pages.filter("sound")
        .select("page_id", "fetched_at", F.posexplode("objects"))
        .selectExpr("page_id", "pos + 1 AS entry_no", "fetched_at", "col.*")
        .filter("id IS NOT NULL")
        .withColumn("market_cap", finite("market_cap"))
    )


def parse_listings(pages: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Return one entry per asset and ``listing_date``, from the latest valid page containing it.

    If ``day`` is given, only pages fetched on that UTC day are decoded.
    """
    if day:
        pages = pages.filter(in_date_range("fetched_at", day, day))
    dated_entries = entries(decode(pages)).withColumn(
        "listing_date", utc_date("fetched_at")
    )
    recency_order = ["fetched_at", "page_id", -F.col("entry_no")]
    return last_per_key(dated_entries, ["listing_date", "id"], recency_order).select(
        "listing_date", *IDENTITY, "market_cap", "market_cap_rank"
    )


def market_cap_order() -> list[Column]:
    """Return sort keys for descending market cap. The provider's rank is too often stale to use."""
    return [F.desc_nulls_last("market_cap"), F.asc("id")]


def largest(listings: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` assets by market cap for each listing date, with their ``cap_rank``."""
    return top_n_per_group(
        listings, ["listing_date"], market_cap_order(), top_n, "cap_rank"
    ).select("listing_date", "cap_rank", *IDENTITY, "market_cap", "market_cap_rank")


def filter_by_symbols(listings: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return entries that exactly match one of ``symbols``. Several assets can share a symbol."""
    return listings.join(
        symbols.select("symbol").distinct(), "symbol", "left_semi"
    ).select(*listings.columns)
