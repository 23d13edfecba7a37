"""Reports on asset symbols, names and ranks, and how they change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, sql
from daymark.operators.calendar import (
    count_assets,
    current_measures,
    value_at_day_offset,
    join_by_date,
)
from daymark.operators.dedupe import flag_keys, last_per_key
from daymark.operators.ranking import number_rows
from daymark.schemas import FROZEN_RANK, IDENTITY, KEY
from daymark.sources.listing import market_cap_order


def resolve_symbols(universe: DataFrame, listing: DataFrame) -> DataFrame:
    """Count each tracked symbol's matches in a listing and find the largest by market cap."""
    tracked_by_symbol = universe.filter("symbol IS NOT NULL").groupBy("symbol")
    sort_key = F.struct(F.isnull("market_cap"), -F.col("market_cap"), "id")
    matches = (
        flag_keys(listing, universe, ["id"], "tracked")
        .groupBy("symbol")
        .agg(
            *sql(matches="count(*)", untracked_matches="count_if(NOT tracked)"),
            F.min_by("id", sort_key).alias("largest_id"),
        )
    )
    return (
        tracked_by_symbol.agg(*sql(tracked_assets="count(*)"))
        .join(matches, "symbol", "left")
        .fillna(0)
    )


def compute_universe_drift(universe: DataFrame, listing: DataFrame) -> DataFrame:
    """Compare the frozen universe of N assets with the top N by market cap in one day's listing."""
    label = F.struct("symbol", "name")
    frozen = universe.select("id", *alias_columns(frozen_rank=FROZEN_RANK, was=label))
    ranked = number_rows(listing, [], market_cap_order(), "live_rank")
    live = ranked.select("id", "live_rank", label.alias("now"))
    in_top_n = F.col("live_rank") <= universe.count()
    movement = (
        F.when(F.isnull("was"), "entered")
        .when(F.isnull("now"), "unlisted")
        .when(in_top_n, "stayed")
        .otherwise("fell_out")
    )
    return (
        frozen.join(live, "id", "full")
        .filter(F.isnotnull("was") | in_top_n)
        .select(
            "id",
            movement.alias("movement"),
            "frozen_rank",
            "live_rank",
            *sql(renamed="was != now"),
        )
    )


def compute_market_cap_ranks(daily: DataFrame) -> DataFrame:
    """Compute market cap rank, market share and 7-day rank gain for each asset and date."""
    market_caps = current_measures(daily, "market_cap").filter("market_cap > 0")
    ranked = number_rows(
        market_caps,
        ["date"],
        market_cap_order(),
        "cap_rank",
        largest_group=count_assets(daily),
    )
    totals = market_caps.groupBy("date").agg(F.sum("market_cap").alias("total"))
    with_rank_gain = ranked.withColumn(
        "rank_gain_7d", value_at_day_offset("cap_rank", -7) - F.col("cap_rank")
    )
    return join_by_date(with_rank_gain, totals).selectExpr(
        *KEY,
        "market_cap",
        "cap_rank",
        "market_cap / total AS cap_share",
        "rank_gain_7d",
    )


def build_name_history(daily: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each asset's symbol and name. ``valid_to`` is exclusive."""
    date_window = Window.partitionBy("id").orderBy("date")
    version_window = Window.partitionBy("id").orderBy("version")
    label = F.struct("symbol", "name")
    return (
        last_per_key(daily.select(*IDENTITY, "date", "row_id"), KEY, ["row_id"])
        .filter("symbol IS NOT NULL AND name IS NOT NULL")
        .withColumn("changed", ~label.eqNullSafe(F.lag(label).over(date_window)))
        .withColumn("version", F.count_if("changed").over(date_window).cast("int"))
        .groupBy("id", "version", "symbol", "name")
        .agg(*sql(valid_from="min(date)", stored_days="count(*)"))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select(
            "id", "version", "symbol", "name", "valid_from", "valid_to", "stored_days"
        )
    )
