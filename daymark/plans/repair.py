"""Fill gaps in the daily table from any ingested data, whether or not they are queued for retry."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns
from daymark.functions.numbers import finite
from daymark.functions.times import dates_within_half_day
from daymark.operators import midnight
from daymark.operators.distribution import prefilter_by_keys, repartition_for_decoding
from daymark.schemas import IDENTITY, KEY, SAMPLE_MEASURES
from daymark.sources import charts, series

# Sample sources in priority order, used to break ties between equal timestamps.
SOURCES = ["payload", "history", "feed"]


def find_missing_days(
    assets: DataFrame, daily: DataFrame, end_date: dt.date
) -> DataFrame:
    """Find each tracked asset's missing dates, from its first stored date through ``end_date``."""
    stored = daily.filter(F.col("date") <= end_date).groupBy("id")
    stored = stored.agg(F.collect_set("date").alias("dates"))
    expected = F.sequence(F.array_min("dates"), F.lit(end_date))
    missing = F.explode(F.array_except(expected, "dates")).alias("date")
    return assets.join(stored, "id").select(*IDENTITY, missing)


def select_fill_samples(
    gaps: DataFrame, payloads: DataFrame, history: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add the ``sample`` nearest to midnight, within 12 hours, and its ``source`` to each gap.

    ``gaps`` is read several times, so it should be checkpointed.
    """
    gap_count = gaps.count()
    responses = charts.decode(
        prefilter_by_keys(
            repartition_for_decoding(payloads, "payload_id"), gaps, ["id"], gap_count
        )
    )
    history = history.withColumn("timestamp_ms", F.unix_millis("timestamp_utc"))
    newest_first = [-F.unix_micros("fetched_at"), F.bitwise_not("payload_id")]
    candidates = [
        (
            responses.select(
                "id", *charts.LANDING_ORDER, F.inline(series.first_samples())
            ),
            *newest_first,
        ),
        (
            history.withColumnRenamed("current_price", "price"),
            F.col("row_id"),
            F.lit(0),
        ),
        (feed, F.col("sample_id"), F.lit(0)),
    ]
    samples = reduce(
        DataFrame.union,
        (_build_candidates(rank, *source) for rank, source in enumerate(candidates)),
    )
    nearest = midnight.nearest_per_date(
        prefilter_by_keys(samples, gaps, KEY, gap_count), "preference"
    )
    fill_cols = alias_columns(
        source=F.lit(SOURCES)[F.col("preference.rank")],
        sample=F.struct("distance_ms", *SAMPLE_MEASURES),
    )
    return gaps.join(nearest.select(*KEY, *fill_cols), KEY, "left")


def _build_candidates(
    rank: int, samples: DataFrame, sort_key: Column, tiebreaker: Column
) -> DataFrame:
    return samples.select(
        "id",
        "timestamp_ms",
        *(finite(name).alias(name) for name in SAMPLE_MEASURES),
        F.struct(
            *alias_columns(rank=F.lit(rank), first=sort_key, second=tiebreaker)
        ).alias("preference"),
        F.explode(dates_within_half_day("timestamp_ms")).alias("date"),
    )
