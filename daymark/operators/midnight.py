"""Resample irregular time series by selecting the sample nearest to each UTC midnight.

Only a day's first and last sample can be nearest to any midnight. They are selected by aggregation,
so even an asset with a third of all samples is reduced map-side before the shuffle, and subsequent
windows see one row per asset and day.

Samples have ``id`` and ``timestamp_ms``. Ties on distance are broken by the earlier timestamp, then
by the lowest value of ``tiebreak_col``. Results contain ``id``, ``date``, ``timestamp_ms``,
``distance_ms`` and the selected sample's other columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns
from daymark.functions.times import date_of_ms, dates_within_half_day, midnight_distance
from daymark.operators.dedupe import first_per_key
from daymark.schemas import KEY


def nearest_for_date_range(
    samples: DataFrame, tiebreak_col: str, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return each asset's nearest sample, at any distance, for each date in the inclusive range."""
    # Each sampled day covers the midnights since the previous sampled day. The asset's
    # final sampled day also covers all later midnights.
    start = F.greatest(
        F.date_add(date_of_ms("previous.timestamp_ms"), 1), F.lit(start_date)
    )
    stop = F.least(F.when(~F.col("final"), F.col("day")), F.lit(end_date))
    dates = F.explode(F.when(start <= stop, F.sequence(start, stop)))
    candidates = _get_day_boundary_samples(samples, tiebreak_col).withColumn(
        "date", dates
    )
    return _flatten_sample(
        candidates,
        F.when(F.expr("date > day"), F.col("closing")).otherwise(_pick_nearer_sample()),
    )


def nearest_for_sampled_dates(samples: DataFrame, tiebreak_col: str) -> DataFrame:
    """Return each asset's nearest sample per sampled date. It may come from the previous day."""
    return _flatten_sample(
        _get_day_boundary_samples(samples, tiebreak_col).withColumnRenamed(
            "day", "date"
        ),
        _pick_nearer_sample(),
    )


def nearest_within_half_day(samples: DataFrame, tiebreak_col: str) -> DataFrame:
    """Return the nearest sample for each midnight that has one at most 12 hours away."""
    candidates = samples.withColumn(
        "date", F.explode(dates_within_half_day("timestamp_ms"))
    )
    return nearest_per_date(candidates, tiebreak_col)


def nearest_per_date(candidates: DataFrame, tiebreak_col: str) -> DataFrame:
    """Return each asset's nearest sample among those already assigned to each ``date``."""
    with_distance = candidates.withColumn(
        "distance_ms", midnight_distance("timestamp_ms", "date")
    )
    return first_per_key(
        with_distance, KEY, ["distance_ms", "timestamp_ms", tiebreak_col]
    )


def _get_day_boundary_samples(samples: DataFrame, tiebreak_col: str) -> DataFrame:
    sample = F.struct(*(name for name in samples.columns if name != "id"))
    timestamp = F.col("timestamp_ms")
    boundary_samples = samples.groupBy("id", date_of_ms(timestamp).alias("day")).agg(
        F.min_by(sample, F.struct(timestamp, tiebreak_col)).alias("opening"),
        F.min_by(sample, F.struct(-timestamp, tiebreak_col)).alias("closing"),
    )
    day_window = Window.partitionBy("id").orderBy("day")
    return boundary_samples.select(
        "*",
        *alias_columns(
            previous=F.lag("closing").over(day_window),
            final=F.lead("day").over(day_window).isNull(),
        ),
    )


def _pick_nearer_sample() -> Column:
    distance_before = midnight_distance("previous.timestamp_ms", "date")
    distance_after = midnight_distance("opening.timestamp_ms", "date")
    return F.when(distance_before <= distance_after, F.col("previous")).otherwise(
        F.col("opening")
    )


def _flatten_sample(df: DataFrame, sample: Column) -> DataFrame:
    return (
        df.select(*KEY, sample.alias("sample"))
        .select(*KEY, "sample.*")
        .withColumn("distance_ms", midnight_distance("timestamp_ms", "date"))
    )
