"""Reports on the raw sample feed, which can be heavily skewed toward a single asset."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, sql
from daymark.functions.numbers import finite_columns, positive
from daymark.functions.times import DAY_MS, HOUR_MS, date_of_ms, utc_date
from daymark.operators import midnight
from daymark.operators.dedupe import last_per_key
from daymark.schemas import KEY, SAMPLE_MEASURES

# 2**15 HyperLogLog registers estimate distinct counts to within about 0.6 percent.
SKETCH_BITS = 15
# The relative rank error of percentile_approx is at most 1 / accuracy.
DELAY_ACCURACY = 2000


def get_midnight_samples(
    feed: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return each asset's first-delivered sample nearest to each midnight in a date range."""
    samples = feed.select("id", "timestamp_ms", "sample_id", *SAMPLE_MEASURES)
    return (
        midnight.nearest_for_date_range(samples, "sample_id", start_date, end_date)
        .select(*KEY, "timestamp_ms", "distance_ms", *SAMPLE_MEASURES)
        .withColumns(finite_columns(*SAMPLE_MEASURES))
    )


def get_latest_quotes(universe: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the first delivery of each tracked asset's latest sample, or nulls if it has none."""
    samples = feed.select("id", "timestamp_ms", "sample_id", *SAMPLE_MEASURES)
    latest_samples = last_per_key(
        samples, ["id"], ["timestamp_ms", F.bitwise_not("sample_id")]
    )
    quotes = latest_samples.drop("sample_id").withColumns(
        finite_columns(*SAMPLE_MEASURES)
    )
    return universe.join(quotes, "id", "left")


def build_daily_bars(feed: DataFrame) -> DataFrame:
    """Build OHLC bars with realized volatility per asset and UTC day.

    Samples are deduplicated by asset and timestamp, keeping the first delivery. To handle skew,
    they are aggregated by hour and then by day, so no task has to sort more than an hour of the
    largest asset's samples.
    """
    first_price = positive(F.min_by("price", "sample_id")).alias("price")
    ohlc_exprs = {
        f"{field}_price": "price" for field in ("open", "high", "low", "close")
    }
    sample_bars = (
        feed.groupBy("id", "timestamp_ms")
        .agg(first_price)
        .filter("price IS NOT NULL")
        .withColumn("hour", _hour_bucket())
        .repartition("id", "hour")
        .select(
            "id",
            "hour",
            "timestamp_ms",
            *sql(samples="1", squares="double(NULL)", **ohlc_exprs),
        )
    )
    hourly_bars = _merge_bars(sample_bars, period="hour", order="timestamp_ms")
    hourly_with_date = hourly_bars.withColumn(
        "date", date_of_ms(F.col("hour") * HOUR_MS)
    )
    daily_bars = _merge_bars(hourly_with_date, period="date", order="hour")
    return daily_bars.withColumn("realized_volatility", F.sqrt("squares")).drop(
        "squares"
    )


def _hour_bucket() -> Column:
    return F.floor(F.col("timestamp_ms") / HOUR_MS)


def _merge_bars(bars: DataFrame, period: str, order: str) -> DataFrame:
    """Roll up bars by ``period``, adding squared log returns from each close to the next open."""
    previous_close = F.lag("close_price").over(
        Window.partitionBy("id", period).orderBy(order)
    )
    return (
        bars.withColumn("step", F.log(F.col("open_price") / previous_close))
        .groupBy("id", period)
        .agg(
            *sql(
                samples="sum(samples)",
                open_price=f"min_by(open_price, {order})",
                high_price="max(high_price)",
                low_price="min(low_price)",
                close_price=f"max_by(close_price, {order})",
                squares="sum(coalesce(squares + step * step, squares, step * step))",
            )
        )
    )


def find_outages(feed: DataFrame) -> DataFrame:
    """Find gaps of more than a day following any of an asset's samples.

    An ongoing outage is measured up to the feed's latest ``received_at`` and has a null
    ``resumed_utc``. ``usual_hours`` is the asset's mean sampling interval excluding that gap, which
    distinguishes an outage from a sparse feed; it is null if there are no other intervals. Such a
    gap starts at a day's last sample and ends at a day's first, so only those need sorting.
    """
    last_received_ms = feed.agg(F.unix_millis(F.max("received_at"))).first()[0]
    asset_window = Window.partitionBy("id")
    daily_bounds = (
        feed.select("id", "timestamp_ms")
        .distinct()
        .groupBy("id", date_of_ms("timestamp_ms").alias("day"))
        .agg(
            *sql(
                first="min(timestamp_ms)", stopped="max(timestamp_ms)", times="count(*)"
            )
        )
    )
    window_cols = alias_columns(
        resumed=F.lead("first").over(asset_window.orderBy("day")),
        span=F.max("stopped").over(asset_window) - F.min("first").over(asset_window),
        spacings=F.sum("times").over(asset_window) - 1,
    )
    mean_interval_ms = """IF(resumed IS NULL, try_divide(span, spacings),
                                    try_divide(span - silence, spacings - 1))"""
    return (
        daily_bounds.select("id", "stopped", *window_cols)
        .withColumn(
            "silence", F.coalesce("resumed", F.lit(last_received_ms)) - F.col("stopped")
        )
        .filter(f"silence > {DAY_MS}")
        .select(
            "id",
            *sql(
                stopped_utc="timestamp_millis(stopped)",
                resumed_utc="timestamp_millis(resumed)",
                silent_hours=f"silence / {HOUR_MS}",
                usual_hours=f"{mean_interval_ms} / {HOUR_MS}",
            ),
        )
    )


def find_misquotes(
    feed: DataFrame, max_ratio: float = 3.0, min_samples: int = 3
) -> DataFrame:
    """Find samples whose quoted and implied prices differ by a factor above ``max_ratio``.

    The implied price is the sample's market cap divided by the asset's approximate median supply
    for the day. Supply (market cap / price) is nearly constant within a day even when the price
    moves, so this distinguishes a decimal point error from a real crash, which price alone cannot.
    """
    first_values = (
        F.min_by(positive(name), "sample_id").alias(name)
        for name in ("price", "market_cap")
    )
    samples = (
        feed.groupBy("id", "timestamp_ms")
        .agg(*first_values)
        .dropna()
        .withColumns({"date": date_of_ms("timestamp_ms"), "hour": _hour_bucket()})
    )
    median_supply = "percentile_approx(market_cap / price, 0.5)"
    # Join the daily median back on (id, hour) to spread a skewed asset's day across partitions.
    supply_by_hour = (
        samples.groupBy(*KEY)
        .agg(*sql(samples="count(*)", supply=median_supply, hours="collect_set(hour)"))
        .filter(F.col("samples") >= min_samples)
        .selectExpr("id", "supply", "explode(hours) AS hour")
    )
    return (
        samples.join(supply_by_hour, ["id", "hour"])
        .selectExpr(
            "id", "timestamp_ms", "price", "market_cap / supply AS implied_price"
        )
        .filter(
            f"price > {max_ratio}D * implied_price OR implied_price > {max_ratio}D * price"
        )
    )


def delay_ms() -> Column:
    """Return the delay from event time to receipt in ms. Clock skew can make it negative."""
    return F.unix_millis("received_at") - F.col("timestamp_ms")


def profile_arrivals(feed: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct assets, samples and delay per received date."""

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    delay_quantiles = F.percentile_approx(delay_ms(), [0.5, 0.99], DELAY_ACCURACY)
    return feed.groupBy(utc_date("received_at").alias("received_date")).agg(
        *alias_columns(
            deliveries=F.count("*"),
            assets=approx_distinct("id"),
            samples=approx_distinct("id", "timestamp_ms"),
            delay_p50_ms=delay_quantiles[0],
            delay_p99_ms=delay_quantiles[1],
        )
    )
