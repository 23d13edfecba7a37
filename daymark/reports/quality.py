"""Data quality reports on the completeness, timeliness and plausibility of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, sql, explode_variants
from daymark.functions.numbers import finite, pct_change, positive
from daymark.functions.times import utc_date
from daymark.operators import midnight, queue
from daymark.operators.calendar import current_measures, with_offset_closes
from daymark.operators.row_offsets import BLOCK_ROWS, apply_series_window
from daymark.schemas import HORIZONS, KEY


def _get_known_keys(daily: DataFrame, retry_queue: DataFrame) -> DataFrame:
    """Return every stored or queued key with its ``stored`` row count."""
    all_keys = daily.selectExpr(*KEY, "1 AS stored").union(
        retry_queue.selectExpr(*KEY, "0 AS stored")
    )
    return all_keys.groupBy(*KEY).agg(F.sum("stored").alias("stored"))


def compute_coverage(
    universe: DataFrame,
    daily: DataFrame,
    retry_queue: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Count each tracked asset's expected days that are stored, queued, or neither."""
    is_expected = F.col("date").between(start_date, end_date)
    asset_coverage = (
        _get_known_keys(daily, retry_queue)
        .withColumn("expected", is_expected)
        .groupBy("id")
        .agg(
            *sql(
                stored_days="count_if(expected AND stored > 0)",
                queued_days="count_if(expected AND stored = 0)",
                first_date="min(date) FILTER (WHERE stored > 0)",
                last_date="max(date) FILTER (WHERE stored > 0)",
                surplus_rows="sum(greatest(stored - 1, 0))",
            )
        )
    )
    expected_days = (end_date - start_date).days + 1
    return (
        universe.select("id")
        .join(asset_coverage, "id", "left")
        .fillna(0)
        .withColumn(
            "lost_days", expected_days - F.col("stored_days") - F.col("queued_days")
        )
        .select(
            "id",
            "stored_days",
            "queued_days",
            "lost_days",
            "first_date",
            "last_date",
            "surplus_rows",
        )
    )


def find_gaps(daily: DataFrame, retry_queue: DataFrame, today: dt.date) -> DataFrame:
    """Find ranges of missing dates between each asset's first stored date and ``today``.

    Each queued date is assigned to the gap after the preceding stored date, which avoids a range
    join. ``unreachable_days`` counts dates beyond the maximum lookback of a retry request.
    """
    date_window = Window.partitionBy("id").orderBy("date")
    anchor_window = Window.partitionBy("id").orderBy("anchor")
    lookback_cutoff = today - dt.timedelta(days=queue.MAX_LOOKBACK_DAYS)
    return (
        _get_known_keys(daily, retry_queue)
        .filter(F.col("date") <= today)
        .withColumn(
            "anchor", F.max(F.expr("IF(stored > 0, date, NULL)")).over(date_window)
        )
        .filter("anchor IS NOT NULL")
        .groupBy("id", "anchor")
        .agg(*sql(queued_days="int(count_if(stored = 0))"))
        .withColumn("gap_start", F.date_add("anchor", 1))
        .withColumn(
            "gap_end",
            F.nvl(F.date_sub(F.lead("anchor").over(anchor_window), 1), F.lit(today)),
        )
        .withColumn("gap_days", F.datediff("gap_end", "anchor"))
        .filter("gap_days > 0")
        .selectExpr(
            "id",
            "gap_start",
            "gap_end",
            "gap_days",
            "queued_days",
            f"greatest(0, least(gap_days, datediff('{lookback_cutoff}', gap_start))) AS unreachable_days",
        )
    )


def compute_queue_aging(
    retry_queue: DataFrame, daily: DataFrame, today: dt.date
) -> DataFrame:
    """Summarize the retry backlog per missing date: pending assets, attempts and age."""
    return (
        queue.get_pending_keys(retry_queue, daily)
        .groupBy("date", F.datediff(F.lit(today), "date").alias("age_days"))
        .agg(
            *sql(
                pending="count(*)",
                in_error="count_if(status = 'error')",
                total_attempts="sum(coalesce(attempts, 0))",
                max_attempts="max(coalesce(attempts, 0))",
                waiting_since="min(first_seen_utc)",
            )
        )
    )


def compute_fill_latency(daily: DataFrame) -> DataFrame:
    """Summarize, per date, the delay in days until each key's first write to the daily table."""
    delay_days = F.datediff(utc_date(F.min("last_run_utc")), "date")
    return (
        daily.groupBy(*KEY)
        .agg(delay_days.alias("delay"))
        .groupBy("date")
        .agg(
            *sql(
                assets="count(*)",
                same_day="count_if(delay <= 0)",
                within_week="count_if(delay BETWEEN 1 AND 7)",
                later="count_if(delay > 7)",
                unstamped="count_if(delay IS NULL)",
                mean_delay_days="avg(delay)",
                max_delay_days="max(delay)",
            )
        )
    )


def find_price_revisions(daily: DataFrame) -> DataFrame:
    """Compute the change from first to last price for each key written more than once."""
    price = finite("current_price")
    revision_aggs = alias_columns(
        copies=F.count("*"),
        first_price=F.min_by(price, "row_id"),
        last_price=F.max_by(price, "row_id"),
    )
    duplicate_keys = daily.groupBy(*KEY).agg(*revision_aggs).filter("copies > 1")
    return duplicate_keys.withColumn(
        "revision_pct", pct_change("last_price", "first_price")
    )


def reconcile_prices(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare stored midnight prices with the feed wherever it has a sample within 12 hours."""
    samples = feed.select(
        "id", "timestamp_ms", "sample_id", finite("price").alias("feed_price")
    )
    stored_prices = current_measures(daily, "current_price")
    return stored_prices.join(
        midnight.nearest_within_half_day(samples, "sample_id"), KEY
    ).select(
        *KEY,
        F.col("current_price").alias("stored_price"),
        "feed_price",
        "distance_ms",
        pct_change("current_price", "feed_price").alias("difference_pct"),
    )


def suspect_prices(daily: DataFrame) -> DataFrame:
    """Return current prices that would distort returns, each with the first matching reason.

    A spike is at least twice, or at most half, both the previous and next day's close. A price is
    frozen from the third consecutive day with an identical close.
    """
    prices = current_measures(daily, "current_price").withColumn(
        "close", positive("current_price")
    )
    reason = """CASE WHEN current_price IS NULL THEN 'missing'
                     WHEN current_price <= 0 THEN 'not_positive'
                     WHEN close >= 2 * before_1 AND close >= 2 * after_1 THEN 'spike'
                     WHEN 2 * close <= before_1 AND 2 * close <= after_1 THEN 'spike'
                     WHEN close = before_1 AND close = before_2 THEN 'frozen' END AS reason"""
    return (
        with_offset_closes(prices, before=[1, 2], after=[1])
        .selectExpr(*KEY, reason, "current_price")
        .filter("reason IS NOT NULL")
    )


def offset_audit(history: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Count, per asset and horizon, the n-row returns that do not span n calendar days."""

    def with_spans(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                f"span_{n}": F.datediff("day", F.lag("day", n).over(window))
                for n in HORIZONS
            }
        )

    timestamps = history.select(
        "id", "row_id", "timestamp_utc", utc_date("timestamp_utc").alias("day")
    )
    return (
        apply_series_window(timestamps, with_spans, block_rows=block_rows)
        .select(
            "id",
            explode_variants(
                {"horizon": F.lit(n), "span": f"span_{n}"} for n in HORIZONS
            ),
        )
        .groupBy("id", "horizon")
        .agg(
            *sql(
                compared="count(span)",
                too_short="count_if(span < horizon)",
                too_long="count_if(span > horizon)",
                longest_span_days="max(span)",
            )
        )
    )
