"""Per-asset volatility and its stability over time. Volatilities are in percent per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, sql
from daymark.functions.numbers import pct_change
from daymark.functions.statistics import pearson
from daymark.operators import kmeans
from daymark.operators.calendar import (
    asset_day_window,
    get_valid_closes,
    count_assets,
    daily_returns,
    previous_month_value,
    with_offset_closes,
)
from daymark.operators.ranking import number_rows, with_average_rank
from daymark.research.market import REGIME_DAYS, with_regime
from daymark.schemas import KEY
from daymark.session import checkpoint

WINDOW_DAYS = 30
MIN_WINDOW_RETURNS = 20
MIN_WINDOWS = 30
MIN_MONTH_RETURNS = 10
MIN_MONTHS = 3


def rolling(daily: DataFrame) -> DataFrame:
    """Compute the standard deviation of each asset's daily returns over the last 30 calendar days."""
    window = asset_day_window(1 - WINDOW_DAYS, 0)
    count = F.count("*").over(window)
    stddev = F.stddev_samp("return_pct").over(window)
    rolling_columns = alias_columns(
        window_returns=count.cast("int"),
        volatility=F.when(count >= MIN_WINDOW_RETURNS, stddev),
    )
    return daily_returns(daily).select(*KEY, "return_pct", *rolling_columns)


def rank_by_consistency(daily: DataFrame) -> DataFrame:
    """Rank assets by the coefficient of variation of their rolling volatility, lowest first."""
    assets = (
        rolling(daily)
        .groupBy("id")
        .agg(
            *sql(
                windows="count(volatility)",
                mean_volatility="avg(volatility)",
                variation="try_divide(stddev_samp(volatility), avg(volatility))",
            )
        )
        .filter(f"windows >= {MIN_WINDOWS} AND mean_volatility > 0")
    )
    assets = checkpoint(assets)
    order_by = ["variation", "id"]
    return number_rows(
        assets, [], order_by, "consistency_rank", largest_group=assets.count()
    )


def compute_monthly_volatility(daily: DataFrame) -> DataFrame:
    """Compute each asset's volatility for every calendar month with enough daily returns."""
    return (
        daily_returns(daily)
        .groupBy("id", F.trunc("date", "month").alias("month_start"))
        .agg(*sql(returns="count(*)", volatility="stddev_samp(return_pct)"))
        .filter(F.col("returns") >= MIN_MONTH_RETURNS)
        .drop("returns")
    )


def compute_rank_stability(daily: DataFrame) -> DataFrame:
    """Compute the month-over-month Spearman correlation of asset volatilities."""
    month_key = ["month_start"]
    pairs = checkpoint(
        compute_monthly_volatility(daily)
        .withColumn("previous", previous_month_value("volatility"))
        .dropna()
    )
    num_assets = count_assets(pairs)
    ranked = with_average_rank(
        pairs, month_key, "previous", "previous_rank", num_assets
    )
    ranked = with_average_rank(ranked, month_key, "volatility", "rank", num_assets)
    numbered = number_rows(
        ranked, month_key, ["volatility", "id"], "position", "n", num_assets
    )
    return (
        numbered.groupBy(*month_key)
        .agg(
            *alias_columns(
                assets=F.count("*"), rank_correlation=pearson("previous_rank", "rank")
            ),
            *sql(
                median_volatility="avg(volatility) FILTER (WHERE abs(2 * position - n - 1) <= 1)"
            ),
        )
        .filter("assets >= 3")
    )


def compute_volatility_by_regime(daily: DataFrame) -> DataFrame:
    """Compute each asset's volatility separately for bull and bear market days."""
    shifted = with_regime(
        with_offset_closes(get_valid_closes(daily), before=[1, REGIME_DAYS])
    )
    return_pct = pct_change("close", "before_1")
    bull, bear = (
        F.when(F.col("regime") == regime, return_pct) for regime in ("bull", "bear")
    )
    return (
        shifted.filter("before_1 IS NOT NULL")
        .groupBy("id")
        .agg(
            *alias_columns(
                bull_days=F.count(bull),
                bear_days=F.count(bear),
                bull_volatility=F.stddev_samp(bull),
                bear_volatility=F.stddev_samp(bear),
            )
        )
        .withColumn("bear_to_bull", F.try_divide("bear_volatility", "bull_volatility"))
    )


def max_drawdown(daily: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown, with its peak, trough and recovery dates."""
    running_window = Window.partitionBy("id").orderBy("date")
    # The negated date in the second struct field breaks ties by earliest date.
    peak = F.max(F.expr("struct(close, -unix_date(date), date)")).over(running_window)
    drawdown = F.expr(
        "struct(1 - close / peak.close AS depth, -unix_date(date), date, peak)"
    )
    recovery_date = (
        "min(date) FILTER (WHERE date > worst.date AND close >= worst.peak.close)"
    )
    return (
        get_valid_closes(daily)
        .withColumn("peak", peak)
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy("id")))
        .groupBy("id")
        .agg(
            *sql(
                max_drawdown="max(worst.depth)",
                peak_date="max(worst.peak.date) FILTER (WHERE worst.depth > 0)",
                trough_date="max(worst.date) FILTER (WHERE worst.depth > 0)",
                recovery_date=f"IF(max(worst.depth) > 0, {recovery_date}, NULL)",
            )
        )
    )


def clusters(
    daily: DataFrame, num_clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Cluster assets by the mean and standard deviation of their monthly volatility.

    Clusters are initialized from quantile bins of the mean and refined with k-means. The least
    volatile cluster comes first.
    """
    feature_columns = ["volatility_level", "volatility_spread"]
    assets = (
        compute_monthly_volatility(daily)
        .groupBy("id")
        .agg(
            *sql(
                months="count(*)",
                volatility_level="avg(volatility)",
                volatility_spread="stddev_samp(volatility)",
            )
        )
        .filter(F.col("months") >= MIN_MONTHS)
    )
    points = checkpoint(
        number_rows(checkpoint(assets), [], ["volatility_level", "id"], "position", "n")
    )
    initial_cluster = F.expr(
        " + ".join(
            f"int(position > {k} * (n DIV {num_clusters}) + least({k}, n % {num_clusters}))"
            for k in range(num_clusters)
        )
    )
    cluster_no = kmeans.refine_clusters(
        points, feature_columns, initial_cluster, num_clusters, tolerance
    )
    return points.select("id", *feature_columns, cluster_no.alias("cluster_no"))
