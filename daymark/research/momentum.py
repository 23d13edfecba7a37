"""Momentum analyses measuring how well trailing returns predict forward returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, sql, explode_variants
from daymark.functions.statistics import pearson
from daymark.operators.calendar import (
    get_valid_closes,
    count_assets,
    value_at_day_offset,
    with_offset_closes,
)
from daymark.operators.ranking import number_rows, with_average_rank
from daymark.operators.regression import fit_least_squares
from daymark.research.market import cumulative_growth, with_regime
from daymark.schemas import HORIZONS, KEY

WEEK_DAYS = 7
NUM_QUINTILES = 5
BOOTSTRAP_RESAMPLES = 5000

_TRAILING_RETURN = "close / earlier - 1"
_FORWARD_RETURN = "later / close - 1"
_NONZERO_RETURNS = "close != earlier AND later != close"
_SAME_DIRECTION = f"{_NONZERO_RETURNS} AND (close > earlier) = (later > close)"


def get_shifted_closes(daily: DataFrame) -> DataFrame:
    """Return valid closes with the lag and lead close at every horizon."""
    return with_offset_closes(get_valid_closes(daily), before=HORIZONS, after=HORIZONS)


def observations(shifted_closes: DataFrame, *keep: str) -> DataFrame:
    """Unpivot to one row per close and horizon, dropping rows missing ``earlier`` or ``later``."""
    horizon_cols = explode_variants(
        {
            "horizon_days": F.lit(days),
            "earlier": f"before_{days}",
            "later": f"after_{days}",
        }
        for days in HORIZONS
    )
    return shifted_closes.select(*KEY, "close", *keep, horizon_cols).dropna(
        subset=["earlier", "later"]
    )


def compute_persistence(daily: DataFrame) -> DataFrame:
    """Compute trailing/forward return correlation and directional hit rate per asset and horizon."""
    return (
        observations(get_shifted_closes(daily))
        .groupBy("id", "horizon_days")
        .agg(
            F.count("*").alias("observations"),
            pearson(F.expr(_TRAILING_RETURN), F.expr(_FORWARD_RETURN)).alias(
                "correlation"
            ),
            F.expr(
                f"try_divide(count_if({_SAME_DIRECTION}), count_if({_NONZERO_RETURNS})) AS hit_rate"
            ),
        )
    )


def summarize_by_cycle(daily: DataFrame) -> DataFrame:
    """Compute momentum statistics pooled across assets, separately for bull and bear regimes."""
    return compute_pooled_stats(with_regime(get_shifted_closes(daily)), "regime")


def compute_pooled_stats(shifted_closes: DataFrame, group_col: str) -> DataFrame:
    """Summarize forward against trailing log returns, grouped by ``group_col`` and horizon."""
    trailing = "ln(close / earlier)"
    forward = "ln(later / close)"
    return (
        observations(shifted_closes, group_col)
        .select(group_col, "horizon_days", *sql(past=trailing, coming=forward))
        .groupBy(group_col, "horizon_days")
        .agg(
            *alias_columns(
                observations=F.count("*"), correlation=pearson("past", "coming")
            ),
            *sql(
                forward_after_gain="avg(coming) FILTER (WHERE past > 0)",
                forward_after_loss="avg(coming) FILTER (WHERE past < 0)",
            ),
        )
    )


def _rank_weekly_returns(daily: DataFrame, order_by: Column) -> DataFrame:
    """Rank each date's assets that have a prior-week close, dropping dates with too few assets."""
    shifted_closes = with_offset_closes(
        get_valid_closes(daily), before=[WEEK_DAYS], after=[WEEK_DAYS]
    ).withColumnsRenamed(
        {f"before_{WEEK_DAYS}": "earlier", f"after_{WEEK_DAYS}": "later"}
    )
    candidates = shifted_closes.filter("earlier IS NOT NULL")
    ranked = number_rows(
        candidates, ["date"], [order_by, "id"], "rank", "n", count_assets(daily)
    )
    return ranked.filter(F.col("n") >= NUM_QUINTILES)


def _assign_quintiles(daily: DataFrame) -> DataFrame:
    quintile = F.expr(f"int({NUM_QUINTILES} * (rank - 1) DIV n + 1)")
    return _rank_weekly_returns(daily, F.expr(_TRAILING_RETURN)).withColumn(
        "quintile", quintile
    )


def summarize_quintiles(daily: DataFrame) -> DataFrame:
    """Average trailing and forward weekly returns per date and momentum quintile (1 is weakest)."""
    return (
        _assign_quintiles(daily)
        .groupBy("date", "quintile")
        .agg(
            *sql(
                assets="count(*)",
                mean_trailing=f"avg({_TRAILING_RETURN})",
                followed="count(later)",
                mean_forward=f"avg({_FORWARD_RETURN})",
            )
        )
    )


def compute_quintile_transitions(daily: DataFrame) -> DataFrame:
    """Compute one-week transition probabilities between momentum quintiles."""
    from_quintile_window = Window.partitionBy("from_quintile")
    return (
        _assign_quintiles(daily)
        .select(
            *alias_columns(
                from_quintile="quintile",
                to_quintile=value_at_day_offset("quintile", WEEK_DAYS),
            )
        )
        .filter("to_quintile IS NOT NULL")
        .groupBy("from_quintile", "to_quintile")
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "probability", F.col("moves") / F.sum("moves").over(from_quintile_window)
        )
    )


def rank_correlation(daily: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of assets' trailing and forward returns per date and horizon."""
    group_cols = ["date", "horizon_days"]
    num_assets = count_assets(daily)
    returns = observations(get_shifted_closes(daily)).select(
        "id", *group_cols, *sql(past=_TRAILING_RETURN, coming=_FORWARD_RETURN)
    )
    ranked = with_average_rank(
        returns, group_cols, "past", "past_rank", num_assets
    ).drop("past")
    ranked = with_average_rank(ranked, group_cols, "coming", "coming_rank", num_assets)
    return (
        ranked.groupBy(*group_cols)
        .agg(
            *alias_columns(
                assets=F.count("*"),
                rank_correlation=pearson("past_rank", "coming_rank"),
            )
        )
        .filter("assets >= 3")
    )


def portfolio(daily: DataFrame) -> DataFrame:
    """Backtest last week's top quintile, rebalanced on Mondays, against an equal-weighted benchmark.

    Assumes no transaction costs and a zero return for assets with no close on the next Monday.
    """
    mondays = daily.filter(F.weekday("date") == 0)
    weekly_returns = (
        _rank_weekly_returns(mondays, F.expr("close / earlier").desc())
        .select(
            *KEY,
            *sql(
                held=f"{NUM_QUINTILES} * (rank - 1) < n",
                earned=f"coalesce({_FORWARD_RETURN}, 0)",
            ),
        )
        .withColumn("was_held", value_at_day_offset("held", -WEEK_DAYS))
        .groupBy("date")
        .agg(
            *sql(
                holdings="count_if(held)",
                new_holdings="count_if(held AND was_held IS NOT TRUE)",
                portfolio_return="avg(earned) FILTER (WHERE held)",
                benchmark_return="avg(earned)",
            )
        )
    )
    value_cols = {
        f"{name}_value": cumulative_growth(f"{name}_return")
        for name in ("portfolio", "benchmark")
    }
    return weekly_returns.withColumns(value_cols)


def streaks(daily: DataFrame) -> DataFrame:
    """Compute the count and continuation rate of up and down streaks by length."""
    # Gaps and islands: date minus row number is constant within a streak.
    direction_window = Window.partitionBy("id", "direction").orderBy("date")
    length_window = Window.partitionBy("direction").orderBy(F.desc("length_days"))
    cumulative_streaks = F.sum("streaks").over(length_window)
    return (
        with_offset_closes(get_valid_closes(daily), before=[1])
        .filter("close != before_1")
        .withColumn("direction", F.expr("IF(close > before_1, 'up', 'down')"))
        .withColumn(
            "streak", F.unix_date("date") - F.row_number().over(direction_window)
        )
        .groupBy("id", "direction", "streak")
        .agg(*sql(length_days="int(count(*))"))
        .groupBy("id", "direction", "length_days")
        .agg(*sql(streaks="count(*)"))
        .groupBy("direction", "length_days")
        .agg(*sql(streaks="sum(streaks)", assets="count(*)"))
        .withColumn(
            "continue_rate",
            (cumulative_streaks - F.col("streaks")) / cumulative_streaks,
        )
    )


def bootstrap_hit_rate(
    daily: DataFrame, confidence: float = 0.95, resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Compute the directional hit rate per horizon with a block bootstrap confidence interval.

    Assets are correlated, so resampling individual observations would give far too narrow an
    interval. Whole calendar months are resampled instead, which needs only monthly observation
    and hit counts. Sampling is hash-based, so the bounds are deterministic.
    """
    horizon_stats = (
        observations(get_shifted_closes(daily))
        .filter(_NONZERO_RETURNS)
        .groupBy("horizon_days", F.trunc("date", "month").alias("month"))
        .agg(*sql(n="count(*)", hits=f"count_if({_SAME_DIRECTION})"))
        .groupBy("horizon_days")
        .agg(
            *sql(
                observations="sum(n)",
                hit_rate="sum(hits) / sum(n)",
                months="sort_array(collect_list(struct(month, n, hits)))",
            )
        )
    )
    resampled_rates = f"""sort_array(transform(sequence(1, {resamples}), resample -> aggregate(
        transform(months, (_, draw) -> months[pmod(xxhash64(resample, draw), size(months))]),
        struct(0L AS n, 0L AS hits),
        (total, month) -> struct(total.n + month.n AS n, total.hits + month.hits AS hits),
        total -> total.hits / total.n)))"""
    tail_size = int((1 - confidence) / 2 * resamples)
    return horizon_stats.withColumn("rates", F.expr(resampled_rates)).select(
        "horizon_days",
        "observations",
        "hit_rate",
        *sql(
            lower_bound=f"rates[{tail_size}]",
            upper_bound=f"rates[{resamples - 1 - tail_size}]",
        ),
    )


def build_training_examples(daily: DataFrame) -> DataFrame:
    """Build ``past_<n>`` log return features, with next week's log return and direction as targets."""
    feature_exprs = {f"past_{days}": f"ln(close / before_{days})" for days in HORIZONS}
    target_cols = sql(
        next_week=f"ln(after_{WEEK_DAYS} / close)", went_up=f"after_{WEEK_DAYS} > close"
    )
    shifted_closes = with_offset_closes(
        get_valid_closes(daily), before=HORIZONS, after=[WEEK_DAYS]
    ).dropna()
    return shifted_closes.select(*KEY, *sql(**feature_exprs), *target_cols)


def fit_cross_sectional_regression(daily: DataFrame) -> DataFrame:
    """Regress next week's log return on the three trailing log returns across assets, per date.

    Dates are dropped unless they have more assets than coefficients. If the solution is not
    unique, all coefficients and R-squared are null.
    """
    slopes = {f"slope_{days}d": f"past_{days}" for days in HORIZONS}
    fits = fit_least_squares(
        build_training_examples(daily), ["date"], slopes, "next_week"
    )
    result_exprs = {
        name: f"IF(unique, {name}, NULL)"
        for name in ["intercept", *slopes, "r_squared"]
    }
    return fits.filter(F.col("observations") > len(slopes) + 1).select(
        "date", *sql(assets="observations", **result_exprs)
    )
