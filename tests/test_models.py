"""Validate fitted models against NumPy reference fits and synthetic data with known results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from daymark import Warehouse
from daymark.queries import research
from daymark.queries.schedule import TRAIN_THROUGH
from daymark.research import forecasts, garch, regimes, volatility
from daymark.schemas import HORIZONS
from tests.brute_force import (
    load_close_matrix,
    make_daily_df,
    log_returns,
    to_long_format,
    percent_returns,
)
from tests.builders import day
from tests.compare import assert_same_rows

PAST_RETURN_COLUMNS = [f"past_{days}" for days in HORIZONS]


def build_momentum_examples(data_dir):
    closes = load_close_matrix(data_dir)
    past_returns = {f"past_{days}": log_returns(closes, days) for days in HORIZONS}
    return to_long_format(**past_returns, target=log_returns(closes, 7).shift(-7))


def split_train_test(examples):
    dates = examples.index.get_level_values("date")
    return (
        examples[dates <= day("2025-10-24")],
        examples[dates >= day("2025-11-01")].sort_index(),
    )


def build_design_matrix(features):
    return np.column_stack([np.ones(len(features)), features])


def log_loss(probability, label):
    return -np.mean(np.log(np.where(label, probability, 1 - probability)))


def rmse(forecast, actual):
    return np.sqrt(np.mean((forecast - actual) ** 2))


def garch_likelihood(returns, alpha, beta):
    base_variance = np.mean(returns**2)
    variance = base_variance + 0 * alpha
    log_likelihood = 0
    for value in returns:
        log_likelihood = (
            log_likelihood - (np.log(2 * np.pi * variance) + value**2 / variance) / 2
        )
        variance = (
            (1 - alpha - beta) * base_variance + alpha * value**2 + beta * variance
        )
    return log_likelihood


def test_daily_regressions_match_numpy_least_squares(spark, any_dir):
    by_date = build_momentum_examples(any_dir).groupby("date")
    rows_by_date = {date: rows for date, rows in by_date if len(rows) >= 5}
    fits = research.momentum_regression(spark, any_dir).collect()
    assert {fit.date for fit in fits} == rows_by_date.keys()
    for fit in fits:
        x = build_design_matrix(rows_by_date[fit.date][PAST_RETURN_COLUMNS])
        y = rows_by_date[fit.date].target
        coefficients, _, rank, _ = np.linalg.lstsq(x, y)
        r_squared = (
            1 - np.var(y - x @ coefficients) / np.var(y) if y.nunique() > 1 else None
        )
        expected = [*coefficients, r_squared] if rank == 4 else [None] * 5
        assert list(fit[1:]) == pytest.approx([len(y), *expected], rel=1e-6, abs=1e-9)


def test_direction_model_is_no_worse_than_newton_logistic_regression(spark, any_dir):
    train, test = split_train_test(build_momentum_examples(any_dir))
    x = build_design_matrix(train[PAST_RETURN_COLUMNS])
    weights = np.zeros(4)
    for _ in range(25):
        probability = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (probability * (1 - probability)) @ x
        weights += np.linalg.solve(hessian, x.T @ ((train.target > 0) - probability))

    backtest = forecasts.direction(
        Warehouse.at(spark, any_dir).daily.read(), TRAIN_THROUGH
    )
    result = backtest.predictions.toPandas().set_index(["date", "id"]).sort_index()
    assert result.index.equals(test.index)
    assert (result.went_up == (test.target > 0)).all()
    reference_loss = log_loss(
        1 / (1 + np.exp(-build_design_matrix(test[PAST_RETURN_COLUMNS]) @ weights)),
        result.went_up,
    )
    assert backtest.error == pytest.approx(
        log_loss(result.probability_up, result.went_up)
    )
    assert backtest.error <= 1.001 * reference_loss
    assert backtest.naive_error == pytest.approx(
        log_loss((train.target > 0).mean(), result.went_up)
    )


def test_direction_model_requires_both_classes(spark):
    always_rising = make_daily_df(spark, pd.DataFrame({"a": np.full(120, 0.01)}))
    assert forecasts.direction(always_rising, day("2025-03-01")).predictions.isEmpty()


def test_volatility_forecast_is_no_worse_than_least_squares(spark, any_dir):
    squared_returns = log_returns(load_close_matrix(any_dir)) ** 2
    examples = to_long_format(
        today=squared_returns,
        week=np.sqrt(
            squared_returns.rolling(7, min_periods=5).apply(np.nanmean, raw=True)
        ),
        month=np.sqrt(
            squared_returns.rolling(30, min_periods=20).apply(np.nanmean, raw=True)
        ),
        actual=np.sqrt(
            squared_returns[::-1]
            .shift()
            .rolling(7, min_periods=5)
            .apply(np.nanmean, raw=True)
        ),
    )
    train, test = split_train_test(examples)
    weights = np.linalg.lstsq(
        build_design_matrix(train[["week", "month"]]), train.actual
    )[0]

    backtest = forecasts.volatility(
        Warehouse.at(spark, any_dir).daily.read(), TRAIN_THROUGH
    )
    result = backtest.predictions.toPandas().set_index(["date", "id"]).sort_index()
    assert result.index.equals(test.index)
    np.testing.assert_allclose(result.actual, test.actual)
    assert (result.forecast >= 0).all()
    assert backtest.error == pytest.approx(rmse(result.forecast, result.actual))
    assert backtest.error <= 1.001 * rmse(
        build_design_matrix(test[["week", "month"]]) @ weights, test.actual
    )
    assert backtest.naive_error == pytest.approx(rmse(test.week, test.actual))


@pytest.mark.parametrize("model", [forecasts.direction, forecasts.volatility])
def test_predictions_have_no_lookahead_bias(spark, data_dir, model):
    daily = Warehouse.at(spark, data_dir).daily.read()
    within_cutoff = F.col("date") <= day("2025-11-10")
    factor = F.when(within_cutoff, 1).otherwise(F.dayofweek("date"))
    perturbed = daily.withColumn("current_price", F.col("current_price") * factor)
    first, second = (model(df, TRAIN_THROUGH).predictions for df in (daily, perturbed))
    assert_same_rows(
        *(df.where(within_cutoff).select(df.columns[:3]) for df in (first, second))
    )


def test_garch_fits_are_close_to_grid_search_optimum(spark, any_dir):
    returns = log_returns(load_close_matrix(any_dir))
    returns = returns.loc[:, (returns.count() >= 100) & (returns.abs().max() > 0)]
    base_grid = np.concatenate([np.linspace(0, 1, 60), np.geomspace(0.001, 0.1, 20)])
    grid = np.concatenate([base_grid, 1 - base_grid[60:]])
    persistence, alpha_share = np.meshgrid(0.999 * grid, grid)

    fits = research.volatility_garch(spark, any_dir).collect()
    assert sorted(fit.id for fit in fits) == sorted(returns.columns)
    for fit in fits:
        series = returns[fit.id].dropna().to_numpy()
        assert fit.observations == len(series)
        assert fit.base_variance == pytest.approx(np.mean(series**2))
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.log_likelihood == pytest.approx(
            garch_likelihood(series, fit.alpha, fit.beta)
        )
        grid_optimum = garch_likelihood(
            series, persistence * alpha_share, persistence * (1 - alpha_share)
        ).max()
        assert fit.log_likelihood >= grid_optimum - 0.25


def test_garch_recovers_the_parameters_of_a_simulated_series(spark):
    variance, returns = 1e-4, []
    for noise in np.random.default_rng(0).normal(size=4000):
        returns.append(noise * np.sqrt(variance))
        variance = 0.05 * 1e-4 + 0.15 * returns[-1] ** 2 + 0.8 * variance
    fit = garch.fit(make_daily_df(spark, pd.DataFrame({"a": returns}))).first()
    assert (fit.alpha, fit.beta) == pytest.approx((0.15, 0.8), abs=0.04)


def test_clusters_converge_and_are_no_worse_than_equal_size_bins(spark, any_dir):
    returns = percent_returns(load_close_matrix(any_dir))
    by_month = returns.groupby([date.replace(day=1) for date in returns.index])
    monthly_volatility = by_month.std().where(by_month.count() >= 10)
    expected = (
        monthly_volatility.loc[:, monthly_volatility.count() >= 3]
        .agg(["mean", "std"])
        .T
    )

    result = research.volatility_clusters(spark, any_dir).toPandas().set_index("id")
    result = result.sort_values(["volatility_level", "id"])
    points = result[["volatility_level", "volatility_spread"]].to_numpy()
    np.testing.assert_allclose(points, expected.loc[result.index], atol=1e-9)
    assert len(result) == len(expected)

    centroids = result.groupby("cluster_no").mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.volatility_level.is_monotonic_increasing
    )
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) + 1 == result.cluster_no) >= 0.99
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 4)
    )
    assert (
        distances[np.arange(len(result)), result.cluster_no - 1].sum()
        <= baseline_inertia
    )


@pytest.mark.parametrize(
    ("scales", "clusters"),
    [
        ([1], [1]),
        ([1, 1, 1, 1, 1, 2], [1, 1, 1, 1, 1, 2]),
        ([1] * 12 + [2, 3, 4], [1] * 12 + [2, 3, 4]),
    ],
)
def test_cluster_count_is_limited_by_distinct_points(spark, scales, clusters):
    base_returns = np.random.default_rng(0).normal(0, 0.01, size=100)
    returns = pd.DataFrame(
        {f"a{n:02}": scale * base_returns for n, scale in enumerate(scales)}
    )
    assignments = (
        volatility.clusters(make_daily_df(spark, returns)).orderBy("id").collect()
    )
    assert [row.cluster_no for row in assignments] == clusters


def test_regime_model_recovers_simulated_regimes(spark):
    true_regimes = np.repeat([1, 0, 2, 1, 2, 0], 60)
    drift = np.array([-0.02, 0, 0.02])[true_regimes]
    sigma = np.array([0.04, 0.01, 0.02])[true_regimes]
    shocks = np.random.default_rng(0).normal(size=(len(true_regimes), 30))
    returns = pd.DataFrame(drift[:, None] + sigma[:, None] * shocks).add_prefix("a")
    daily = make_daily_df(spark, returns)

    assignments = regimes.assign_regimes(daily).orderBy("date").toPandas()
    assert np.mean(assignments.regime_no == true_regimes + 1) > 0.9
    assert assignments.stay_probability.min() > 0.9

    report = (
        regimes.summarize_momentum_by_regime(daily)
        .where("horizon_days = 1")
        .orderBy("regime_no")
    )
    falling, flat, rising = report.collect()
    assert falling.days + flat.days + rising.days == len(true_regimes)
    assert falling.forward_after_loss < 0 < rising.forward_after_gain
    assert flat.volatility_pct < min(falling.volatility_pct, rising.volatility_pct)


def test_regime_assignments_cover_every_date_and_observation(spark, any_dir):
    closes = load_close_matrix(any_dir)
    labels = (
        research.market_regime_days(spark, any_dir)
        .toPandas()
        .set_index("date")
        .regime_no
    )
    assert sorted(labels.index) == list(log_returns(closes).dropna(how="all").index)
    for row in research.market_regime_model(spark, any_dir).collect():
        past_returns = log_returns(closes, row.horizon_days)
        dates = labels.index[labels == row.regime_no]
        return_pairs = to_long_format(
            past=past_returns.loc[dates], coming=past_returns.shift(-row.horizon_days)
        )
        assert (row.days, row.observations) == (len(dates), len(return_pairs))
        assert row.correlation == pytest.approx(
            return_pairs.past.corr(return_pairs.coming)
        )


def test_regime_model_handles_constant_prices(spark):
    assignments = regimes.assign_regimes(
        make_daily_df(spark, pd.DataFrame({"a": np.zeros(20)}))
    ).toPandas()
    assert len(assignments) == 20 and assignments.probability.between(0, 1).all()
