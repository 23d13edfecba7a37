"""Forecasting models with out-of-sample backtests.

Every target has a one-week horizon. To prevent leakage, the test period starts only after the
last training target is known.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.statistics import clamp
from daymark.operators.calendar import asset_day_window, daily_returns
from daymark.operators.regression import fit_least_squares
from daymark.research.momentum import WEEK_DAYS, build_training_examples
from daymark.schemas import HORIZONS, KEY
from daymark.session import checkpoint

log = logging.getLogger(__name__)

# Clamping log odds to this bound keeps probabilities strictly between 0 and 1 in double precision.
MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class BacktestResult:
    """Test predictions with model and naive baseline errors (None if there are no predictions)."""

    predictions: DataFrame
    error: float | None
    naive_error: float | None


def direction(daily: DataFrame, train_through: dt.date) -> BacktestResult:
    """Predict the probability of a gain next week using logistic regression on trailing returns.

    The error metric is log loss, and the naive baseline predicts the training set's positive rate.
    Returns no predictions unless the training set contains both classes.
    """
    feature_cols = [f"past_{days}" for days in HORIZONS]
    labelled = build_training_examples(daily).withColumn(
        "label", F.col("went_up").cast("double")
    )
    train, test = _split_train_test(labelled.drop("next_week"), train_through)
    positive_rate = train.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return _empty_backtest(test, "probability_up", "went_up")

    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train
    )
    model = LogisticRegression().fit(assembled)
    log_odds = _linear_predictor(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
    probability = 1 / (1 + F.exp(-clamp(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)))
    predictions = test.select(*KEY, probability.alias("probability_up"), "went_up")

    def log_loss(probability_up: Column) -> Column:
        return -F.avg(
            F.log(
                F.when(F.col("went_up"), probability_up).otherwise(1 - probability_up)
            )
        )

    errors = predictions.agg(
        log_loss(F.col("probability_up")), log_loss(F.lit(positive_rate))
    ).first()
    log.info(
        "direction model: test log loss %s, against %s for the training share", *errors
    )
    return BacktestResult(predictions, *errors)


def volatility(daily: DataFrame, train_through: dt.date) -> BacktestResult:
    """Forecast next week's volatility by least squares on trailing 7-day and 30-day volatility.

    Volatility is the root mean square of log returns. The error metric is RMSE, and the naive
    baseline repeats last week's value.
    """

    def realized_volatility(
        start_offset: int, end_offset: int, min_returns: int
    ) -> Column:
        window = asset_day_window(start_offset, end_offset)
        return F.when(
            F.count("*").over(window) >= min_returns,
            F.sqrt(F.avg("square").over(window)),
        )

    squared_returns = daily_returns(daily).selectExpr(
        *KEY, "log_return * log_return AS square"
    )
    volatilities = squared_returns.select(
        *KEY,
        realized_volatility(1 - WEEK_DAYS, 0, min_returns=5).alias("last_week"),
        realized_volatility(-29, 0, min_returns=20).alias("last_month"),
        realized_volatility(1, WEEK_DAYS, min_returns=5).alias("actual"),
    )
    train, test = _split_train_test(volatilities.dropna(), train_through)
    feature_cols = ["last_week", "last_month"]
    fit = fit_least_squares(
        train, [], {name: name for name in feature_cols}, "actual"
    ).first()
    if not fit.observations:
        return _empty_backtest(test, "forecast", "actual")

    forecast = _linear_predictor(
        fit.intercept, {name: fit[name] for name in feature_cols}
    )
    predictions = test.withColumn("forecast", F.greatest(forecast, F.lit(0.0)))
    errors = predictions.selectExpr(
        "sqrt(avg(pow(forecast - actual, 2)))", "sqrt(avg(pow(last_week - actual, 2)))"
    ).first()
    log.info(
        "volatility forecast: test error %s, against %s for repeating last week",
        *errors,
    )
    return BacktestResult(predictions.select(*KEY, "forecast", "actual"), *errors)


def _split_train_test(
    df: DataFrame, train_through: dt.date
) -> tuple[DataFrame, DataFrame]:
    df, date = checkpoint(df), F.col("date")
    last_target_date = train_through + dt.timedelta(days=WEEK_DAYS)
    return df.filter(date <= train_through), df.filter(date > last_target_date)


def _linear_predictor(intercept: float, weights: dict[str, float]) -> Column:
    return sum(
        (weight * F.col(name) for name, weight in weights.items()), F.lit(intercept)
    )


def _empty_backtest(
    test: DataFrame, prediction_col: str, target_col: str
) -> BacktestResult:
    null_prediction = F.lit(None).cast("double").alias(prediction_col)
    return BacktestResult(
        test.filter("false").select(*KEY, null_prediction, target_col), None, None
    )
