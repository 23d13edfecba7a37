"""Market regime detection learned from the data instead of a fixed bull/bear rule.

Spark aggregates all assets into three features per date. A hidden Markov model is fitted to that
table, whose size depends on the number of dates rather than assets, and the regime labels are
joined back to measure momentum within each regime.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.columns import sql
from daymark.operators.calendar import daily_returns, join_by_date
from daymark.research import momentum

log = logging.getLogger(__name__)

FEATURES = ["market_return_pct", "volatility_pct", "breadth"]

_SMOOTHING_DAYS = 7
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-3
# Variance floor in standardized units. Keeps a regime from collapsing onto a few identical days.
_MIN_VARIANCE = 0.01


def build_market_features(daily: DataFrame) -> DataFrame:
    """Compute 7-day moving averages of median return, median absolute return and market breadth.

    Breadth is the fraction of assets with a positive return. Medians prevent a single bad price
    from being mistaken for a market move.
    """
    daily_features = (
        daily_returns(daily)
        .groupBy("date")
        .agg(
            *sql(
                market_return_pct="percentile_approx(return_pct, 0.5)",
                volatility_pct="percentile_approx(abs(return_pct), 0.5)",
                breadth="avg(int(return_pct > 0))",
            )
        )
    )
    window = Window.orderBy(F.unix_date("date")).rangeBetween(1 - _SMOOTHING_DAYS, 0)
    return daily_features.select(
        "date", *(F.avg(name).over(window).alias(name) for name in FEATURES)
    )


def assign_regimes(daily: DataFrame, num_regimes: int = 3) -> DataFrame:
    """Return each date's features, most likely ``regime_no`` and that regime's ``probability``.

    Regimes are numbered by ascending market return. The model is fitted to all dates, but each
    date is labelled from observations up to that date, to limit look-ahead bias.
    """
    feature_table = build_market_features(daily).toArrow().sort_by("date")
    features = np.column_stack([feature_table[name].to_numpy() for name in FEATURES])
    state_probs, transitions = fit_hidden_markov(features, num_regimes)
    regime = state_probs.argmax(axis=1)
    regime_columns = {
        "regime_no": pa.array(regime + 1, pa.int32()),
        "probability": state_probs.max(axis=1),
        "stay_probability": transitions.diagonal()[regime],
    }
    labelled = pa.table(
        dict(zip(feature_table.column_names, feature_table.columns)) | regime_columns
    )
    return daily.sparkSession.createDataFrame(labelled)


def summarize_momentum_by_regime(daily: DataFrame, num_regimes: int = 3) -> DataFrame:
    """Return mean market features and momentum statistics per learned regime and horizon."""
    daily_regimes = assign_regimes(daily, num_regimes)
    regime_stats = daily_regimes.groupBy("regime_no", "stay_probability").agg(
        F.count("*").alias("days"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    labelled = join_by_date(
        momentum.get_shifted_closes(daily), daily_regimes.select("date", "regime_no")
    )
    momentum_stats = momentum.compute_pooled_stats(labelled, "regime_no")
    return momentum_stats.join(regime_stats, "regime_no").select(
        *momentum_stats.columns[:2],
        "days",
        *FEATURES,
        "stay_probability",
        *momentum_stats.columns[2:],
    )


def fit_hidden_markov(
    features: np.ndarray, num_states: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a Gaussian hidden Markov model with diagonal covariance using Baum-Welch.

    Returns each row's filtered state probabilities and the transition matrix. States are
    initialized from quantile bins of the first feature and sorted by their mean of that feature.
    """
    if len(features) < num_states:
        return np.ones((len(features), 1)), np.ones((1, 1))
    stddev = features.std(axis=0)
    scaled = (features - features.mean(axis=0)) / np.where(stddev > 0, stddev, 1)
    weights = np.eye(num_states)[
        scaled[:, 0].argsort(kind="stable").argsort() * num_states // len(scaled)
    ]
    transition_counts = weights[:-1].T @ weights[1:]
    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        normalized_weights = (weights + 1e-12) / (weights + 1e-12).sum(axis=0)
        means = normalized_weights.T @ scaled
        variances = np.maximum(
            normalized_weights.T @ scaled**2 - means**2, _MIN_VARIANCE
        )
        transitions = (transition_counts + 0.1) / (transition_counts + 0.1).sum(
            axis=1, keepdims=True
        )
        log_density = (
            -((scaled[:, None] - means) ** 2 / variances + np.log(variances)).sum(2) / 2
        )
        prev_log_likelihood = log_likelihood
        filtered, weights, transition_counts, log_likelihood = _forward_backward(
            log_density, transitions
        )
        if log_likelihood - prev_log_likelihood < _CONVERGENCE_TOLERANCE:
            break
    else:
        log.warning(
            "the regime model had not converged after %d steps", _MAX_ITERATIONS
        )
    order = means[:, 0].argsort(kind="stable")
    return filtered[:, order], transitions[np.ix_(order, order)]


def _forward_backward(
    log_density: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return filtered and smoothed probabilities, expected transition counts and log likelihood."""
    log_max = log_density.max(axis=1, keepdims=True)
    density = np.exp(log_density - log_max)
    forward = np.empty_like(density)
    backward = np.ones_like(density)
    scale = np.empty_like(log_max)
    prior = np.full(len(transitions), 1 / len(transitions))
    for t in range(len(density)):
        scale[t] = prior @ density[t]
        forward[t] = prior * density[t] / scale[t]
        prior = forward[t] @ transitions
    density /= scale
    for t in range(len(density) - 1, 0, -1):
        backward[t - 1] = transitions @ (density[t] * backward[t])
    transition_counts = transitions * (forward[:-1].T @ (density * backward)[1:])
    return (
        forward,
        forward * backward,
        transition_counts,
        float((np.log(scale) + log_max).sum()),
    )
