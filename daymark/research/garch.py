"""Per-asset GARCH(1,1) models of the impact and persistence of volatility shocks.

Variance targeting fixes the long-run variance at the asset's mean squared log return, leaving two
free parameters. The likelihood can have several local maxima, so a grid search selects starting
points for hill climbing. Each task is vectorized over assets and candidate parameters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from daymark.operators.calendar import daily_returns
from daymark.operators.vectors import collect_series, flatten_list_column

MIN_RETURNS = 100
MAX_PERSISTENCE = 0.999

_GRID_SIZE = 14
_NUM_STARTS = 3
_HILL_CLIMB_STEPS = 10
_ASSET_BATCH_SIZE = 128
_NEIGHBOUR_OFFSETS = np.array(
    [(i, j) for i in (0, -1, 1) for j in (0, -1, 1)], dtype=float
)
_FIT_SCHEMA = """id STRING, observations BIGINT, base_variance DOUBLE,
           alpha DOUBLE, beta DOUBLE, log_likelihood DOUBLE"""


def fit(daily: DataFrame) -> DataFrame:
    """Estimate ``alpha``, ``beta`` and the Gaussian log likelihood per asset, ignoring gaps."""
    series = collect_series(daily_returns(daily), "log_return", MIN_RETURNS)
    return series.select("id", "values").mapInArrow(_fit_batches, _FIT_SCHEMA)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.take(np.argsort(-flatten_list_column(batch, "values")[0]))
        for start in range(0, len(batch), _ASSET_BATCH_SIZE):
            yield _fit_assets(sorted_batch.slice(start, _ASSET_BATCH_SIZE))


def _fit_assets(batch: pa.RecordBatch) -> pa.RecordBatch:
    lengths, returns = flatten_list_column(batch, "values")
    variance = np.add.reduceat(returns**2, np.cumsum(lengths) - lengths) / lengths
    shocks = np.full((len(lengths), lengths[0]), np.nan)
    shocks[np.arange(lengths[0]) < lengths[:, None]] = returns**2
    shocks /= variance[:, None]

    best_points = _hill_climb(shocks, _find_grid_peaks(shocks))
    alpha, beta = _to_parameters(best_points[:, 0])
    log_likelihood = (
        _log_likelihood(shocks, best_points)[:, 0]
        - lengths * np.log(2 * np.pi * variance) / 2
    )
    return pa.record_batch(
        [batch["id"], lengths.astype(np.int64), variance, alpha, beta, log_likelihood],
        names=[
            "id",
            "observations",
            "base_variance",
            "alpha",
            "beta",
            "log_likelihood",
        ],
    )


def _to_parameters(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map the unit square to feasible (alpha, beta), with finer resolution near the bounds."""
    persistence = (1 - (1 - MAX_PERSISTENCE) ** (points[..., 0] ** 1.5)) * (1 - 1e-12)
    alpha_share = np.sin(points[..., 1] * np.pi / 2) ** 3
    return persistence * alpha_share, persistence * (1 - alpha_share)


def _log_likelihood(shocks: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute the log likelihood, up to a constant, at each asset's candidate points.

    ``shocks`` holds squared returns divided by their mean, padded with NaN, longest series first.
    """
    alpha, beta = _to_parameters(points)
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    total = np.zeros_like(alpha)
    for shock, n in zip(shocks.T[:, :, None], np.isfinite(shocks).sum(axis=0)):
        total[:n] += np.log(variance[:n]) + shock[:n] / variance[:n]
        variance = omega[:n] + alpha[:n] * shock[:n] + beta[:n] * variance[:n]
    return -total / 2


def _find_grid_peaks(shocks: np.ndarray) -> np.ndarray:
    """Return each asset's highest-likelihood grid points, ranking local maxima first."""
    coords = (np.arange(_GRID_SIZE) + 0.5) / _GRID_SIZE
    grid = np.stack(np.meshgrid(coords, coords, indexing="ij"), axis=-1).reshape(-1, 2)
    scores = _log_likelihood(shocks, np.broadcast_to(grid, (len(shocks), *grid.shape)))
    padded = np.pad(
        scores.reshape(-1, _GRID_SIZE, _GRID_SIZE), [(0, 0), (1, 1), (1, 1)], "edge"
    )
    local_max = (
        sliding_window_view(padded, (3, 3), axis=(1, 2))
        .max(axis=(3, 4))
        .reshape(scores.shape)
    )
    return grid[np.lexsort((-scores, scores < local_max))[:, :_NUM_STARTS]]


def _hill_climb(shocks: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Hill-climb from each starting point and return the best result per asset.

    The step size is halved whenever no neighbour improves the likelihood.
    """
    step_size = np.full(points.shape[:2], 0.5 / _GRID_SIZE)
    for _ in range(_HILL_CLIMB_STEPS):
        candidates = np.clip(
            points[:, :, None] + step_size[:, :, None, None] * _NEIGHBOUR_OFFSETS, 0, 1
        )
        scores = _log_likelihood(
            shocks, candidates.reshape(len(shocks), -1, 2)
        ).reshape(candidates.shape[:3])
        best_idx = scores.argmax(axis=2)
        points = np.take_along_axis(candidates, best_idx[:, :, None, None], axis=2)[
            :, :, 0
        ]
        step_size[best_idx == 0] /= 2
    return np.take_along_axis(
        points, scores.max(axis=2).argmax(axis=1)[:, None, None], axis=1
    )
