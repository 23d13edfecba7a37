"""Asset correlations with market leaders and loadings on the common market factor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.operators.calendar import daily_returns
from daymark.operators.vectors import (
    to_list_array,
    collect_series,
    collect_day_axis,
    flatten_list_column,
    to_matrix,
    to_normalized_matrix,
)
from daymark.schemas import FROZEN_RANK
from daymark.session import checkpoint

MIN_RETURNS = 30

# Cancellation loses precision when the centered sum of squares is below this fraction of the raw sum.
_CANCELLATION_TOLERANCE = 1e-4
_TOP_CORRELATIONS_SCHEMA = (
    "id STRING, place INT, leader_id STRING, shared_days BIGINT, correlation DOUBLE"
)


def build_return_vectors(daily: DataFrame, value_col: str = "log_return") -> DataFrame:
    """Build checkpointed return series per asset, excluding short or constant series."""
    return checkpoint(collect_series(daily_returns(daily), value_col, MIN_RETURNS))


def find_top_correlations(
    universe: DataFrame, daily: DataFrame, num_leaders: int = 50, keep: int = 3
) -> DataFrame:
    """Find each asset's ``keep`` most correlated leaders (top-ranked tracked assets).

    Each pair is compared on the days both have a return. The leaders' return matrix, at most
    ``num_leaders`` rows by calendar days, is broadcast to avoid shuffling the other assets.
    """
    series = build_return_vectors(daily, "return_pct")
    day_axis = collect_day_axis(series)
    leaders = (
        universe.orderBy(F.asc_nulls_last(FROZEN_RANK), "id")
        .limit(num_leaders)
        .select("id")
    )
    leader_series = series.join(F.broadcast(leaders), "id").toArrow().sort_by("id")
    leaders_broadcast = daily.sparkSession.sparkContext.broadcast(
        (leader_series["id"].to_numpy(), to_matrix(leader_series, day_axis, np.nan))
    )

    def rank_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader_ids, leader_returns = leaders_broadcast.value
        for batch in batches:
            shared_days, correlation = _correlate(
                to_matrix(batch, day_axis, np.nan), leader_returns
            )
            correlation[
                batch["id"].to_numpy(zero_copy_only=False)[:, None] == leader_ids
            ] = np.nan
            top_indices = np.argsort(-correlation, axis=1, kind="stable")[:, :keep]
            asset_idx, rank_idx = np.nonzero(
                np.isfinite(np.take_along_axis(correlation, top_indices, axis=1))
            )
            leader_idx = top_indices[asset_idx, rank_idx]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(asset_idx),
                    "place": (rank_idx + 1).astype(np.int32),
                    "leader_id": pa.array(leader_ids[leader_idx], pa.string()),
                    "shared_days": shared_days[asset_idx, leader_idx].astype(np.int64),
                    "correlation": correlation[asset_idx, leader_idx],
                }
            )

    return series.mapInArrow(rank_leaders, _TOP_CORRELATIONS_SCHEMA)


def _correlate(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return shared day counts and Pearson correlations per row pair, treating NaN as missing."""
    mask_x = np.isfinite(left).astype(float)
    mask_y = np.isfinite(right).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    shared_days = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    sum_xx = (x * x) @ mask_y
    sum_yy = mask_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        centered_xx = sum_xx - sum_x**2 / shared_days
        centered_yy = sum_yy - sum_y**2 / shared_days
        correlation = (x @ y - sum_x * sum_y / shared_days) / np.sqrt(
            centered_xx * centered_yy
        )
    correlation[shared_days < MIN_RETURNS] = np.nan

    is_unstable = (centered_xx < _CANCELLATION_TOLERANCE * sum_xx) | (
        centered_yy < _CANCELLATION_TOLERANCE * sum_yy
    )
    for i, j in zip(*np.nonzero(is_unstable & (shared_days >= MIN_RETURNS))):
        pair = np.stack([left[i], right[j]])[:, np.isfinite(left[i] + right[j])]
        correlation[i, j] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return shared_days, np.clip(correlation, -1, 1)


def compute_market_factor(daily: DataFrame) -> DataFrame:
    """Compute each asset's loading on the first principal component of the unit return vectors.

    Tasks accumulate the days-by-days Gram matrix. Its size depends only on the number of days, so
    the leading eigenvector can be computed exactly in one pass over the assets, without iterating.
    """
    series = build_return_vectors(daily)
    day_axis = collect_day_axis(series)
    factor, explained_share = np.zeros(0), None
    if len(day_axis):
        gram, vector_sum = _compute_gram_and_sum(series, day_axis)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        factor = eigenvectors[:, -1] * (
            1 if vector_sum @ eigenvectors[:, -1] >= 0 else -1
        )
        explained_share = float(eigenvalues[-1] / np.trace(gram))

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "observations": flatten_list_column(batch, "days")[0].astype(
                        np.int64
                    ),
                    "loading": to_normalized_matrix(batch, day_axis) @ factor,
                }
            )

    loadings = series.mapInArrow(
        compute_loadings, "id STRING, observations BIGINT, loading DOUBLE"
    )
    return loadings.withColumn("explained_share", F.lit(explained_share).cast("double"))


def _compute_gram_and_sum(
    series: DataFrame, day_axis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the unit vectors' Gram matrix and sum, reducing by matrix row on the executors."""
    schema = "row BIGINT, sums ARRAY<DOUBLE>"

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(day_axis) + 1, len(day_axis)))
        for batch in batches:
            unit_vectors = to_normalized_matrix(batch, day_axis)
            sums += np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])
        yield pa.record_batch(
            {"row": np.arange(len(sums)), "sums": to_list_array(sums)}
        )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        sums = (
            flatten_list_column(partials, "sums")[1]
            .reshape(len(partials), -1)
            .sum(axis=0)
        )
        return pa.table({"row": partials["row"][:1], "sums": to_list_array(sums[None])})

    rows = (
        series.mapInArrow(compute_partial_sums, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
    )
    matrix = flatten_list_column(rows.toArrow().sort_by("row"), "sums")[1].reshape(
        -1, len(day_axis)
    )
    return matrix[:-1], matrix[-1]
