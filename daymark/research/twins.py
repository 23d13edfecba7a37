"""Group near-duplicate assets, such as wrapped, staked and bridged versions of one token.

Pairs are pruned only by exact bounds, so no edge of the similarity graph is missed. Assets whose
return magnitudes are similarly distributed over time are assigned to equal-sized tiles. Only nearby
tiles are compared, each tile pair within one task. There, an upper bound from a few dozen principal
components leaves about 1% of pairs for exact comparison. Each task emits a spanning forest instead
of all edges, so it outputs no more rows than it has assets, however many are duplicates.

Exact search in hundreds of dimensions is still quadratic in the number of assets. If that is too
expensive, set ``miss_rate`` to find edges with locality-sensitive hashing instead.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import sql
from daymark.operators.components import connected_components
from daymark.operators.distribution import join_skewed, shuffle_partitions
from daymark.operators.ranking import number_rows
from daymark.operators.vectors import collect_day_axis, to_normalized_matrix
from daymark.research.comovement import build_return_vectors
from daymark.research.similarity import find_similar_series

NEAR_DUPLICATE_COSINE = 0.9
TILE_ASSETS = 4096

_NUM_PERIODS = 4
_PROFILE_BITS = 8
_NUM_PIVOTS = 64
_ROW_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 2048
# Allows for rounding error, so that only the exact comparison can reject a pair at the threshold.
_TOLERANCE = 1e-4


def find_near_duplicate_groups(
    daily: DataFrame,
    threshold: float = NEAR_DUPLICATE_COSINE,
    miss_rate: float = 0.0,
    tile_assets: int = TILE_ASSETS,
) -> DataFrame:
    """Group assets into connected components, linked by cosine similarity >= ``threshold``.

    Each group is identified by its smallest id, and an asset without edges forms its own group.
    The probability of missing any given edge is at most about ``miss_rate``.
    """
    series = build_return_vectors(daily)
    if miss_rate:
        roots = connected_components(_find_lsh_edges(series, threshold, miss_rate))
    else:
        roots = connected_components(
            _find_spanning_edges(series, threshold, tile_assets)
        )
    members = series.join(roots, F.col("id") == F.col("node"), "left").selectExpr(
        "id", "coalesce(root, id) AS group_id"
    )
    group_sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        *sql(group_size="count(*) + 1")
    )
    joined = join_skewed(members, group_sizes, ["group_id"], salt_by="id", how="left")
    return joined.fillna(1).select("id", "group_id", "group_size")


def drop_near_duplicate_assets(daily: DataFrame) -> DataFrame:
    """Deduplicate assets by exact search, keeping the smallest id in each near-duplicate group."""
    roots = connected_components(
        _find_spanning_edges(
            build_return_vectors(daily), NEAR_DUPLICATE_COSINE, TILE_ASSETS
        )
    )
    duplicates = roots.selectExpr("node AS id", "root")
    flagged = join_skewed(daily, duplicates, ["id"], salt_by="row_id", how="left")
    return flagged.filter("root IS NULL").drop("root")


def _find_lsh_edges(series: DataFrame, threshold: float, miss_rate: float) -> DataFrame:
    return find_similar_series(series, threshold, miss_rate).selectExpr(
        "id_a AS a", "id_b AS b"
    )


def _find_spanning_edges(
    series: DataFrame, threshold: float, tile_assets: int
) -> DataFrame:
    axis = collect_day_axis(series)
    tiled = _assign_tiles(series, axis, tile_assets)
    tile_pairs = _find_candidate_tile_pairs(
        tiled, math.sqrt(2 - 2 * threshold) + _TOLERANCE
    ).withColumn("tile", F.explode(F.array_distinct(F.array("left", "right"))))

    def build_spanning_forest(
        tile_pair: tuple[pa.Scalar, pa.Scalar], assets: pa.Table
    ) -> pa.Table:
        assets = assets.sort_by("id")
        left, right = (
            np.flatnonzero(assets["tile"].to_numpy() == t.as_py()) for t in tile_pair
        )
        roots = _find_component_roots(
            to_normalized_matrix(assets, axis), left, right, threshold
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "a": assets["id"].take(non_roots),
                "b": assets["id"].take(roots[non_roots]),
            }
        )

    pair_assets = tiled.select("tile", "id", "days", "values").join(tile_pairs, "tile")
    # Tile pairs are small but CPU-intensive, so prevent AQE from coalescing partitions by size.
    pair_assets = pair_assets.repartition(
        shuffle_partitions(pair_assets), "left", "right"
    )
    return pair_assets.groupBy("left", "right").applyInArrow(
        build_spanning_forest, "a STRING, b STRING"
    )


def _assign_tiles(series: DataFrame, axis: np.ndarray, tile_assets: int) -> DataFrame:
    """Assign assets to tiles in Z-order of ``profile``, the unit vector's L2 norm in each period.

    By the triangle inequality, two profiles are no farther apart than the unit vectors themselves.
    """

    def sum_squares(condition: str) -> str:
        squares = f"zip_with(days, values, (day, value) -> IF({condition}, value * value, 0D))"
        return f"aggregate({squares}, 0D, (sum, square) -> sum + square)"

    periods = np.array_split(axis, _NUM_PERIODS)
    conditions = (
        f"day BETWEEN {days[0]} AND {days[-1]}" if len(days) else "false"
        for days in periods
    )
    profile = ", ".join(
        f"sqrt({sum_squares(condition)} / {sum_squares('true')})"
        for condition in conditions
    )
    z_order = " + ".join(
        f"((bigint(profile[{n}] * {2**_PROFILE_BITS - 1}) >> {bit} & 1) << {bit * _NUM_PERIODS + n})"
        for bit in range(_PROFILE_BITS)
        for n in range(_NUM_PERIODS)
    )
    profiled = series.selectExpr("*", f"array({profile}) AS profile")
    ordered = number_rows(
        profiled.withColumn("z", F.expr(z_order)), [], ["z", "id"], "at", "n"
    )
    tile_columns = sql(
        tile=f"(at - 1) DIV {tile_assets}", last_tile=f"(n - 1) DIV {tile_assets}"
    )
    return ordered.select("*", *tile_columns)


def _find_candidate_tile_pairs(tiled: DataFrame, max_distance: float) -> DataFrame:
    """Find tile pairs (``left <= right``) whose bounding boxes are within ``max_distance``."""
    bounds = (
        f"struct(min(profile[{n}]) AS low, max(profile[{n}]) AS high)"
        for n in range(_NUM_PERIODS)
    )
    tiles = tiled.groupBy("tile", "last_tile").agg(
        *sql(box=f"array({', '.join(bounds)})")
    )
    gaps = "zip_with(box, other, (a, b) -> greatest(a.low - b.high, b.low - a.high, 0))"
    distance = F.expr(f"sqrt(aggregate({gaps}, 0D, (sum, gap) -> sum + gap * gap))")
    return (
        tiles.selectExpr(
            "tile AS left", "box", "explode(sequence(tile, last_tile)) AS right"
        )
        .join(tiles.selectExpr("tile AS right", "box AS other"), "right")
        .filter(distance <= max_distance)
        .select("left", "right")
    )


def _find_component_roots(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the smallest index in each row's component, given edges from ``left`` to ``right``."""
    roots = np.arange(len(unit_vectors))
    reduced = _reduce_dimensions(unit_vectors)
    columns = reduced[right].T
    for rows in np.array_split(left, math.ceil(len(left) / _ROW_BATCH_SIZE)):
        i, j = np.divmod(
            np.flatnonzero(reduced[rows] @ columns >= threshold - _TOLERANCE),
            len(right),
        )
        pairs = np.stack([rows[i], right[j]])
        for a, b in np.array_split(pairs, len(i) // _PAIR_BATCH_SIZE + 1, axis=1):
            roots_differ = roots[a] != roots[b]
            a, b = a[roots_differ], b[roots_differ]
            is_similar = (
                np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b]) >= threshold
            )
            roots = _union_components(roots, roots[a[is_similar]], roots[b[is_similar]])
    return roots


def _reduce_dimensions(unit_vectors: np.ndarray) -> np.ndarray:
    """Project each vector onto the top principal components and append its residual norm.

    The dot product of two reduced vectors is an upper bound on the original cosine similarity.
    """
    sample = unit_vectors[:: len(unit_vectors) // _ROW_BATCH_SIZE + 1]
    projected = (
        unit_vectors @ np.linalg.eigh(sample.T @ sample).eigenvectors[:, -_NUM_PIVOTS:]
    )
    residual_norm = np.sqrt(np.maximum(1 - (projected * projected).sum(axis=1), 0))
    return np.column_stack([projected, residual_norm]).astype(np.float32)


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots_differ := a != b).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
    return roots
