"""K-means initialized from a given cluster assignment.

Spark ML's k-means uses random initialization. Starting from the caller's assignment makes the
result deterministic and never worse than that assignment, as no iteration raises the squared error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, sql

Point = tuple[float, ...]


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float,
) -> Column:
    """Refine ``initial_assignment`` with Lloyd's algorithm and return each point's cluster number.

    Converges when the fraction of points nearer another cluster's centroid than their own is at
    most ``tolerance``. Clusters are numbered from 1 in centroid order. There are fewer than ``k``
    clusters only if there are fewer than ``k`` distinct points. Each iteration runs one
    aggregation over ``points``, which should be materialized.
    """
    centroids = [
        tuple(row.mean)
        for row in points.groupBy(initial_assignment).agg(_centroid(features)).collect()
    ]
    assignment = F.lit(None).cast("int")
    while centroids:
        nearest = _nearest_centroid(features, sorted(centroids))
        clusters = _update_centroids(points, features, nearest, assignment)
        if sum(c.stayed for c in clusters) >= (1 - tolerance) * sum(
            c.size for c in clusters
        ):
            break
        centroids = [tuple(cluster.mean) for cluster in clusters]
        farthest = max(cluster.farthest for cluster in clusters)
        if len(centroids) < k and farthest.distance > 0:
            # Reinitialize an empty cluster at the point farthest from its centroid.
            centroids.append(tuple(farthest.point))
            assignment = F.lit(None).cast("int")
        else:
            cluster_order = F.lit([cluster.number for cluster in clusters])
            assignment = F.array_position(cluster_order, nearest["number"]).cast("int")
    return assignment


def _centroid(features: Sequence[str]) -> Column:
    """Compute the mean, clamped to the points' range so that it is exact for identical points."""
    means = ", ".join(
        f"least(max({name}), greatest(min({name}), avg({name})))" for name in features
    )
    return F.expr(f"struct({means}) AS mean")


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the squared ``distance`` to the nearest centroid and its 1-based ``number``."""
    candidates = []
    for number, centroid in enumerate(centroids, start=1):
        distance = " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(features, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {number} AS number)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _update_centroids(
    points: DataFrame, features: Sequence[str], nearest: Column, prev_assignment: Column
) -> list[Row]:
    """Collect one summary row per non-empty cluster, sorted by updated centroid."""
    clusters = (
        points.select(
            *features,
            *alias_columns(
                nearest=nearest, was=prev_assignment, point=F.struct(*features)
            ),
        )
        .groupBy(F.col("nearest.number").alias("number"))
        .agg(
            _centroid(features),
            *sql(
                size="count(*)",
                stayed="count_if(nearest.number = was)",
                farthest="max(struct(nearest.distance AS distance, point))",
            ),
        )
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.mean)
