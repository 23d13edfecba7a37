"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the longest path, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.operators.distribution import join_skewed, salt
from daymark.session import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``root``, the minimum node in its component.

    Root nodes have no output row of their own.
    """
    directed = input_edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    edges = checkpoint(directed.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect every edge to the minimum neighbour of its root."""
    root_parents = _min_roots(edges).withColumnRenamed("node", "root")
    joined = join_skewed(edges, root_parents, ["root"], salt_by="node", how="left")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node, and all its other roots, to its minimum root.

    A node can have very many roots, so the minimum is computed in two stages to avoid skew: first
    within each salt bucket, then across the bucket minimums.
    """
    salted_window = Window.partitionBy("node", salt(edges, "root"))
    with_bucket_min = edges.withColumn("least", F.min("root").over(salted_window))
    min_edges = with_bucket_min.filter("root = least")
    min_edges = min_edges.withColumn(
        "least", F.min("root").over(Window.partitionBy("node"))
    )
    combined = with_bucket_min.filter("root != least").unionByName(min_edges)
    return combined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, outgoing)")
    is_unconverged = F.expr("sum(outgoing) > 0 AND count(*) > 1").alias("tangled")
    return endpoints.groupBy("end").agg(is_unconverged).filter("tangled").isEmpty()
