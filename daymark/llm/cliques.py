"""Link large groups of near-duplicates without pairwise comparisons.

Two sets that share ``a`` and ``b`` elements with a centroid ``C`` have at least ``a + b - |C|``
elements in common. All sets close enough to the same centroid are therefore pairwise similar and
form a clique, whose edges can be counted without enumerating them. Results are exact for any
centroid, and a majority vote over a sample of the group gives a good one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import sql
from daymark.llm import frames
from daymark.llm.arrays import lengths_to_offsets, get_binary_buffers
from daymark.llm.signature_tree import is_similar
from daymark.operators.distribution import join_salted


def find(
    sets_df: DataFrame, hot_buckets_df: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for sets near their largest hot bucket's centroid.

    ``hot_buckets_df`` lists each oversized bucket (``grove``) and the number of ``trees`` it would
    be split into.
    """
    memberships_df = sets_df.select("node", F.explode("groves").alias("grove"))
    assignments = join_salted(
        memberships_df, hot_buckets_df, ["grove"], salt_by="node"
    ).groupBy("node")
    assignments = assignments.agg(*sql(home="max(struct(trees, grove))"))
    salt = F.pmod(F.xxhash64("node"), F.col("home.trees")).alias("part")
    assigned_df = sets_df.join(assignments.select("node", "home.*", salt), "node")

    def compute_centroid(key: tuple, members: pa.Table) -> pa.Table:
        shingles, counts = np.unique(_decode_shingles(members)[1], return_counts=True)
        centroid = shingles[2 * counts > len(members)].tobytes()
        return pa.table({"grove": [key[0]], "trees": [key[1]], "centre": [centroid]})

    def filter_clique_members(members: pa.Table, centroid_table: pa.Table) -> pa.Table:
        offsets, shingles = _decode_shingles(members)
        centroid = np.frombuffer(
            b"".join(centroid_table["centre"].to_pylist()), np.int64
        )
        overlap = np.diff(lengths_to_offsets(np.isin(shingles, centroid))[offsets])
        in_clique = is_similar(
            2 * overlap - len(centroid),
            2 * members["n_shingles"].to_numpy(),
            threshold_percent,
        )
        return members.select(["node", "copies", "grove"]).filter(in_clique)

    grouped_sample = assigned_df.filter("part = 0").groupBy("grove", "trees")
    centroids_df = frames.settle(
        grouped_sample.applyInArrow(
            compute_centroid, "grove long, trees long, centre binary"
        )
    )
    centroids_df = centroids_df.withColumn(
        "part", F.expr("explode(sequence(0, trees - 1))")
    )
    cogrouped = assigned_df.groupBy("grove", "part").cogroup(
        centroids_df.groupBy("grove", "part")
    )
    members_df = cogrouped.applyInArrow(
        filter_clique_members, "node long, copies long, grove long"
    )
    return frames.settle(members_df.withColumnRenamed("grove", "clique"))


def build_forest(members_df: DataFrame) -> DataFrame:
    """Convert the cliques from :func:`find` into a forest with each node's root and link count."""
    cliques_df = members_df.groupBy("clique").agg(
        *sql(root="min(node)", size="sum(copies)")
    )
    joined_df = join_salted(members_df, cliques_df, ["clique"], salt_by="node")
    return joined_df.selectExpr("node", "root", "size - copies AS links")


def _decode_shingles(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    byte_offsets, data = get_binary_buffers(members["shared"].combine_chunks())
    return byte_offsets // 8, np.frombuffer(data, np.int64)
