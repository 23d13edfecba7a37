"""Reduce the links found by each task of a similarity join to a forest with one row per node."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.arrays import label_components
from daymark.llm.frames import settle
from daymark.operators.components import connected_components

# A linked node, the root of its task-local component, and the number of neighbours that task found.
FOREST_SCHEMA = "node long, root long, links long"


def forest_from_roots(
    nodes: np.ndarray, roots: np.ndarray, link_counts: np.ndarray
) -> pa.Table:
    """Build a ``FOREST_SCHEMA`` table of linked nodes. Nodes with equal ``roots`` are connected."""
    linked = np.flatnonzero(link_counts)
    min_ids = nodes.copy()
    np.minimum.at(min_ids, roots, nodes)
    return pa.table(
        {
            "node": nodes[linked],
            "root": min_ids[roots[linked]],
            "links": link_counts[linked],
        }
    )


def forest_from_edges(
    nodes: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Build a ``FOREST_SCHEMA`` table from the edges between ``nodes[src]`` and ``nodes[dst]``.

    Each node represents ``copies`` identical records, each of which counts as a neighbour.
    """
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    return forest_from_roots(
        nodes, label_components(len(nodes), src, dst), link_counts.astype(np.int64)
    )


def merge_forests(forests: list[pa.Table]) -> pa.Table:
    """Merge forests to one row per node, uniting overlapping components and summing link counts."""
    node_ids, root_ids, link_counts = (
        column.to_numpy() for column in pa.concat_tables(forests).columns
    )
    nodes, node_indices = np.unique(node_ids, return_inverse=True)
    roots = label_components(len(nodes), node_indices, np.searchsorted(nodes, root_ids))
    return forest_from_roots(
        nodes,
        roots,
        np.bincount(node_indices, link_counts, len(nodes)).astype(np.int64),
    )


def with_components(classes: DataFrame, forests: DataFrame) -> DataFrame:
    """Add ``component_id`` and total ``links`` to ``classes``, which has one row per ``node``."""
    forests = settle(forests)
    roots = connected_components(forests.selectExpr("node AS a", "root AS b"))
    link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
    joined = classes.join(roots, "node", "left").join(link_counts, "node", "left")
    component_columns = {
        "component_id": F.coalesce("root", "node"),
        "links": F.coalesce("links", F.lit(0)),
    }
    return joined.withColumns(component_columns).drop("root")
