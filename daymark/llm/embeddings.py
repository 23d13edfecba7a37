"""Cluster near-duplicate vectors using an exact epsilon grid order join.

Based on Böhm et al., "Epsilon Grid Order" (2001). Unit vectors with a cosine similarity of at least
``t`` are at most ``epsilon = sqrt(2 - 2t)`` apart. Vectors are sorted by their cell in a grid of
that width over the leading principal axes. The sorted sequence is then self-joined recursively: a
pair of intervals is pruned if their bounding boxes are more than epsilon apart, and split
otherwise. The upper levels of the recursion are DataFrame joins. Consecutive blocks are then
shuffled together as a run, and each pair of runs is processed within a single task.

The join has no false negatives, but pruning depends on the data: for vectors spread uniformly over
dozens of dimensions, no bounding boxes are far enough apart and every pair of runs is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from daymark.functions.columns import sql
from daymark.llm import frames
from daymark.llm.arrays import (
    to_list_array,
    label_components,
    segment_ids,
    pack,
    concat_ranges,
    unpack,
)
from daymark.llm.forests import (
    FOREST_SCHEMA,
    forest_from_roots,
    merge_forests,
    with_components,
)
from daymark.operators.distribution import join_salted, shuffle_partitions
from daymark.session import ship_package

_FANOUT = 32
_LEAF_ROWS = 512
_BLOCK_BYTES = 4 << 20
_RUN_BYTES = 32 << 20
# Margin for rounding error, so that only the exact check can reject a pair at the threshold.
_TOLERANCE = 1e-3
_BLOCK_SCHEMA = "block long, low array<double>, high array<double>, rows binary"


def cosine_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    grid_axes: int = 16,
    block_rows: int = 4096,
) -> DataFrame:
    """Find connected components by linking vectors with a cosine similarity >= ``threshold``.

    Reads ``vec_id`` and ``embedding`` and ignores other columns. Similarity is computed in double
    precision. A vector that is null, empty or zero, or has a null or non-finite element, is never
    linked, and neither are two vectors of different lengths. Rows with a null id are dropped, and
    rows that share an id are deduplicated by keeping the greatest vector. Identical vectors are
    collapsed before the join. ``grid_axes`` and ``block_rows`` do not affect the result.

    Returns ``vec_id``, ``n_links`` (the number of other vectors linked directly), ``component_id``
    (the minimum id in the component) and ``kept`` (whether ``vec_id`` equals ``component_id``).
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    rows = (
        rows.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("vector"))
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = is_finite & F.exists("vector", lambda x: x != 0)
    digest = F.struct(*sql(a="xxhash64(vector)", b="xxhash64(1, vector)"))
    rows = frames.settle(rows.withColumn("digest", F.when(is_valid, digest)))
    classes = (
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(*sql(node="min(vec_id)", copies="count(*)", vector="first(vector)"))
    )
    classes = frames.settle(classes)
    forests = _grid_join(classes.drop("digest"), threshold, grid_axes, block_rows)
    components = with_components(classes.drop("vector"), forests)
    members = join_salted(
        rows.drop("vector"), components, ["digest"], salt_by="vec_id", how="left"
    )
    return members.selectExpr(
        "vec_id",
        "coalesce(links + copies - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _grid_join(
    classes: DataFrame, threshold: float, grid_axes: int, block_rows: int
) -> DataFrame:
    n_vectors, dimensions = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_vectors:
        return classes.selectExpr("node", "node AS root", "copies AS links")
    ship_package(classes.sparkSession)
    axes = _principal_axes(classes, dimensions)[:, :grid_axes]
    epsilon = float(np.sqrt(2 - 2 * threshold)) + _TOLERANCE
    row_bytes = 8 * (3 + dimensions)
    block_rows = min(block_rows, frames.count_partitions(_BLOCK_BYTES, row_bytes))
    n_blocks = frames.count_partitions(n_vectors, block_rows)
    cores = classes.sparkSession.sparkContext.defaultParallelism
    run_length = choose_run_length(n_blocks, block_rows * row_bytes, cores)

    @F.arrow_udf("array<int>")
    def compute_grid_cell(vectors: pa.Array) -> pa.Array:
        cells = np.floor(
            _unit(_to_scaled_matrix(vectors, dimensions)) @ axes / epsilon
        ).astype(np.int32)
        return to_list_array(np.full(len(cells), cells.shape[1]), cells.ravel())

    def pack_block(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        matrix = _to_scaled_matrix(rows["vector"].combine_chunks(), dimensions)
        lengths = rows["length"]
        points = _unit(matrix) @ axes
        metadata = [rows["node"], rows["copies"], lengths]
        packed = pack(
            *(column.to_numpy() for column in metadata), *matrix.view(np.int64).T
        )
        bounding_box = {"low": [points.min(axis=0)], "high": [points.max(axis=0)]}
        return pa.table({"block": [key[0].as_py()], **bounding_box, "rows": [packed]})

    def join_run_pair(key: tuple, packed_blocks: pa.Table) -> pa.Table:
        blocks_by_id = {
            row["block"]: _Block.of(row["rows"], axes)
            for row in packed_blocks.to_pylist()
        }
        left, right = (
            [n for n in blocks_by_id if n // run_length == run_id.as_py()]
            for run_id in key[1:]
        )
        pairs = (
            (blocks_by_id[a], blocks_by_id[b]) for a in left for b in right if a <= b
        )
        return merge_forests(
            [_join_blocks(*pair, threshold, epsilon) for pair in pairs]
        )

    with_cells = classes.withColumns(
        {"cell": compute_grid_cell("vector"), "length": F.size("vector")}
    )
    ordered = frames.with_prefix_sums(
        with_cells, {"place": F.lit(1)}, ["cell", "node"]
    ).drop("cell")
    blocks = ordered.withColumn("block", F.expr(f"place DIV {block_rows}")).groupBy(
        "block"
    )
    blocks = frames.settle(blocks.applyInArrow(pack_block, _BLOCK_SCHEMA))
    candidate_pairs = find_candidate_block_pairs(blocks.drop("rows"), n_blocks, epsilon)
    return _group_run_pairs(blocks, candidate_pairs, run_length).applyInArrow(
        join_run_pair, FOREST_SCHEMA
    )


def choose_run_length(n_blocks: int, block_bytes: int, cores: int) -> int:
    """Return the most blocks per run that fit in a task and still give each core two run pairs.

    A block is replicated once for each run it is compared with, so longer runs reduce the shuffle.
    """
    n_runs = math.ceil(2 * math.sqrt(cores))
    return max(
        1, min(_RUN_BYTES // block_bytes, frames.count_partitions(n_blocks, n_runs))
    )


def _group_run_pairs(
    blocks: DataFrame, candidate_pairs: DataFrame, run_length: int
) -> GroupedData:
    """Group blocks by ``task`` and run pair, keeping those with a candidate in the other run."""
    run_exprs = f"a DIV {run_length} AS run_a", f"b DIV {run_length} AS run_b"
    assignments = candidate_pairs.selectExpr(
        *run_exprs, "explode(array(a, b)) AS block"
    ).distinct()
    # Assign run pairs round-robin, since hash partitioning would heavily skew the work per task.
    n_tasks = shuffle_partitions(blocks)
    assignments = assignments.withColumn(
        "task", F.expr(f"int((run_b * (run_b + 1) DIV 2 + run_a) % {n_tasks})")
    )
    assigned_blocks = blocks.select("block", "rows").join(
        assignments.hint("merge"), "block"
    )
    return assigned_blocks.repartitionById(n_tasks, "task").groupBy(
        "task", "run_a", "run_b"
    )


def _to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors as matrix rows, each scaled by a power of two so squaring cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(classes: DataFrame, dimensions: int) -> np.ndarray:
    """Return the unit vectors' covariance eigenvectors as columns, by descending eigenvalue."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            augmented = np.insert(
                _unit(_to_scaled_matrix(batch["vector"], dimensions)), 0, 1, axis=1
            )
            moments += augmented.T @ augmented
        entries = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"entry": entries, "moment": moments.ravel()[entries]})

    partial_moments = classes.select("vector").mapInArrow(
        compute_moments, "entry long, moment double"
    )
    summed = (
        partial_moments.groupBy("entry").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments.ravel()[summed["entry"].to_numpy()] = summed["moment"].to_numpy()
    mean = moments[1:, 0] / moments[0, 0]
    return np.linalg.eigh(
        moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
    ).eigenvectors[:, ::-1]


def find_candidate_block_pairs(
    boxes: DataFrame, n_blocks: int, epsilon: float
) -> DataFrame:
    """Return the block pairs ``a <= b`` whose bounding boxes are at most ``epsilon`` apart.

    The ``n_blocks`` consecutive blocks are merged recursively into intervals, and two blocks are
    compared only if their parent intervals are within ``epsilon``.
    """
    if n_blocks == 1:
        return boxes.selectExpr("block AS a", "block AS b")
    bound_exprs = {
        bound: f"""reduce(collect_list({bound}), first({bound}),
                         (so_far, box) -> zip_with(so_far, box, (x, y) -> {merge_func}(x, y)))"""
        for bound, merge_func in [("low", "least"), ("high", "greatest")]
    }
    intervals = boxes.groupBy(*sql(block=f"block DIV {_FANOUT}")).agg(
        *sql(**bound_exprs)
    )
    pairs = find_candidate_block_pairs(
        intervals, frames.count_partitions(n_blocks, _FANOUT), epsilon
    )
    for side in "ab":
        first_child = F.col(side) * _FANOUT
        pairs = pairs.withColumn(
            side, F.explode(F.sequence(first_child, first_child + _FANOUT - 1))
        )
        pairs = pairs.join(boxes.toDF(side, f"{side}_low", f"{side}_high"), side)
    gaps = "transform(a_low, (low, n) -> greatest(low - b_high[n], b_low[n] - a_high[n], 0))"
    distance = F.expr(f"sqrt(reduce({gaps}, 0D, (sum, gap) -> sum + gap * gap))")
    return pairs.filter((F.col("a") <= F.col("b")) & (distance <= epsilon)).select(
        "a", "b"
    )


@dataclass(frozen=True)
class _Block:
    """Consecutive exact vectors with float32 unit vectors (``rough``) and projected ``points``."""

    nodes: np.ndarray
    copies: np.ndarray
    lengths: np.ndarray
    vectors: np.ndarray
    rough: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, packed: bytes, axes: np.ndarray) -> _Block:
        table = unpack(packed, 3 + len(axes))
        vectors = table[3:].T.copy().view(np.float64)
        unit_vectors = _unit(vectors)
        points = np.asfortranarray(unit_vectors @ axes)
        return cls(*table[:3].copy(), vectors, unit_vectors.astype(np.float32), points)


def _find_candidate_leaf_pairs(
    left: _Block, a: slice, right: _Block, b: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the pairs of leaf-sized slices of ``a`` and ``b`` that may contain similar vectors."""
    if left is right and a.start >= b.stop:
        return
    points_a = left.points[a]
    points_b = right.points[b]
    gaps = np.maximum(
        points_a.min(axis=0) - points_b.max(axis=0),
        points_b.min(axis=0) - points_a.max(axis=0),
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(points_a), len(points_b)) <= _LEAF_ROWS:
        yield a, b
        return
    for part_a in _split_in_half(a):
        for part_b in _split_in_half(b):
            yield from _find_candidate_leaf_pairs(left, part_a, right, part_b, epsilon)


def _split_in_half(rows: slice) -> list[slice]:
    if rows.stop - rows.start <= _LEAF_ROWS:
        return [rows]
    middle = (rows.start + rows.stop) // 2
    return [slice(rows.start, middle), slice(middle, rows.stop)]


def _join_blocks(
    left: _Block, right: _Block, threshold: float, epsilon: float
) -> pa.Table:
    right_offset = 0 if left is right else len(left.nodes)
    nodes = np.append(left.nodes, right.nodes)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    full_range_args = slice(0, len(left.nodes)), right, slice(0, len(right.nodes))
    for rows, columns in _find_candidate_leaf_pairs(left, *full_range_args, epsilon):
        is_candidate = left.rough[rows] @ right.rough[columns].T >= np.float32(
            threshold - _TOLERANCE
        )
        if not is_candidate.any():
            continue
        a = np.flatnonzero(is_candidate.any(axis=1)) + rows.start
        b = np.flatnonzero(is_candidate.any(axis=0)) + columns.start
        vectors_a = left.vectors[a]
        vectors_b = right.vectors[b]
        squared_norm_products = np.outer(
            (vectors_a * vectors_a).sum(axis=1), (vectors_b * vectors_b).sum(axis=1)
        )
        cosines = vectors_a @ vectors_b.T / np.sqrt(squared_norm_products)
        is_linked = (cosines >= threshold) & (left.lengths[a, None] == right.lengths[b])
        is_linked &= a[:, None] < b + right_offset
        link_counts[a] += is_linked @ right.copies[b]
        link_counts[b + right_offset] += left.copies[a] @ is_linked
        src, dst = np.nonzero(is_linked & (roots[a, None] != roots[b + right_offset]))
        if len(src):
            roots = label_components(
                len(nodes), roots[a[src]], roots[b[dst] + right_offset]
            )[roots]
    return forest_from_roots(nodes, roots, link_counts)
