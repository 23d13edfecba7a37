"""Test the cosine similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from daymark.llm import embeddings
from tests.builders import records
from tests.llm.corpus import reference_connected_components, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold", "block_rows"),
    [(64, 0.9, 4096), (64, 0.9, 300), (3, 0.999, 20)],
)
def test_components_and_degrees_match_brute_force(
    spark, dimensions, threshold, block_rows
):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(200, dimensions))[rng.zipf(1.4, 1500) % 200]
    matrix = centres + rng.normal(size=centres.shape) * rng.choice(
        [0, 0.2, 0.35, 1], (1500, 1)
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(1500, dtype=bool)
    roots = reference_connected_components(range(1500), np.argwhere(adjacency).tolist())
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    result = embeddings.cosine_components(vectors_df, threshold, block_rows=block_rows)
    assert records(result) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(1500)
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.nan],
        [np.inf, 1.0],
    ]
    # The third vector's cosine similarity to the first two is exactly the threshold.
    valid_vectors = [
        [1e300, 0.0],
        [5e-324, 0.0],
        [4.0, 3.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (10, [4.0, 3.0]),
        (None, [4.0, 3.0]),
    ]
    result = embeddings.cosine_components(
        make_embeddings_df(spark, rows), threshold=0.8
    )
    component_rows = {8: (8, 2, 8, True), 9: (9, 2, 8, False), 10: (10, 2, 8, False)}
    assert records(result) == [
        component_rows.get(n, (n, 0, n, True)) for n in range(13)
    ]


def test_only_blocks_within_epsilon_are_paired(spark):
    bounds_df = spark.range(1100).selectExpr(
        "id AS block", "array(double(id)) AS low", "array(id + 0.9D) AS high"
    )
    expected = [(a, b) for a in range(1100) for b in (a, a + 1) if b < 1100]
    assert (
        records(embeddings.find_candidate_block_pairs(bounds_df, 1100, epsilon=0.5))
        == expected
    )


def test_run_length_scales_with_block_count_up_to_task_size_limit():
    lengths = [
        embeddings.choose_run_length(blocks, 2 << 20, cores=4)
        for blocks in (1, 4, 40, 10**6)
    ]
    assert lengths == [1, 1, 10, 16]
    assert embeddings.choose_run_length(10**6, 1 << 30, cores=4) == 1
