"""Approximate similarity search over asset returns using locality-sensitive hashing (LSH).

Uses random-hyperplane hashing (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms", 2002) to avoid comparing all pairs. The probability that two vectors fall on the same
side of a random hyperplane depends only on their angle. Assets that match on all bits of a band
share a bucket. A longer sketch of the same kind filters out most false positives, and the
remaining candidates are verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.operators.distribution import broadcast_if_small
from daymark.operators.vectors import (
    to_list_array,
    collect_day_axis,
    to_normalized_matrix,
)
from daymark.research.comovement import build_return_vectors
from daymark.session import checkpoint

COSINE_THRESHOLD = 0.85
MISS_RATE = 0.001
SKETCH_BITS = 512
CHUNK_ASSETS = 500

# Bits per band grow with the asset count to keep a typical bucket at about this size. All assets
# correlate with the market, so even unrelated ones match on more than half of their hash bits.
_ASSETS_PER_BUCKET = 16
_UNRELATED_BIT_MATCH_RATE = 0.6
_PAIR_BATCH_SIZE = 2048
_PAIRS_PER_GROUP = 8192
_SEED = 20251201
_SKETCH_WORD_COLUMNS = [f"word_{i}" for i in range(SKETCH_BITS // 64)]


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bits`` per band and the number of bands needed per Hamming distance.

    A pair whose sketches differ in d bits is matched only in the first ``bands_needed[d]`` bands,
    so near-duplicates are not emitted by every band. Pairs whose distance is beyond the end of
    the list are treated as dissimilar.
    """

    bits: int
    bands_needed: list[int]

    @property
    def bands(self) -> int:
        return self.bands_needed[-1]

    @classmethod
    def choose(cls, num_assets: int, threshold: float, miss_rate: float) -> Banding:
        """Choose enough bands to keep the false negative rate at or below ``miss_rate``."""
        bits = max(
            4,
            math.ceil(
                math.log(
                    _ASSETS_PER_BUCKET / max(num_assets, 1), _UNRELATED_BIT_MATCH_RATE
                )
            ),
        )
        threshold_distance = SKETCH_BITS * math.acos(threshold) / math.pi

        def add_margin(distance: float) -> float:
            """Add about four standard deviations to a distance, treated as a Poisson count."""
            return (math.sqrt(distance) + 2) ** 2

        def get_required_bands(distance: int) -> int:
            match_prob = (
                1 - min(add_margin(distance + 1), threshold_distance) / SKETCH_BITS
            )
            return math.ceil(math.log(miss_rate) / math.log1p(-(match_prob**bits)))

        return cls(
            bits,
            [
                get_required_bands(d)
                for d in range(math.ceil(add_margin(threshold_distance)))
            ],
        )


def find_similar_pairs(
    daily: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    miss_rate: float = MISS_RATE,
    chunk_assets: int = CHUNK_ASSETS,
) -> DataFrame:
    """Find pairs with a log-return cosine similarity of at least ``threshold``, scored exactly."""
    return find_similar_series(
        build_return_vectors(daily), threshold, miss_rate, chunk_assets
    )


def find_similar_series(
    series: DataFrame,
    threshold: float,
    miss_rate: float,
    chunk_assets: int = CHUNK_ASSETS,
) -> DataFrame:
    """Like :func:`find_similar_pairs`, for return vectors that are already checkpointed."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie strictly between 0 and 1")
    axis = collect_day_axis(series)
    num_assets = series.count()
    banding = Banding.choose(num_assets, threshold, miss_rate)
    candidates = checkpoint(
        _candidates(
            checkpoint(_compute_lsh_hashes(series, axis, banding)),
            banding,
            chunk_assets,
        )
    )
    num_blocks = math.isqrt(candidates.count() // _PAIRS_PER_GROUP) + 1
    scored = _compute_cosines(candidates, series, axis, num_blocks)
    return scored.filter(F.col("similarity") >= threshold)


def _compute_lsh_hashes(
    series: DataFrame, axis: np.ndarray, banding: Banding
) -> DataFrame:
    """Compute each asset's bucket in every band, and its sketch packed into 64-bit words."""
    bands, bits = banding.bands, banding.bits

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(_SEED).normal(
            size=(len(axis), SKETCH_BITS + bands * bits)
        )
        for batch in batches:
            sign_bits = to_normalized_matrix(batch, axis) @ planes > 0
            words = np.packbits(sign_bits[:, :SKETCH_BITS], axis=1).view(np.int64)
            buckets = sign_bits[:, SKETCH_BITS:].reshape(-1, bands, bits) @ (
                1 << np.arange(bits)
            )
            yield pa.record_batch(
                [batch["id"], to_list_array(buckets), *words.T.copy()],
                names=["id", "buckets", *_SKETCH_WORD_COLUMNS],
            )

    sketch_schema = ", ".join(f"{word} BIGINT" for word in _SKETCH_WORD_COLUMNS)
    return series.mapInArrow(
        hash_batches, f"id STRING, buckets ARRAY<BIGINT>, {sketch_schema}"
    )


def _candidates(hashed: DataFrame, banding: Banding, chunk_assets: int) -> DataFrame:
    """Return distinct pairs that share a bucket and whose sketches are close in Hamming distance.

    To handle skew, large buckets are split into chunks and each pair of chunks gets its own join
    key. This spreads many duplicates of one asset across tasks without dropping any pair.
    """
    bucket_key = ["band", "bucket"]
    members = hashed.select(
        "id", *_SKETCH_WORD_COLUMNS, F.posexplode("buckets").alias(*bucket_key)
    )
    chunk_counts = members.groupBy(*bucket_key).agg(
        F.ceil(F.count("*") / chunk_assets).alias("chunks")
    )
    chunked = (
        members.join(
            broadcast_if_small(chunk_counts.filter("chunks > 1")), bucket_key, "left"
        )
        .fillna(1, ["chunks"])
        .selectExpr("*", "pmod(xxhash64(id), chunks) AS own")
        .selectExpr("*", "explode(sequence(0, chunks - 1)) AS other")
    )

    def build_join_side(suffix: str, row: str, column: str) -> DataFrame:
        renamed = (
            f"{field} AS {field}_{suffix}" for field in ["id", *_SKETCH_WORD_COLUMNS]
        )
        return chunked.selectExpr(
            *bucket_key, f"{row} AS row", f"{column} AS column", *renamed
        )

    hamming_distance = " + ".join(
        f"bit_count({word}_a ^ {word}_b)" for word in _SKETCH_WORD_COLUMNS
    )
    bands_needed = ", ".join(map(str, banding.bands_needed))
    return (
        build_join_side("a", "own", "other")
        .join(
            build_join_side("b", "other", "own").hint("merge"),
            [*bucket_key, "row", "column"],
        )
        .filter(
            f"band < get(array({bands_needed}), {hamming_distance}) AND id_a < id_b"
        )
        .select("id_a", "id_b")
        .distinct()
    )


def _compute_cosines(
    pairs: DataFrame, series: DataFrame, axis: np.ndarray, num_blocks: int
) -> DataFrame:
    """Compute the exact cosine similarity of each pair.

    Assets are hashed into blocks, and the pairs between two blocks are scored together, a few
    thousand at a time. Each vector is thus shuffled once per block in which it has candidates.
    """
    block_pair = f"pmod(xxhash64(id_a), {num_blocks}) * {num_blocks} + pmod(xxhash64(id_b), {num_blocks})"
    required_ids = pairs.selectExpr(
        f"{block_pair} AS wanted_in", "explode(array(id_a, id_b)) AS id"
    )

    def score_pairs(group: pa.Table, assets: pa.Table) -> pa.Table:
        unit_vectors = to_normalized_matrix(assets, axis)
        pair_indices = np.array(
            [pc.index_in(group[id_col], assets["id"]) for id_col in ("id_a", "id_b")]
        )
        batches = np.array_split(
            pair_indices, len(group) // _PAIR_BATCH_SIZE + 1, axis=1
        )
        cosines = np.concatenate(
            [
                np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b])
                for a, b in batches
            ]
        )
        return group.select(["id_a", "id_b"]).append_column(
            "similarity", [np.minimum(cosines, 1)]
        )

    return (
        pairs.selectExpr("*", f"{block_pair} AS block_pair")
        .groupBy("block_pair")
        .cogroup(required_ids.distinct().join(series, "id").groupBy("wanted_in"))
        .applyInArrow(score_pairs, "id_a STRING, id_b STRING, similarity DOUBLE")
    )
