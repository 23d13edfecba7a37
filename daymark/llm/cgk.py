"""Locality-sensitive hashing (LSH) for edit distance using the CGK embedding.

Based on Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and Computing Edit
Distance in the Low Distance Regime" (2016). A random walk over a sequence emits the current symbol,
then advances or stays according to a random bit determined by the step and that symbol. Walks over
two similar sequences resynchronize after an edit, so their outputs are close in Hamming distance.
Hashing a few sampled output positions therefore makes similar sequences likely to collide.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from daymark.llm.arrays import GOLDEN_GAMMA, mix64

_WALKS_PER_ROUND = 8
_MAX_ROUNDS = 64
_HASHES_PER_WALK = 4
_POSITIONS_PER_HASH = 3
_TRIALS = 400


@dataclass(frozen=True)
class CgkHasher:
    """Hasher for fixed-length sequences that samples positions from independent random walks."""

    coins: np.ndarray
    positions: np.ndarray

    @classmethod
    def draw(cls, length: int, rng: np.random.Generator) -> CgkHasher:
        """Sample one round of walks, each with two steps per symbol (the expected number needed)."""
        coins = rng.integers(0, 1 << 16, (2 * length, _WALKS_PER_ROUND), np.uint16) | 1
        shape = _WALKS_PER_ROUND, _HASHES_PER_WALK, _POSITIONS_PER_HASH
        return cls(coins, rng.integers(0, 2 * length, shape))

    def hashes(self, sequences: np.ndarray) -> np.ndarray:
        """Return one row of hashes for each row of 64-bit symbols."""
        (num_sequences, length), (num_steps, num_walks) = (
            sequences.shape,
            self.coins.shape,
        )
        # Pad with zero: its random bit is always 0, so a walk never advances past the padding.
        padded = np.zeros((num_sequences, length + 1), np.uint64)
        padded[:, :length] = sequences
        padded = padded.ravel()
        high_bits = (padded >> np.uint64(48)).astype(np.uint16)
        walk_positions = np.empty((num_steps, num_walks, num_sequences), np.intp)
        walk_positions[0] = np.arange(num_sequences) * (length + 1)
        for step in range(num_steps - 1):
            advances = (
                high_bits.take(walk_positions[step]) * self.coins[step, :, None]
            ) >> 15
            np.add(walk_positions[step], advances, out=walk_positions[step + 1])
        sampled = padded.take(
            walk_positions[self.positions, np.arange(num_walks)[:, None, None]]
        )
        hashes = np.arange(num_walks * _HASHES_PER_WALK, dtype=np.uint64).reshape(
            num_walks, -1, 1
        )
        for position in range(_POSITIONS_PER_HASH):
            hashes = hashes * GOLDEN_GAMMA + sampled[:, :, position]
        return mix64(hashes).reshape(num_walks * _HASHES_PER_WALK, num_sequences).T


@cache
def hasher_for(length: int, edits: int, recall: float) -> CgkHasher:
    """Build a hasher where sequences at edit distance ``edits`` collide with probability ``recall``.

    Rounds of walks are added until that fraction of simulated sequences collide with their edited
    copies. Each copy is truncated or padded to the original length to mimic a document window.
    """
    rng = np.random.default_rng([length, edits])
    originals = rng.integers(1, 1 << 64, (_TRIALS, length), np.uint64)
    missed_pairs = np.stack([originals, _apply_random_edits(originals, edits, rng)])
    rounds = []
    while not rounds or missed_pairs.shape[1] > (1 - recall) * _TRIALS:
        if len(rounds) == _MAX_ROUNDS:
            raise ValueError(
                f"recall {recall} is out of reach at {edits} edits in {length} words"
            )
        rounds.append(CgkHasher.draw(length, rng))
        original_hashes, edited_hashes = map(rounds[-1].hashes, missed_pairs)
        missed_pairs = missed_pairs[:, (original_hashes != edited_hashes).all(axis=1)]
    coins, positions = zip(
        *((hasher.coins, hasher.positions) for hasher in rounds), strict=True
    )
    return CgkHasher(np.concatenate(coins, axis=1), np.concatenate(positions))


def _apply_random_edits(
    sequences: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    num_sequences, length = sequences.shape
    columns = np.arange(length)
    for _ in range(edits):
        # A shift of -1 is an insertion, 0 a substitution and 1 a deletion.
        edit_position = rng.integers(0, length, (num_sequences, 1))
        shift = rng.integers(-1, 2, (num_sequences, 1))
        is_new_symbol = (columns == edit_position) & (shift <= 0)
        source_indices = np.where(
            is_new_symbol, length, columns + shift * (columns >= edit_position)
        )
        new_symbols = rng.integers(1, 1 << 64, (num_sequences, 1), np.uint64)
        sequences = np.take_along_axis(
            np.hstack([sequences, new_symbols]), source_indices, axis=1
        )
    return sequences


def least_edits(pattern: list, text: list) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers's bit-vector algorithm. ``vp``/``vn`` and ``hp``/``hn`` mark the positive/negative
    vertical and horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vn
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        min_distance = min(min_distance, distance)
        hp <<= 1
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return min_distance
