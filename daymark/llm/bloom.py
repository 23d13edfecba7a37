"""Log-frequency Bloom filter that stores approximate counts in about two bytes per doubling.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). Each count is quantized
to a level on a logarithmic scale, and its key is inserted once per level up to that one. A lookup
probes successive levels until the first miss, so it can overestimate a level but never
underestimate it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from daymark.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from daymark.llm.tally import assign_buckets

_BITS_PER_ENTRY = 14
_BITS_PER_PROBE = 5
# Minimum count and representative count for each level. Level 0 means the key is absent.
_LEVEL_THRESHOLDS = np.unique(np.ceil(1.5 ** np.arange(100)).astype(np.int64))
LEVEL_COUNTS = np.concatenate(
    [
        [0],
        np.sqrt(_LEVEL_THRESHOLDS[:-1] * (_LEVEL_THRESHOLDS[1:] - 1.0)),
        _LEVEL_THRESHOLDS[-1:],
    ]
)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale levels: 0 for zero, 1 for one, then one level per factor of 1.5."""
    return np.searchsorted(_LEVEL_THRESHOLDS, counts, side="right")


def build_shard(
    keys: np.ndarray, levels: np.ndarray, min_levels: np.ndarray
) -> np.ndarray:
    """Build a shard of 64-bit words, inserting each key from ``min_levels`` through ``levels``."""
    entry_counts = np.maximum(levels - min_levels + 1, 0)
    words = np.zeros(entry_counts.sum() * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    word_indices, masks = _probe(
        keys.repeat(entry_counts),
        concat_ranges(min_levels, entry_counts),
        np.uint64(len(words)),
    )
    np.bitwise_or.at(words, word_indices, masks)
    return words


@dataclass(frozen=True)
class ShardedBloomFilter:
    """Bloom filter sharded into equal key ranges, with shards concatenated at offsets ``bounds``."""

    words: np.ndarray
    bounds: np.ndarray

    def levels(self, keys: np.ndarray, min_levels: np.ndarray) -> np.ndarray:
        """Return each key's level by probing up from ``min_levels``, or 0 if the first probe misses."""
        shard_ids = assign_buckets(keys, len(self.bounds) - 1)
        shard_starts = self.bounds[shard_ids]
        shard_sizes = np.diff(self.bounds).view(np.uint64)[shard_ids]
        key_levels = np.zeros(len(keys), np.int64)
        active_indices = np.flatnonzero(shard_sizes)
        probe_levels = min_levels[active_indices]
        while len(active_indices):
            word_indices, masks = _probe(
                keys[active_indices], probe_levels, shard_sizes[active_indices]
            )
            words = self.words[shard_starts[active_indices] + word_indices]
            is_present = (words & masks == masks) & (probe_levels < len(LEVEL_COUNTS))
            active_indices = active_indices[is_present]
            probe_levels = probe_levels[is_present]
            key_levels[active_indices] = probe_levels
            probe_levels += 1
        return key_levels


def _probe(
    keys: np.ndarray, levels: np.ndarray, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each entry.

    All bits of an entry share one word, so each probe costs a single memory access.
    """
    hashes = mix64(keys + levels.view(np.uint64) * GOLDEN_GAMMA)
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << ((hashes >> np.uint64(6 * bit)) & np.uint64(63))
    return (((hashes >> np.uint64(32)) * shard_sizes) >> np.uint64(32)).view(
        np.int64
    ), masks
