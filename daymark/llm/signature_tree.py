"""Signature trees over sets of hashed shingles, with a dual-tree traversal for similarity joins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from daymark.llm.arrays import segment_ids, concat_ranges, run_start_mask

FANOUT = 4
_MAX_BITS = 1 << 16
_WORDS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class PackedSets:
    """Sets of 64-bit integers concatenated in ``elements``. Set ``i`` has size ``lengths[i]``."""

    lengths: np.ndarray
    elements: np.ndarray


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one depth of a tree. The children of node ``n`` start at index ``n * FANOUT``.

    Each node stores the bitwise OR of its descendant sets' bitmaps and their size range. Elements
    of a set can hash to the same bit, and ``hidden`` is the maximum number of elements that any
    descendant set lost to such collisions.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> TreeLevel:
        child_starts = np.arange(0, len(self), FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
            np.maximum.reduceat(self.hidden, child_starts),
        )


def bitmap_bits(max_set_size: int) -> int:
    """Choose a bitmap width that stays sparse for a set of ``max_set_size`` elements."""
    return min(max(256, 1 << (4 * int(max_set_size)).bit_length()), _MAX_BITS)


def build_leaves(sets: PackedSets, sizes: np.ndarray, n_bits: int) -> TreeLevel:
    """Build one leaf per set. ``sizes`` includes elements pruned for being unique to one set."""
    bitmaps = _build_bitmaps(
        len(sizes), n_bits, segment_ids(sets.lengths), sets.elements & (n_bits - 1)
    )
    popcounts = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    return TreeLevel(bitmaps, sizes, sizes, sets.lengths - popcounts)


def is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Test whether Jaccard similarity is at least ``threshold_pct``, using exact arithmetic."""
    return 100 * overlap >= threshold_pct * (size_sum - overlap)


def traverse(
    left: TreeLevel, right: TreeLevel, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate node pairs whose overlap upper bound meets the similarity threshold.

    Both trees are descended together, so a pair is only evaluated if its parent pair was not
    pruned. A self-join returns each pair once, with the lower node index first.
    """
    if len(left) == len(right) == 1:
        a = b = np.zeros(1, np.int64)
    else:
        left_parents = left.parents()
        a, b = traverse(
            left_parents,
            left_parents if left is right else right.parents(),
            threshold_pct,
        )
        child_a, child_b = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
        a = (a[:, None] * FANOUT + child_a).ravel()
        b = (b[:, None] * FANOUT + child_b).ravel()
        is_valid = (a < len(left)) & (b < len(right)) & ((a <= b) | (left is not right))
        a, b = a[is_valid], b[is_valid]
    max_overlap = _common_bits(left.bitmaps, right.bitmaps, a, b)
    max_overlap += np.minimum(left.hidden[a], right.hidden[b])
    max_overlap = np.minimum(max_overlap, np.minimum(left.largest[a], right.largest[b]))
    is_candidate = is_similar(
        max_overlap, left.smallest[a] + right.smallest[b], threshold_pct
    )
    return a[is_candidate], b[is_candidate]


def intersection_sizes(
    left: PackedSets, right: PackedSets, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each left set ``a[i]`` with right set ``b[i]``."""
    overlaps = np.zeros(len(a), np.int64)
    if not (len(a) and len(left.elements) and len(right.elements)):
        return overlaps
    vocab = np.sort(left.elements)
    vocab = vocab[run_start_mask(vocab)]
    for start in range(0, len(vocab), _MAX_BITS):
        vocab_chunk = vocab[start : start + _MAX_BITS]
        left_bitmaps = _exact_bitmaps(left, vocab_chunk)
        right_bitmaps = (
            left_bitmaps if left is right else _exact_bitmaps(right, vocab_chunk)
        )
        overlaps += _common_bits(left_bitmaps, right_bitmaps, a, b)
    return overlaps


def reorder_sets(sets: PackedSets, order: np.ndarray) -> PackedSets:
    starts = (np.cumsum(sets.lengths) - sets.lengths)[order]
    lengths = sets.lengths[order]
    return PackedSets(lengths, sets.elements[concat_ranges(starts, lengths)])


def _exact_bitmaps(sets: PackedSets, vocab: np.ndarray) -> np.ndarray:
    bit_indices = np.minimum(np.searchsorted(vocab, sets.elements), len(vocab) - 1)
    in_vocab = vocab[bit_indices] == sets.elements
    set_ids = segment_ids(sets.lengths)
    return _build_bitmaps(
        len(sets.lengths), len(vocab), set_ids[in_vocab], bit_indices[in_vocab]
    )


def _build_bitmaps(
    count: int, n_bits: int, rows: np.ndarray, bit_indices: np.ndarray
) -> np.ndarray:
    n_words = -(-n_bits // 64)
    bitmaps = np.zeros(count * n_words, np.uint64)
    np.bitwise_or.at(
        bitmaps,
        rows * n_words + (bit_indices >> 6),
        (1 << (bit_indices & 63)).view(np.uint64),
    )
    return bitmaps.reshape(count, n_words)


def _common_bits(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(a), np.int64)
    batch_size = max(1, _WORDS_AT_ONCE // left.shape[1])
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        intersection = left.take(a[batch], axis=0)
        intersection &= right.take(b[batch], axis=0)
        counts[batch] = np.bitwise_count(intersection).sum(axis=1, dtype=np.int32)
    return counts
