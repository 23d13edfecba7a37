"""Vectorized whitespace tokenization and word hashing, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daymark.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    get_binary_buffers,
    mix64,
    concat_ranges,
    run_start_mask,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 4 << 20
ROW_BYTES = 32


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text column into row slices of about ``chunk_bytes`` to bound memory usage."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    chunk_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


@dataclass(frozen=True)
class Words:
    """The matches of ``WORD_PATTERN`` in a batch of texts. A null text has no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        # Padding separates the texts and keeps an 8-byte read from within any word in bounds.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" " * 8
        )
        offsets, data = get_binary_buffers(padded)
        is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._eight_bytes(self.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            tail_counts = (lengths[long_words] - 1) >> 3
            block_offsets = concat_ranges(1, tail_counts) << 3
            word_idx = np.repeat(long_words, tail_counts)
            tail_blocks = self._eight_bytes(
                self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
            )
            tail_blocks -= block_offsets.view(np.uint64) * GOLDEN_GAMMA
            hashes[long_words] = mix64(
                hashes[long_words]
                + np.add.reduceat(
                    mix64(tail_blocks), lengths_to_offsets(tail_counts)[:-1]
                )
            )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        return sliding_view[starts] << (np.maximum(8 - lengths, 0) << 3).view(np.uint64)

    def spaced(self) -> pa.Array:
        """Return each word plus one space, stored contiguously so any word range reads as text."""
        data = self.data.copy()
        keep_mask = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        data[self.ends] = 0x20
        keep_mask[self.ends] = True
        return to_binary_array(
            lengths_to_offsets(self.ends - self.starts + 1), data[keep_mask]
        )


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram of ``n`` consecutive words, indexed by the position of its first word."""
    count = max(len(word_hashes) - n + 1, 0)
    ngrams = word_hashes[:count].copy()
    for offset in range(1, n):
        ngrams *= GOLDEN_GAMMA
        ngrams += word_hashes[offset : offset + count]
    return mix64(ngrams)
