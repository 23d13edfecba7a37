"""NumPy helpers for the work inside one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values. Different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)`` for each start and length, end to end."""
    bounds = lengths_to_offsets(lengths)
    values = np.repeat(starts - bounds[:-1], lengths)
    values += np.arange(bounds[-1])
    return values


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs in some column from the row before."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open spans."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0..size-1`` and links between them, the least node that each can reach."""
    least = np.arange(size)
    while len(left):
        np.minimum.at(least, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := least[least], least):
            least = above
        left, right = least[left], least[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return least


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns of one length. Byte planes are stored apart, as most are zero."""
    table = np.empty((len(columns), len(columns[0])), "<i8")
    for row, column in zip(table, columns, strict=True):
        row[:] = column
    return zstandard.compress(table.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def unpack(packed: bytes, columns: int) -> np.ndarray:
    """Undo :func:`pack`, giving a signed 64-bit array with one row per column."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(list(planes), axis=1).view("<i8").reshape(columns, -1)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """An Arrow list column made of consecutive pieces of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """An Arrow binary column with the bytes of ``values`` between consecutive bounds."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of the values of an Arrow text or binary column, and their bytes end to end."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )
