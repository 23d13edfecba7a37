"""An adaptive context-mixing range coder for blocks of token ids.

Each block starts from an empty model and has its own checksums, so blocks can be decoded
independently. Coding is vectorized across a task's blocks, with one array operation per position.

Block layout (all values are little-endian):

====================== =====================================================================
uint32                 CRC-32 of the rest of the block
3 uint32, 1 uint8      number of ids, number of distinct ids, CRC-32 of the ids as uint32,
                       and the bytes per id in the next field
uint16 or uint32 each  the distinct ids in first-seen order; an id's index is its *symbol*
uint32 each            the range-coded symbols
====================== =====================================================================
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from daymark.llm.arrays import lengths_to_offsets

BLOCK_IDS = 4096

_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<IIIB")
_TOTAL_BITS = 24
_MAX_WEIGHT = np.int32((1 << _TOTAL_BITS) - (1 << 16))
_PERIOD = 8
_LEARNING_SHIFT = 2
_PAIR_SLOTS = 1024
_RECOUNT_UNTIL = {
    0: 32,
    32: 96,
    96: 256,
    256: 512,
    512: 1024,
    1024: 2048,
    2048: BLOCK_IDS,
}
_LOW_BITS = 30
_MIN_RANGE = 1 << _LOW_BITS


class CorruptDataError(ValueError):
    """Raised when stored data fails checksum validation."""


class _MixtureModel:
    """Next-symbol probabilities for each block, as integer frequencies out of ``2**_TOTAL_BITS``.

    The model is a weighted sum of four predictors: the last successor of the previous symbol
    (order 1), the last successor of the previous two (order 2), an unseen symbol, and the symbol
    counts so far (order 0). Every ``_PERIOD`` symbols, the weights shift towards the predictors
    that were correct. The cumulative frequency table (*slots*) is rebuilt at increasing intervals.
    """

    def __init__(self, history: np.ndarray, alphabet_size: int):
        n_blocks = history.shape[1]
        self._history = history
        self._counts = np.zeros((alphabet_size + 1, n_blocks), np.int16)
        # For locality, a symbol's first slot, slot count and successor share a cache line, and the
        # early symbols of all blocks, which tend to be the most frequent, share a few memory pages.
        self._records = np.zeros((alphabet_size + 1, n_blocks, 3), np.int16)
        fields = self._records.ravel()
        self._first_slot = fields
        self._slots = fields[1:]
        self._after_one = fields[2:]
        self._after_two = np.zeros(n_blocks * _PAIR_SLOTS, np.int16)
        self._one = self._rows = np.arange(n_blocks) * 3
        self._stride = np.intp(n_blocks * 3)
        self._two = self._pair_rows = np.arange(n_blocks) * _PAIR_SLOTS
        self._previous = np.zeros(n_blocks, np.int16)
        self._guesses = np.zeros((3, n_blocks), np.int16)
        self._right = np.zeros((_PERIOD, 3, n_blocks), bool)
        self._weights = np.repeat(
            np.int32([[1 << 19], [1 << 19], [3 << 22]]), n_blocks, axis=1
        )
        self._counted = 0

    def predict(self, position: int) -> None:
        """Prepare the model for ``position``. All earlier history must already be populated."""
        self._outcome = self._right[position % _PERIOD]
        if position % _PERIOD:
            return
        if position in _RECOUNT_UNTIL:
            self._recount(position)
        if position:
            # Credit at most one predictor per symbol so the total weight stays within _MAX_WEIGHT.
            hits = self._right
            hits[:, 1] &= ~hits[:, 2]
            hits[:, 0] &= ~(hits[:, 1] | hits[:, 2])
            target_weights = hits.view(np.int8).sum(axis=0, dtype=np.int8) * (
                _MAX_WEIGHT // _PERIOD
            )
            self._weights += (target_weights - self._weights) >> _LEARNING_SHIFT
        remaining_mass = (1 << _TOTAL_BITS) - self._weights.sum(axis=0, dtype=np.int32)
        self._unit = remaining_mass // (self._extra_slots + self._guesses[2] + _PERIOD)

    def _recount(self, position: int) -> None:
        n_blocks = len(self._rows)
        max_symbols = min(len(self._counts), _RECOUNT_UNTIL[position] + 1)
        counts = self._counts[:max_symbols]
        records = self._records[:max_symbols]
        block_indices = np.arange(n_blocks)
        flat_counts = self._counts.ravel()
        for symbols in self._history[self._counted : position]:
            np.add.at(
                flat_counts, block_indices + symbols * np.intp(n_blocks), np.int16(1)
            )
        records[:, :, 1] = slots = np.maximum(counts, 1)
        records[:, :, 0] = slots.cumsum(axis=0, dtype=np.int16) - slots
        self._extra_slots = position - self._guesses[2]
        self._counted, self._reach, self._slot_owners = position, max_symbols, None

    def symbols_at(self, cum_freqs: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the given cumulative frequencies."""
        if self._slot_owners is None:
            symbols = np.arange(self._reach, dtype=np.int16)
            lookup_tables = [
                symbols.repeat(row)
                for row in self._records[: self._reach, :, 1].T.copy()
            ]
            self._slot_owners = np.concatenate(lookup_tables)
            self._slot_rows = lengths_to_offsets([len(row) for row in lookup_tables])[
                :-1
            ]
        predictions = self._guesses[:2]
        weights = self._weights[:2]
        # Subtract the order-1 and order-2 mass below each cumulative frequency to find its slot.
        mass_below = (
            cum_freqs
            - self._first_slot.take(self._rows + predictions * self._stride)
            * self._unit
        )
        order2_first = predictions[1] < predictions[0]
        mass_below[0] -= weights[1] * order2_first
        mass_below[1] -= weights[0] * ~order2_first
        np.minimum(
            np.maximum(mass_below, np.zeros_like(mass_below)), weights, out=mass_below
        )
        slots = ((cum_freqs - mass_below[0] - mass_below[1]) / self._unit).astype(
            np.intp
        )
        np.minimum(slots, self._extra_slots + self._guesses[2], out=slots)
        return self._slot_owners.take(self._slot_rows + slots)

    def learn(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return each symbol's pre-update interval start and size."""
        predictions = self._guesses
        weights = self._weights
        indices = self._rows + symbols * self._stride
        hit_mass = weights * np.equal(predictions, symbols, out=self._outcome)
        mass_below = weights[:2] * (predictions[:2] < symbols)
        start = (
            self._first_slot.take(indices) * self._unit + mass_below[0] + mass_below[1]
        )
        size = (
            self._slots.take(indices) * self._unit
            + hit_mass[0]
            + hit_mass[1]
            + hit_mass[2]
        )

        self._after_one[self._one] = self._after_two[self._two] = symbols
        context_hash = (self._previous * np.int16(757) + symbols) & (_PAIR_SLOTS - 1)
        self._one, self._two, self._previous = (
            indices,
            self._pair_rows + context_hash,
            symbols,
        )
        predictions[0], predictions[1] = self._after_one.take(
            self._one
        ), self._after_two.take(self._two)
        predictions[2] += self._outcome[2]
        return start, size


def encode(ids: np.ndarray) -> list[bytes]:
    """Encode non-negative ids in blocks of ``BLOCK_IDS``. The last block may be shorter."""
    chunks = [ids[start : start + BLOCK_IDS] for start in range(0, len(ids), BLOCK_IDS)]
    if not chunks:
        return []
    symbols = np.zeros((len(chunks), len(chunks[0])), np.int16)
    alphabets = []
    lookup = np.empty(int(ids.max()) + 1, np.int16)
    positions = np.arange(BLOCK_IDS, dtype=np.int16)
    for row, chunk in zip(symbols, chunks, strict=True):
        chunk = chunk.astype(np.intp)
        lookup[chunk] = BLOCK_IDS
        np.minimum.at(lookup, chunk, positions[: len(chunk)])
        alphabet = chunk[lookup[chunk] == positions[: len(chunk)]]
        lookup[alphabet] = positions[: len(alphabet)]
        row[: len(chunk)] = lookup[chunk]
        alphabets.append(alphabet.astype("<u2" if alphabet.max() < 1 << 16 else "<u4"))
    symbols = np.ascontiguousarray(symbols.T)
    payloads = _encode_symbols(symbols, max(map(len, alphabets)))
    blocks = []
    for chunk, alphabet, payload in zip(chunks, alphabets, payloads, strict=True):
        checksum = zlib.crc32(chunk.astype("<u4"))
        header = _HEADER.pack(len(chunk), len(alphabet), checksum, alphabet.itemsize)
        body = header + alphabet.tobytes() + payload
        blocks.append(_CHECKSUM.pack(zlib.crc32(body)) + body)
    return blocks


def decode(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode blocks and concatenate their ids. Raises :class:`CorruptDataError` on corruption."""
    if not blocks:
        return np.empty(0, "<u4")
    lengths, checksums, alphabets, payloads = zip(
        *map(_parse_block, blocks), strict=True
    )
    symbols = _decode_symbols(payloads, max(lengths), max(map(len, alphabets)))
    symbols = np.ascontiguousarray(symbols.T)
    offsets = lengths_to_offsets(lengths)
    ids = np.empty(offsets[-1], "<u4")
    for index, alphabet in enumerate(alphabets):
        chunk = ids[offsets[index] : offsets[index + 1]]
        chunk[:] = alphabet.take(symbols[index, : len(chunk)])
        if zlib.crc32(chunk) != checksums[index]:
            raise CorruptDataError(
                f"block {index} does not decode to the ids that were written"
            )
    return ids


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    body = memoryview(block)[_CHECKSUM.size :]
    if len(body) < _HEADER.size or _CHECKSUM.unpack_from(block) != (zlib.crc32(body),):
        raise CorruptDataError("a block does not match its checksum")
    length, alphabet_size, checksum, id_bytes = _HEADER.unpack_from(body)
    alphabet = np.frombuffer(body, f"<u{id_bytes}", alphabet_size, _HEADER.size)
    payload = np.frombuffer(body, "<u4", offset=_HEADER.size + alphabet.nbytes)
    return length, checksum, alphabet, payload


def _encode_symbols(symbols: np.ndarray, alphabet_size: int) -> list[bytes]:
    """Range-encode each block with a 62-bit interval, emitting the top 32 bits to renormalize."""
    n_steps, n_blocks = symbols.shape
    model = _MixtureModel(symbols, alphabet_size)
    low = np.zeros(n_blocks, np.int64)
    width = np.full(n_blocks, _MIN_RANGE << 32)
    words = np.zeros((n_steps + 1) * n_blocks, "<u4")
    cursor = np.arange(n_blocks)

    def emit_words(block_indices: np.ndarray, values: np.ndarray) -> None:
        indices = cursor[block_indices]
        words[indices] = values
        cursor[block_indices] = indices + n_blocks
        carry_indices = indices[values >= 1 << 32]
        while len(carry_indices):
            carry_indices -= n_blocks
            words[carry_indices] += 1
            carry_indices = carry_indices[words[carry_indices] == 0]

    for position in range(n_steps):
        model.predict(position)
        start, size = model.learn(symbols[position])
        width >>= _TOTAL_BITS
        low += width * start
        width *= size
        renorm_blocks = (width < _MIN_RANGE).nonzero()[0]
        renorm_low = low[renorm_blocks]
        emit_words(renorm_blocks, renorm_low >> _LOW_BITS)
        low[renorm_blocks] = (renorm_low & (_MIN_RANGE - 1)) << 32
        width[renorm_blocks] <<= 32
    emit_words(np.arange(n_blocks), (low + (_MIN_RANGE - 1)) >> _LOW_BITS)
    return [words[block:end:n_blocks].tobytes() for block, end in enumerate(cursor)]


def _decode_symbols(
    payloads: Sequence[np.ndarray], n_steps: int, alphabet_size: int
) -> np.ndarray:
    n_blocks = len(payloads)
    words = np.zeros((max(map(len, payloads)) + 2, n_blocks), np.uint32)
    for block, payload in enumerate(payloads):
        words[: len(payload), block] = payload
    # The interval ends two bits before a word boundary, so realign the refill words to match.
    refills = ((words[:-1] << _LOW_BITS) | (words[1:] >> (32 - _LOW_BITS))).ravel()
    offset = (words[0].astype(np.int64) << _LOW_BITS) | (words[1] >> (32 - _LOW_BITS))
    width = np.full(n_blocks, _MIN_RANGE << 32)
    cursor = np.arange(n_blocks) + n_blocks
    symbols = np.zeros((n_steps, n_blocks), np.int16)
    model = _MixtureModel(symbols, alphabet_size)
    for position in range(n_steps):
        model.predict(position)
        width >>= _TOTAL_BITS
        # Short blocks decode past the end of their payload. Those symbols are discarded, so their
        # table lookups only need to stay in bounds.
        cum_freqs = (offset // width).astype(np.int32) & ((1 << _TOTAL_BITS) - 1)
        np.minimum(
            model.symbols_at(cum_freqs), alphabet_size - 1, out=symbols[position]
        )
        start, size = model.learn(symbols[position])
        offset -= width * start
        width *= size
        renorm_blocks = (width < _MIN_RANGE).nonzero()[0]
        indices = cursor[renorm_blocks]
        offset[renorm_blocks] = (offset[renorm_blocks] << 32) | refills.take(
            indices, mode="clip"
        )
        cursor[renorm_blocks] = indices + n_blocks
        width[renorm_blocks] <<= 32
    return symbols
