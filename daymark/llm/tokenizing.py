"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import string
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daymark.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_binary_buffers,
)

_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_BYTES = 32 << 20
_OTHER, _BLANK, _MARK, _LOWER, _UPPER = range(5)
# The Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETS_END = 0x0530
_PROBE = (
    " It's  a\ttest,\nof 12 34\r\nWHITE\x0bspace\x0c. É ́e 's The end. camelCase Größe"
)
_PROBE += "".join(f" a{mark}b" for mark in string.punctuation)


class Encoder:
    """Encodes texts to the same ids as the library, without special tokens, padding or truncation.

    If a tokenizer drops whitespace, ignores case and splits on punctuation, a text can be encoded
    word by word. Each distinct word is then tokenized once and stored in a bounded cache, which is
    many times faster. A probe text checks whether this fast path applies. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        all_bracketed = all(
            text[0] + text[-1] in ("<>", "[]") and " " not in text
            for text in added_tokens
        )
        self.by_word = bool(
            all_bracketed and tokenizer.normalizer and tokenizer.pre_tokenizer
        )
        if self.by_word:
            self._kinds, self._spellings = (
                _byte_kinds(added_tokens),
                self._letter_spellings(),
            )
            self.by_word = self.encode(pa.array([_PROBE]))[1].tolist() == self._ids_of(
                _PROBE
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text (zero for null) and the concatenated token ids."""
        if not self.by_word:
            ids_per_text = [
                np.array(self._ids_of(text or ""), np.int32)
                for text in texts.to_pylist()
            ]
            return np.array([len(ids) for ids in ids_per_text]), np.concatenate(
                ids_per_text
            )
        words, offsets = _pretokenize(texts, self._kinds)
        dict_encoded = words.dictionary_encode()
        ids = self._of_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            np.diff(lengths_to_offsets(ids.value_lengths().to_numpy())[offsets]),
            ids.flatten().to_numpy(),
        )

    def _of_distinct(self, words: pa.Array) -> pa.Array:
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > _REMEMBERED_BYTES
        ):
            # Frequent words tend to be cached early, so evict the newest entries.
            n_retained = len(self._words) * 7 // 8
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        matches = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached))
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays([self._ids, self._of_new(uncached)])
        return self._ids.take(cache_idx)

    def _of_new(self, words: pa.Array) -> pa.Array:
        """Tokenize uncached words. For speed, words of plain letters go directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings
        is_plain = frozenset(map(chr, char_map)).issuperset
        ids = []
        offsets = [0]
        for word in words.to_numpy(zero_copy_only=False):
            if is_plain(word):
                ids += [token.id for token in tokenize(word.translate(char_map))]
            else:
                ids += self._ids_of(word)
            offsets.append(len(ids))
        return to_list_array(np.diff(offsets), np.array(ids, np.int32))

    def _letter_spellings(self) -> dict[int, str]:
        """Map letters to their normalized forms, skipping any that split or alter a word."""

        def preprocess(text: str) -> list[str]:
            normalized = self._tokenizer.normalizer.normalize_str(text)
            return [
                piece
                for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalized
                )
            ]

        characters = map(chr, range(_ALPHABETS_END))
        letters = (c for c in characters if unicodedata.category(c) in ("Ll", "Lu"))
        char_map = {c: "".join(preprocess(c)) for c in letters}
        return {
            ord(c): text
            for c, text in char_map.items()
            if preprocess(f"a{c}a") == [f"a{text}a"]
        }

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _pretokenize(texts: pa.Array, kinds: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts using the byte class table ``kinds``. Return the words and per-text offsets.

    To reduce the number of distinct words, punctuation after a letter starts a new word, and an
    initial capital is lowercased.
    """
    padded = pc.binary_join_element_wise(
        b"", texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    offsets, data = get_binary_buffers(padded)
    kind = np.frombuffer(data.tobytes().translate(kinds), np.uint8)
    data = data.copy()
    is_boundary = (kind[1:] != _BLANK) & (kind[:-1] == _BLANK)
    punct_idx = np.flatnonzero(kind == _MARK)
    # 0xC3 is the UTF-8 lead byte of Latin-1 letters, but also of the multiply and divide signs.
    follows_accent = (data[punct_idx - 2] == 0xC3) & (
        data[punct_idx - 1] | 0x20 != 0xB7
    )
    is_boundary[punct_idx[(kind[punct_idx - 1] >= _LOWER) | follows_accent] - 1] = True
    starts = np.flatnonzero(is_boundary) + 1
    upper_idx = starts[kind.take(starts) == _UPPER]
    data[upper_idx[kind[upper_idx + 1] == _LOWER]] += ord("a") - ord("A")
    words = to_binary_array(np.append(starts, len(data)), data).view(pa.string())
    return pc.ascii_rtrim_whitespace(words), np.searchsorted(starts, offsets)


def _byte_kinds(added_tokens: list[str]) -> bytes:
    """Build the byte class lookup table.

    Characters used in added tokens are not classed as punctuation, to avoid splitting those tokens.
    """
    punctuation = set(string.punctuation).difference(*added_tokens)
    chars_by_kind = {
        _BLANK: string.whitespace,
        _MARK: punctuation,
        _LOWER: string.ascii_lowercase,
        _UPPER: string.ascii_uppercase,
    }
    kinds = {ord(char): kind for kind, chars in chars_by_kind.items() for char in chars}
    return bytes(kinds.get(byte, _OTHER) for byte in range(256))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return a cached encoder shared by the tasks in a worker process."""
    return Encoder(definition)
