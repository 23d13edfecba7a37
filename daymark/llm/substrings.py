"""Exact substring deduplication using super-k-mer partitioning of word windows.

A window's *minimiser* is the minimum hash of its short n-grams, so equal windows have equal
minimisers, and adjacent windows usually share one. Consecutive windows with the same minimiser are
shuffled to its bucket as a single string, a super-k-mer, which costs about three words per window
instead of a whole window. Each bucket sorts its windows and compares the actual words, so hashes
only determine partitioning and never whether a window is a duplicate.

Two optimisations limit bucket size. A super-k-mer that repeats within an input chunk is shuffled
only once. Hot minimisers, which boilerplate puts into many distinct windows, are not used as keys:
each of those windows is partitioned by its own hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm import frames
from daymark.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_binary_buffers,
    span_mask,
    mix64,
    segment_ids,
    pack,
    concat_ranges,
    run_start_mask,
    unpack,
)
from daymark.llm.tally import assign_buckets
from daymark.llm.words import Words, ngram_hashes, chunk_slices
from daymark.session import ship_package

_MINIMISER_WORDS = 4
_MAX_HOT_MINIMISERS = 200_000
_CLEANED = (
    "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, "
    "text string"
)


def remove_repeats(
    docs: DataFrame,
    width: int = 20,
    bucket_bytes: int = 2 << 20,
    hot_threshold: int = 128,
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that has an earlier occurrence.

    Earlier means in a smaller ``doc_id``, or at a lower position in the same document. Words are
    compared exactly, and all windows are evaluated against the original input. A null text has no
    words, and nothing is removed from a text shorter than a window. Rows with a null id are
    dropped. Rows that share an id count as one document, not as duplicates of each other: each is
    returned without the positions removed from any of them. Other columns are ignored.
    ``bucket_bytes`` and ``hot_threshold`` only affect task size.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` half-open spans of word
    positions, and the remaining words joined by single spaces as ``text``.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    ship_package(docs.sparkSession)
    texts = frames.select_texts_with_id(docs)
    spans = _find_repeated_spans(texts, width, bucket_bytes, hot_threshold)
    spans = spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _remove_spans(batch[rows]) for rows in chunk_slices(batch["text"])
            )

    return texts.join(frames.settle(spans), "doc_id", "left").mapInArrow(
        clean_batches, _CLEANED
    )


@dataclass(frozen=True)
class _SuperKmers:
    """A batch of super-k-mers, each covering ``windows`` consecutive windows from word ``start``.

    An empty ``text`` marks a super-k-mer that is already known to be a duplicate.
    """

    doc_id: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    text: pa.Array

    def take(self, rows: np.ndarray) -> _SuperKmers:
        return _SuperKmers(
            self.doc_id[rows],
            self.start[rows],
            self.windows[rows],
            self.text.take(rows),
        )

    @classmethod
    def joined(cls, parts: list[_SuperKmers]) -> _SuperKmers:
        columns = zip(
            *((part.doc_id, part.start, part.windows) for part in parts), strict=True
        )
        return cls(
            *map(np.concatenate, columns),
            pa.concat_arrays([part.text for part in parts]),
        )


def _find_repeated_spans(
    texts: DataFrame, width: int, bucket_bytes: int, hot_threshold: int
) -> DataFrame:
    """Return ``(doc_id, start, end)`` spans covering exactly the duplicate words. May overlap."""
    n_buckets = frames.groups_for(texts, frames.text_bytes(texts), bucket_bytes)
    hot = texts.sparkSession.sparkContext.broadcast(
        _find_hot_minimisers(texts, width, hot_threshold)
    )

    def emit_super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                yield _serialize_super_kmers(
                    batch[rows].sort_by("doc_id"), width, hot.value, n_buckets
                )

    def find_bucket_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        buffer_bytes = 0
        max_bytes = 6 * bucket_bytes
        for batch in batches:
            for numbers, text in zip(batch["numbers"], batch["text"], strict=True):
                buffer.append(_deserialize_super_kmers(numbers.as_py(), text.as_py()))
                buffer_bytes += buffer[-1].text.nbytes
                if buffer_bytes > max_bytes:
                    # Later input cannot make a duplicate unique, so duplicates can be flushed now.
                    spans, remaining = _find_repeats(_SuperKmers.joined(buffer), width)
                    buffer = [remaining]
                    buffer_bytes = remaining.text.nbytes
                    max_bytes = max(max_bytes, 2 * buffer_bytes)
                    yield spans
        yield _find_repeats(_SuperKmers.joined(buffer), width)[0]

    messages = texts.mapInArrow(
        emit_super_kmers, "bucket int, numbers binary, text binary"
    )
    messages = frames.by_number(messages, "bucket", n_buckets)
    return messages.applyInArrow(
        find_bucket_repeats, "doc_id long, start long, end long"
    )


def _compute_minimisers(
    words: Words, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, first word index and minimiser of every window."""
    ngram_size = min(_MINIMISER_WORDS, width)
    min_hashes = ngram_hashes(hashes, ngram_size)
    n_covered = 1
    while step := min(n_covered, width - ngram_size + 1 - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    window_counts = np.maximum(words.counts - width + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    return segment_ids(window_counts), window_starts, min_hashes[window_starts]


def _window_hashes(
    hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    combined = np.zeros(len(window_starts), np.uint64)
    for offset in range(width):
        combined = combined * GOLDEN_GAMMA + hashes[window_starts + offset]
    return combined


def _find_hot_minimisers(
    texts: DataFrame, width: int, hot_threshold: int
) -> np.ndarray:
    """Return the minimisers shared by the most distinct super-k-mers.

    The selection only affects partitioning, so results are exact whichever are chosen.
    """

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                words = Words.of(batch["text"][rows])
                hashes = words.hashes()
                doc_idx, window_starts, keys = _compute_minimisers(words, hashes, width)
                is_run_start = run_start_mask(doc_idx, keys)
                contexts = _window_hashes(hashes, window_starts[is_run_start], width)
                unique_idx = np.unique(contexts, return_index=True)[1]
                keys, counts = np.unique(
                    keys[is_run_start][unique_idx].view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {"key": keys[counts > 1], "contexts": counts[counts > 1]}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_contexts, "key long, contexts long"
    )
    totals = frames.settle(
        partial_counts.groupBy("key").agg(F.sum("contexts").alias("contexts"))
    )
    # At most _MAX_HOT_MINIMISERS keys can reach this count, which bounds the collect below.
    min_count = frames.count_partitions(
        *frames.collect_sums(totals, "contexts"), _MAX_HOT_MINIMISERS
    )
    hot_minimisers = totals.filter(F.col("contexts") >= max(hot_threshold, min_count))
    keys = [row.key for row in hot_minimisers.collect()]
    return np.array(keys, np.int64).view(np.uint64)


def _serialize_super_kmers(
    docs: pa.RecordBatch, width: int, hot: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Serialize super-k-mers into one compressed row per bucket. ``docs`` must be sorted by id."""
    words = Words.of(docs["text"])
    hashes = words.hashes()
    doc_idx, window_starts, keys = _compute_minimisers(words, hashes, width)
    is_hot = pc.is_in(keys, pa.array(hot)).to_numpy(zero_copy_only=False)
    keys[is_hot] = _window_hashes(hashes, window_starts[is_hot], width)
    run_starts = np.flatnonzero(run_start_mask(doc_idx, keys))
    window_counts = np.diff(run_starts, append=len(keys))
    doc_idx = doc_idx[run_starts]
    window_starts = window_starts[run_starts]
    keys = keys[run_starts]
    doc_id = docs["doc_id"].to_numpy()[doc_idx]
    start = window_starts - words.bounds[doc_idx]

    offsets, data = get_binary_buffers(words.spaced())
    data = data.tobytes()
    ends = window_starts + window_counts + width - 1
    byte_ranges = zip(
        offsets[window_starts].tolist(), offsets[ends].tolist(), strict=True
    )
    text = pa.array([data[begin:end] for begin, end in byte_ranges], pa.binary())
    codes = text.dictionary_encode().indices.to_numpy()
    first_idx = np.unique(codes, return_index=True)[1][codes]
    is_repeat = (doc_id > doc_id[first_idx]) | (start > start[first_idx])
    keys[is_repeat] = doc_id[is_repeat].view(np.uint64) * GOLDEN_GAMMA + start[
        is_repeat
    ].view(np.uint64)

    bucket = assign_buckets(mix64(keys), n_buckets)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    doc_id = doc_id[order]
    start = start[order]
    window_counts = window_counts[order]
    offsets, data = get_binary_buffers(
        text.take(pa.array(order, mask=is_repeat[order]))
    )
    numbers = np.stack([doc_id, start, window_counts, np.diff(offsets)])
    run_starts = np.flatnonzero(run_start_mask(bucket))
    bucket_ranges = list(pairwise([*run_starts, len(bucket)]))
    compress = zstandard.ZstdCompressor(1).compress
    compressed = [compress(data[offsets[a] : offsets[b]]) for a, b in bucket_ranges]
    return pa.record_batch(
        {
            "bucket": bucket[run_starts],
            "numbers": pa.array(
                [pack(*numbers[:, a:b]) for a, b in bucket_ranges], pa.binary()
            ),
            "text": pa.array(compressed, pa.binary()),
        }
    )


def _deserialize_super_kmers(numbers: bytes, text: bytes) -> _SuperKmers:
    *columns, lengths = unpack(numbers, 4)
    data = np.frombuffer(zstandard.decompress(text), np.uint8)
    return _SuperKmers(*columns, to_binary_array(lengths_to_offsets(lengths), data))


def _find_repeats(kmers: _SuperKmers, width: int) -> tuple[pa.RecordBatch, _SuperKmers]:
    """Return the spans of duplicate windows, and the super-k-mers with any non-duplicate window."""
    kmers = kmers.take(np.lexsort((kmers.start, kmers.doc_id)))
    offsets, data = get_binary_buffers(kmers.text)
    has_text = np.diff(offsets) > 0
    kmer_idx = segment_ids(kmers.windows)
    starts = concat_ranges(kmers.start, kmers.windows)
    is_repeat = ~has_text[kmer_idx]
    if has_text.any():
        words = to_binary_array(np.append(0, np.flatnonzero(data == 0x20) + 1), data)
        codes = words.dictionary_encode().indices.to_numpy()
        counts = kmers.windows[has_text]
        window_starts = concat_ranges(
            lengths_to_offsets(counts + width - 1)[:-1], counts
        )
        order, run_starts = sort_windows(codes, window_starts, width)
        order = np.flatnonzero(~is_repeat)[order]
        is_repeat[order] = _has_earlier_occurrence(
            kmers.doc_id[kmer_idx[order]], starts[order], run_starts
        )
    run_starts = np.flatnonzero(run_start_mask(kmer_idx, is_repeat))
    lengths = np.diff(run_starts, append=len(kmer_idx))[is_repeat[run_starts]]
    run_starts = run_starts[is_repeat[run_starts]]
    spans = {
        "doc_id": kmers.doc_id[kmer_idx[run_starts]],
        "start": starts[run_starts],
        "end": starts[run_starts] + lengths + width - 1,
    }
    remaining_idx = kmer_idx[~is_repeat]
    return pa.record_batch(spans), kmers.take(
        remaining_idx[run_start_mask(remaining_idx)]
    )


def sort_windows(
    codes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal windows of word codes, and a mask of the group starts.

    Windows are sorted by hash. On a hash collision, all are sorted word by word instead.
    """
    windows = sliding_window_view(codes, width)
    hashes = _window_hashes(mix64(codes.astype(np.uint64)), starts, width)
    order = np.argsort(hashes)
    is_group_start = run_start_mask(hashes[order])
    ties = np.flatnonzero(~is_group_start)
    if not np.array_equal(
        windows[starts[order[ties]]], windows[starts[order[ties - 1]]]
    ):
        order = np.lexsort(windows[starts].T)
        is_group_start = run_start_mask(*windows[starts[order]].T)
    return order, is_group_start


def _has_earlier_occurrence(
    doc_id: np.ndarray, start: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    group_starts = np.flatnonzero(is_group_start)
    group_idx = np.cumsum(is_group_start) - 1
    is_later_doc = doc_id > np.minimum.reduceat(doc_id, group_starts)[group_idx]
    start = np.where(is_later_doc, np.iinfo(np.int64).max, start)
    return start > np.minimum.reduceat(start, group_starts)[group_idx]


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(docs["text"])
    span_doc_idx = segment_ids(docs["spans"].value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        words.bounds[span_doc_idx]
        + np.minimum(positions.to_numpy(), words.counts[span_doc_idx])
        for positions in docs["spans"].flatten().flatten()
    )
    is_removed = span_mask(len(words.starts), starts, ends)
    doc_idx = segment_ids(words.counts)
    run_starts = np.flatnonzero(run_start_mask(doc_idx, is_removed))
    lengths = np.diff(run_starts, append=len(is_removed))[is_removed[run_starts]]
    run_starts = run_starts[is_removed[run_starts]]
    starts = run_starts - words.bounds[doc_idx[run_starts]]
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    n_removed = np.bincount(doc_idx[is_removed], minlength=len(docs))
    offsets, data = get_binary_buffers(words.spaced().filter(~is_removed))
    cleaned_text = to_binary_array(
        offsets[lengths_to_offsets(words.counts - n_removed)], data
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": to_list_array(
                np.bincount(doc_idx[run_starts], minlength=len(docs)), spans
            ),
            "text": pc.ascii_rtrim(cleaned_text.view(pa.string()), " "),
        }
    )
