"""Detect benchmark contamination in documents using fuzzy matching.

An item matches a document if some span of the document is within a few word edits of it, ignoring
case and punctuation. Each sliding window of the item's length is hashed with
:mod:`daymark.llm.cgk`, and collisions are verified by computing the exact edit distance.

One edit changes at most ``q`` of an item's word q-grams. Windows that share too few q-grams with
the benchmark to match any item are filtered out before hashing, with no loss of recall. Long items
are searched in segments, since at least one segment must have no more than its share of the edits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm import cgk, frames
from daymark.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    concat_ranges,
    run_start_mask,
)
from daymark.llm.words import ROW_BYTES, Words, ngram_hashes, chunk_slices
from daymark.operators.distribution import join_skewed
from daymark.session import ship_package

INDEX_BYTES = 1 << 20

_SEGMENT_WORDS = 64
_WALKS_PER_BATCH = 1 << 13
_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64())]))
_MATCHES_TYPE = "array<struct<item_id: long, edits: long>>"

# Maps a text column name to a column of matches against one index.
_Matcher = Callable[[str], Column]


def with_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    output_col: str = "matches",
    edit_percent: int = 25,
    recall: float = 0.98,
    min_words: int = 5,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add or replace ``output_col`` with the ``(item_id, edits)`` matches found in each ``text``.

    An item of ``n`` words matches with up to ``n * edit_percent // 100`` edits. Exact matches are
    always found, matches at the edit limit are found with probability ``recall``, and there are no
    false positives. Null or empty texts have no matches, and all rows are preserved. Items with a
    null ID or fewer than ``min_words`` words are not evidence of leakage and are ignored. If items
    share an ID, the smallest edit distance is reported.

    The benchmark is broadcast as an index, or split into several if its text exceeds
    ``index_bytes``. Each index requires one pass over the texts, and only the matches from each
    pass are retained.
    """
    if not 0 <= edit_percent <= 40 or not 0 < recall < 1 or min_words < 1:
        raise ValueError(
            "need an edit_percent up to 40, a recall below 1 and a positive min_words"
        )
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), _valid_text()
    ).dropna()

    def build_shard_matcher(shard_df: DataFrame) -> _Matcher:
        return _make_matcher(
            docs_df,
            BenchmarkIndex.of(shard_df.toArrow(), edit_percent, recall, min_words),
        )

    rows_df = docs_df.select(F.struct("*").alias("row"), _valid_text())
    if frames.text_bytes(items_df) <= index_bytes:
        rows_df = rows_df.withColumn("found", build_shard_matcher(items_df)("text"))
    else:
        rows_df = _apply_matchers(
            rows_df, map(build_shard_matcher, split_items(items_df, index_bytes))
        )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs_df.columns if name != output_col
    ]
    return rows_df.select(*passthrough_cols, F.array_sort("found").alias(output_col))


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **match_options
) -> DataFrame:
    """Drop documents where :func:`with_matches` finds a match, leaving other rows unchanged."""
    wrapped_df = docs_df.select(F.struct("*").alias("whole"), "text")
    return (
        with_matches(wrapped_df, benchmark_df, **match_options)
        .filter("size(matches) = 0")
        .select("whole.*")
    )


def split_items(items_df: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Deduplicate items and split them into shards of about ``index_bytes``.

    A shard may exceed the limit by less than the size of its last item.
    """
    size_exprs = {"before": F.octet_length("text") + ROW_BYTES}
    offsets_df = frames.with_prefix_sums(
        items_df.distinct(), size_exprs, ["item_id", "text"]
    )
    sharded_df = frames.settle(
        offsets_df.selectExpr("item_id", "text", f"before DIV {index_bytes} AS part")
    )
    shard_ids = sharded_df.select("part").distinct().collect()
    return [
        sharded_df.filter(F.col("part") == shard_id).drop("part")
        for (shard_id,) in sorted(shard_ids)
    ]


def _apply_matchers(rows_df: DataFrame, matchers: Iterable[_Matcher]) -> DataFrame:
    """Run all matchers on ``text`` and return each ``row`` with its merged matches in ``found``."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    match_dfs = (
        rows_df.select("text", F.inline(matcher("text"))) for matcher in matchers
    )
    materialized_dfs = [
        frames.settle(df.select(digest, "item_id", "edits")) for df in match_dfs
    ]
    best_matches = reduce(DataFrame.union, materialized_dfs).groupBy(
        "digest", "item_id"
    )
    best_matches = best_matches.agg(F.min("edits").alias("edits")).groupBy("digest")
    merged_df = best_matches.agg(
        F.collect_list(F.struct("item_id", "edits")).alias("found")
    )
    rows_df = rows_df.select(
        "row", digest, F.xxhash64(F.col("row").cast("string")).alias("draw")
    )
    joined_df = join_skewed(rows_df, merged_df, ["digest"], salt_by="draw", how="left")
    return joined_df.withColumn(
        "found", F.coalesce("found", F.array().cast(_MATCHES_TYPE))
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def _make_matcher(docs_df: DataFrame, index: BenchmarkIndex) -> _Matcher:
    ship_package(docs_df.sparkSession)
    broadcast_index = docs_df.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(_MATCHES_TYPE)
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch_matches = [
                matches
                for chunk in chunk_slices(texts)
                for matches in broadcast_index.value.find(texts[chunk])
            ]
            yield pa.array(batch_matches, _MATCHES)

    return find_matches


def tokenize_normalized(texts: pa.Array) -> Words:
    """Lowercase texts and split them into words on whitespace and common punctuation."""
    offsets, data = get_binary_buffers(pc.utf8_lower(texts.fill_null("")))
    is_word_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # In UTF-8, Latin-1 symbols start with C2 and general punctuation starts with E2 80.
    c2_positions = np.flatnonzero(data == 0xC2)
    e2_positions = np.flatnonzero(data == 0xE2)
    is_word_byte[c2_positions[:, None] + np.arange(2)] = False
    is_word_byte[e2_positions[data[e2_positions + 1] == 0x80, None] + np.arange(3)] = (
        False
    )
    return Words.of(
        to_binary_array(
            offsets, (data - np.uint8(0x20)) * is_word_byte + np.uint8(0x20)
        )
    )


@dataclass(frozen=True)
class _SegmentTable:
    """LSH table for segments of one length: sorted hashes, each with its item index and offset.

    ``taken`` is a bitmap of occupied hash slots, which rejects most probes without a binary search.
    """

    length: int
    edits: int
    hasher: cgk.CgkHasher
    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    taken: np.ndarray

    @classmethod
    def of(
        cls, segments: np.ndarray, locations: np.ndarray, max_edits: int, recall: float
    ) -> _SegmentTable:
        hasher = cgk.hasher_for(segments.shape[1], max_edits, recall)
        hashes = np.vstack(
            [
                hasher.hashes(segments[batch])
                for batch in _batch_slices(len(segments), hasher)
            ]
        )
        order = np.argsort(hashes, axis=None)
        occupied = np.zeros(16 << hashes.size.bit_length(), bool)
        occupied[_slots(hashes, occupied)] = True
        sorted_locations = locations[order // hashes.shape[1]].T
        return cls(
            segments.shape[1],
            max_edits,
            hasher,
            hashes.ravel()[order],
            *sorted_locations,
            occupied,
        )

    def collisions(
        self, word_hashes: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        """Return the items that collide with the given windows and their implied start positions."""
        probes = self.hasher.hashes(
            sliding_window_view(word_hashes, self.length)[window_starts]
        )
        window_indices, hash_indices = np.nonzero(
            self.taken[_slots(probes, self.taken)]
        )
        probes = probes[window_indices, hash_indices]
        entry_starts = np.searchsorted(self.hashes, probes)
        counts = np.searchsorted(self.hashes, probes, side="right") - entry_starts
        entries = concat_ranges(entry_starts, counts)
        item_starts = (
            window_starts[window_indices].repeat(counts) - self.offsets[entries]
        )
        return np.stack([self.items[entries], item_starts])


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index of benchmark items stored as word hashes, with one LSH table per segment length.

    Bit ``n - 1`` of a ``grams`` slot is set if an ``n``-word segment has a q-gram in that slot.
    """

    ids: Sequence[int]
    items: Sequence[np.ndarray]
    edit_percent: int
    tables: Sequence[_SegmentTable]
    grams: np.ndarray

    @classmethod
    def of(
        cls, benchmark: pa.Table, edit_percent: int, recall: float, min_words: int
    ) -> BenchmarkIndex:
        words = tokenize_normalized(benchmark["text"].combine_chunks())
        items = np.split(words.hashes(), words.bounds[1:-1])
        locations_by_length = defaultdict(list)
        for item_idx in np.flatnonzero(words.counts >= min_words):
            num_words = len(items[item_idx])
            segment_offsets = np.linspace(
                0, num_words, frames.count_partitions(num_words, _SEGMENT_WORDS) + 1
            )
            for start, end in pairwise(segment_offsets.astype(int).tolist()):
                locations_by_length[end - start].append((item_idx, start))
        tables = []
        qgram_masks = np.zeros(1 << (16 * len(words.starts)).bit_length(), np.uint64)
        for length, locations in locations_by_length.items():
            segments = np.array(
                [
                    items[item_idx][start : start + length]
                    for item_idx, start in locations
                ]
            )
            max_edits = length * edit_percent // 100
            tables.append(
                _SegmentTable.of(
                    segments, np.array(locations, np.int32), max_edits, recall
                )
            )
            for width in _qgram_filter_widths(length, max_edits):
                slots = _slots(ngram_hashes(segments.ravel(), width), qgram_masks)
                qgram_masks[slots] |= np.uint64(1 << length - 1)
        return cls(
            benchmark["item_id"].to_pylist(), items, edit_percent, tables, qgram_masks
        )

    def find(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """Return the ID and minimum edit distance of every matched item, for each text."""
        words = tokenize_normalized(texts)
        word_hashes = words.hashes()
        matches_by_text = [{} for _ in range(len(texts))]
        for item_idx, min_start, max_start in self._candidates(word_hashes):
            pattern = self.items[item_idx]
            max_edits = len(pattern) * self.edit_percent // 100
            start = max(min_start - max_edits, 0)
            end = min(max_start + len(pattern) + max_edits, len(word_hashes))
            if (
                len(pattern) - np.isin(pattern, word_hashes[start:end]).sum()
                > max_edits
            ):
                continue
            text_range = (
                np.searchsorted(words.bounds, [start, end - 1], side="right") - 1
            )
            for text_idx in range(text_range[0], text_range[1] + 1):
                span = word_hashes[
                    max(start, words.bounds[text_idx]) : min(
                        end, words.bounds[text_idx + 1]
                    )
                ]
                distance = cgk.least_edits(pattern.tolist(), span.tolist())
                if distance <= min(
                    max_edits,
                    matches_by_text[text_idx].get(self.ids[item_idx], max_edits),
                ):
                    matches_by_text[text_idx][self.ids[item_idx]] = distance
        return [list(matches.items()) for matches in matches_by_text]

    def _candidates(self, word_hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return items that collide with a window, with their first and last candidate starts."""
        collisions = [np.empty((2, 0), np.int64)]
        padded = np.append(word_hashes, np.zeros(_SEGMENT_WORDS, np.uint64))
        for table, starts in self._screened(word_hashes):
            for batch in _batch_slices(len(starts), table.hasher):
                collisions.append(table.collisions(padded, starts[batch]))
        item_indices, starts = np.concatenate(collisions, axis=1)
        order = np.lexsort((starts, item_indices))
        item_indices = item_indices[order]
        starts = starts[order]
        group_offsets = np.flatnonzero(
            run_start_mask(item_indices) | (np.diff(starts, prepend=0) > _SEGMENT_WORDS)
        )
        max_starts = np.maximum.reduceat(starts, group_offsets)
        return zip(
            item_indices[group_offsets].tolist(),
            starts[group_offsets].tolist(),
            max_starts.tolist(),
            strict=True,
        )

    def _screened(
        self, word_hashes: np.ndarray
    ) -> Iterator[tuple[_SegmentTable, np.ndarray]]:
        """Yield each table with the start positions of windows that pass its q-gram count filter."""
        hits_by_width = {}
        for table in self.tables:
            starts = None
            for width in _qgram_filter_widths(table.length, table.edits):
                if width not in hits_by_width:
                    length_masks = self.grams.take(
                        _slots(ngram_hashes(word_hashes, width), self.grams)
                    )
                    positions = np.flatnonzero(length_masks)
                    hits_by_width[width] = positions, length_masks[positions]
                positions, length_masks = hits_by_width[width]
                positions = positions[
                    np.flatnonzero(length_masks & np.uint64(1 << table.length - 1) > 0)
                ]
                min_hits = table.length - width + 1 - width * table.edits
                max_offset = table.length + table.edits - width
                if starts is None:
                    starts = _find_candidate_starts(positions, min_hits, max_offset)
                else:
                    lo, hi = np.searchsorted(
                        positions, [starts, starts + max_offset + 1]
                    )
                    starts = starts[hi - lo >= min_hits]
                if not len(starts):
                    break
            yield table, starts


def _qgram_filter_widths(length: int, max_edits: int) -> list[int]:
    """Return the two largest widths, up to 3, for which some q-gram must survive ``max_edits``."""
    return [width for width in (3, 2, 1) if length - width + 1 - width * max_edits > 0][
        :2
    ]


def _slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)


def _find_candidate_starts(
    positions: np.ndarray, min_hits: int, max_offset: int
) -> np.ndarray:
    """Return each start with at least ``min_hits`` positions in ``[start, start + max_offset]``.

    ``positions`` must be sorted in ascending order.
    """
    min_starts = np.maximum(positions[min_hits - 1 :] - max_offset, 0)
    max_starts = positions[: len(min_starts)]
    min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
    return concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))


def _batch_slices(num_rows: int, hasher: cgk.CgkHasher) -> Iterator[slice]:
    batch_size = max(1, _WALKS_PER_BATCH // len(hasher.positions))
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )
