"""Score texts with an n-gram language model whose counts are stored in a Bloom filter.

Each text is ASCII-lowercased, split into words and terminated with an end token. Null text is
treated as empty. The end token is also prepended as context for the first word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from daymark.llm import bloom, frames, tally
from daymark.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
)
from daymark.llm.words import CHUNK_BYTES, Words, ngram_hashes, chunk_slices
from daymark.session import ship_package

BROADCAST_BYTES = 128 << 20

_END_TOKEN_HASH = GOLDEN_GAMMA
# An n-gram key packs the high bits of its hash with ``order - 1`` in the next three bits.
_ORDER_SHIFT = np.uint64(13)
_MAX_ORDER = 8
_ROW_SCHEMA = "doc_id long, text_hash long, n_tokens long"
_SCORES_SCHEMA = f"{_ROW_SCHEMA}, score double"
_SUMS_SCHEMA = (
    f"{_ROW_SCHEMA}, n_known long, log_counts double, learned long, kinds long"
)

LevelLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing that converts n-gram counts to probabilities.

    Unigrams use add-one smoothing. For each higher order whose context was observed, the
    conditional relative frequency is interpolated with up to that order's ``weight``: the full
    weight for a frequent context, and half of it for a context seen ``trust`` times.
    """

    tokens: int
    vocabulary: int
    weights: Sequence[float]
    min_count: int
    trust: float = 20.0

    def scores(self, tokens: _Tokens, lookup_levels: LevelLookup) -> np.ndarray:
        """Return the log10 probability of each text."""
        levels = lookup_levels(tokens.keys(1))
        probs = (bloom.LEVEL_COUNTS[levels] + 1) / (self.tokens + self.vocabulary + 1)
        for order, weight in enumerate(self.weights, 2):
            context_levels = np.roll(levels, 1) * (tokens.depths >= order - 1)
            # An n-gram's count is bounded by those of its prefix and suffix. Applying that bound
            # reduces filter probes and false positives.
            levels = np.minimum(levels, context_levels)
            candidates = np.flatnonzero(levels)
            levels[candidates] = np.minimum(
                levels[candidates], lookup_levels(tokens.keys(order)[candidates])
            )
            context_counts = bloom.LEVEL_COUNTS[context_levels]
            probs += (
                weight
                * (bloom.LEVEL_COUNTS[levels] - context_counts * probs)
                / (context_counts + self.trust)
            )
        return tokens.sums(np.log10(np.minimum(probs, 1)))


@dataclass(frozen=True)
class BloomModel:
    """A Bloom filter table (``shard``, ``words``, ``n_bytes``) and its smoothing parameters."""

    table: DataFrame
    shards: int
    n_bytes: int
    smoothing: Smoothing


@dataclass(frozen=True)
class _Tokens:
    """Token hashes for a batch of texts, each prefixed with an end token.

    ``depths`` holds each token's position within its text, with the prefix at position 0.
    """

    hashes: np.ndarray
    depths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> _Tokens:
        words = Words.of(pc.ascii_lower(texts))
        hashes = np.insert(
            words.hashes(), words.bounds.repeat(2)[1:-1], _END_TOKEN_HASH
        )
        positions = np.arange(len(hashes)) - lengths_to_offsets(words.counts + 2)[
            :-1
        ].repeat(words.counts + 2)
        return cls(hashes, positions, words.counts + 1)

    def keys(self, order: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token, valid from position ``order - 1``."""
        padded = np.append(np.zeros(order - 1, np.uint64), self.hashes)
        return (
            ngram_hashes(padded, order) & tally.SHORT_KEY_MASK
            | np.uint64(order - 1) << _ORDER_SHIFT
        )

    def grams(self, max_order: int) -> np.ndarray:
        """Return the keys of all valid n-grams up to ``max_order``."""
        valid_keys = (
            self.keys(n + 1)[self.depths >= max(n, 1)] for n in range(max_order)
        )
        return np.concatenate(list(valid_keys))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token ``values`` for each text, excluding the leading end token."""
        masked = np.where(self.depths > 0, values, 0)
        return np.add.reduceat(masked, lengths_to_offsets(self.counts + 1)[:-1])


def train(
    docs: DataFrame, weights: Sequence[float] = (0.5, 0.25), min_count: int = 2
) -> BloomModel:
    """Compute exact n-gram counts over ``text`` and store their quantized levels in a Bloom filter.

    ``weights`` has one entry per order, starting at bigrams. N-grams of those orders are stored if
    they occur at least ``min_count`` times. The filter scales with the corpus to keep a fixed
    false positive rate. Rows are not deduplicated. A model trained on no rows scores every text 0.
    """
    if len(weights) >= _MAX_ORDER or not all(0 <= weight < 1 for weight in weights):
        raise ValueError(
            f"need under {_MAX_ORDER} weights, each at least 0 and below 1"
        )
    if min_count < 1:
        raise ValueError("min_count must be positive")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("text").cast("string"))
    n_shards = frames.groups_for(docs, frames.text_bytes(texts), CHUNK_BYTES)
    max_order = len(weights) + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"]):
                ngrams = _Tokens.of(batch["text"][row_slice]).grams(max_order)
                keys, counts = np.unique(ngrams, return_counts=True)
                yield from tally.scatter(0, n_shards, keys, counts).to_batches()

    def build_filter_shard(key: tuple, bucket: pa.Table) -> pa.Table:
        keys, (counts,), _ = tally.deserialize_messages(bucket["parcel"], 1)
        keys, counts = tally.sum_by_key(keys, counts)
        unigram_mask = _is_unigram(keys)
        stats = {"tokens": counts[unigram_mask].sum(), "vocabulary": unigram_mask.sum()}
        keep_mask = unigram_mask | (counts >= min_count)
        keys = keys[keep_mask]
        levels = bloom.quantize_counts(counts[keep_mask])
        words = bloom.build_shard(keys, levels, _min_stored_levels(keys, min_count))
        shard = {"shard": key[0], "words": words.tobytes(), "n_bytes": words.nbytes}
        return pa.Table.from_pylist([shard | stats])

    schema = "shard int, words binary, n_bytes long, tokens long, vocabulary long"
    partial_counts = frames.by_number(
        texts.mapInArrow(count_ngrams, tally.MESSAGE_SCHEMA), "bucket", n_shards
    )
    table = frames.settle(partial_counts.applyInArrow(build_filter_shard, schema))
    n_bytes, n_tokens, vocab_size = frames.collect_sums(
        table, "n_bytes", "tokens", "vocabulary"
    )
    return BloomModel(
        table, n_shards, n_bytes, Smoothing(n_tokens, vocab_size, weights, min_count)
    )


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return keys & ~tally.SHORT_KEY_MASK == 0


def _min_stored_levels(keys: np.ndarray, min_count: int) -> np.ndarray:
    """Return each key's lowest stored level, given that rare higher-order n-grams are pruned."""
    return np.where(_is_unigram(keys), 1, bloom.quantize_counts(min_count))


def score(
    docs: DataFrame, model: BloomModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``score`` (the text's log10 probability) for every row.

    A filter of up to ``broadcast_bytes`` is broadcast to avoid a shuffle. A larger filter stays
    sharded and the n-grams are shuffled to its shards. Both paths produce the same scores.
    Null and duplicate ids are preserved, and other columns are ignored.
    """
    return _score_documents(docs, model, broadcast_bytes).drop("text_hash")


def score_with_baseline(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return :func:`add_one_baseline` plus the ``score`` of a model trained on the same rows.

    Each row of ``docs`` produces one output row with the metrics for its own text, even if its id
    is null or duplicated.
    """
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct("doc_id", "text_hash").alias("row")
    scores = _score_documents(docs, train(docs.filter(is_training)), BROADCAST_BYTES)
    scores = scores.groupBy(join_key).agg(F.max("score").alias("score"))
    return (
        _compute_baseline(docs, is_training)
        .select("*", join_key)
        .join(scores, "row")
        .drop("row", "text_hash")
    )


def _select_texts_with_hash(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the texts and add a ``text_hash`` to distinguish rows with the same id."""
    return frames.select_texts(docs, *extra_cols).withColumn(
        "text_hash", F.xxhash64("text")
    )


def _score_documents(
    docs: DataFrame, model: BloomModel, broadcast_bytes: int
) -> DataFrame:
    ship_package(docs.sparkSession)
    texts = _select_texts_with_hash(docs)
    if model.n_bytes > broadcast_bytes:
        return _score_by_shuffle(texts, model)
    smoothing = model.smoothing
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(_collect_filter(model))

    def lookup_levels(keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return broadcast_filter.value.levels(
            unique_keys, _min_stored_levels(unique_keys, smoothing.min_count)
        )[inverse]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"]):
                yield from _score_batch(
                    batch[row_slice], smoothing, lookup_levels
                ).to_batches()

    return texts.mapInArrow(score_partition, _SCORES_SCHEMA)


def _collect_filter(model: BloomModel) -> bloom.ShardedBloomFilter:
    """Collect shards one partition at a time so the driver holds only one copy of the filter."""
    sizes = np.zeros(model.shards, np.int64)
    for shard, n_bytes in model.table.select("shard", "n_bytes").collect():
        sizes[shard] = n_bytes // 8
    words = np.empty(sizes.sum(), np.uint64)
    offsets = lengths_to_offsets(sizes)
    for shard, packed in model.table.select("shard", "words").toLocalIterator():
        words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(packed, np.uint64)
    return bloom.ShardedBloomFilter(words, offsets)


def _score_batch(
    docs: pa.RecordBatch | pa.Table, smoothing: Smoothing, lookup_levels: LevelLookup
) -> pa.Table:
    tokens = _Tokens.of(docs["text"])
    columns = {
        "doc_id": docs["doc_id"],
        "text_hash": docs["text_hash"],
        "n_tokens": tokens.counts,
    }
    return pa.table(columns | {"score": smoothing.scores(tokens, lookup_levels)})


def _group_by_block(texts: DataFrame) -> tuple[GroupedData, int]:
    n_blocks = frames.groups_for(texts, frames.text_bytes(texts), CHUNK_BYTES)
    return (
        frames.by_number(tally.assign_blocks(texts, n_blocks), "block", n_blocks),
        n_blocks,
    )


def _score_by_shuffle(texts: DataFrame, model: BloomModel) -> DataFrame:
    smoothing = model.smoothing
    n_shards = model.shards

    def build_requests(key: tuple, block: pa.Table) -> pa.Table:
        keys = np.sort(_Tokens.of(block["text"]).grams(len(smoothing.weights) + 1))
        return tally.scatter(key[0].as_py(), n_shards, keys[run_start_mask(keys)])

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys, _, offsets = tally.deserialize_messages(requests["parcel"], 0)
        words = np.frombuffer(b"".join(shard["words"].to_pylist()), np.uint64)
        min_levels = _min_stored_levels(keys, smoothing.min_count)
        levels = bloom.ShardedBloomFilter(
            words, lengths_to_offsets([len(words)])
        ).levels(keys, min_levels)
        return tally.build_replies(requests["block"], offsets, levels > 0, keys, levels)

    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _score_batch(
            block, smoothing, lambda keys: tally.look_up(replies["parcel"], 1, keys)[0]
        )

    texts, n_blocks = _group_by_block(texts)
    requests = frames.by_number(
        texts.applyInArrow(build_requests, tally.MESSAGE_SCHEMA), "bucket", n_shards
    )
    filter_shards = frames.by_number(model.table, "shard", n_shards)
    replies = requests.cogroup(filter_shards).applyInArrow(
        probe_shard, tally.REPLY_SCHEMA
    )
    return texts.cogroup(frames.by_number(replies, "block", n_blocks)).applyInArrow(
        score_block, _SCORES_SCHEMA
    )


def add_one_baseline(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score every row using exact unigram counts from the rows where ``is_training`` is true.

    This is the baseline a model should outperform. ``base_score`` is the sum over a text's tokens
    of ``log10((c + 1) / (N + V + 1))``, where ``c`` is the token's count, ``N`` the number of
    training tokens and ``V`` the vocabulary size. Tokens are compared by 64-bit hash. Null and
    duplicate ids are preserved. Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary
    tokens), ``train_tokens`` (``N``) and ``base_score``.
    """
    return _compute_baseline(docs, is_training).drop("text_hash")


def _compute_baseline(docs: DataFrame, is_training: Column) -> DataFrame:
    ship_package(docs.sparkSession)
    train_flag = F.coalesce(is_training, F.lit(False)).alias("learned")
    texts, n_blocks = _group_by_block(_select_texts_with_hash(docs, train_flag))

    def count_tokens(key: tuple, block: pa.Table) -> pa.Table:
        tokens = _Tokens.of(block["text"])
        block_id = key[0].as_py()
        train_mask = block["learned"].to_numpy()[segment_ids(tokens.counts + 1)] & (
            tokens.depths > 0
        )
        keys, counts = tally.sum_by_key(tokens.hashes, train_mask)
        return tally.scatter(
            block_id, n_blocks, keys, counts, np.full(len(keys), block_id)
        )

    def summarize_block(key: tuple, block: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = _Tokens.of(block["text"])
        unique_keys, inverse = np.unique(tokens.hashes, return_inverse=True)
        counts, first_blocks = tally.look_up(replies["parcel"], 2, unique_keys)
        # Count each distinct token once, on the first row of the first block that contains it.
        vocab_counts = np.zeros(len(block), np.int64)
        vocab_counts[0] = np.sum((counts > 0) & (first_blocks == key[0].as_py()))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "n_tokens": tokens.counts,
                "n_known": tokens.sums((counts > 0)[inverse]),
                "log_counts": tokens.sums(np.log10(counts + 1)[inverse]),
                "learned": tokens.counts * block["learned"].to_numpy(),
                "kinds": vocab_counts,
            }
        )

    replies = tally.corpus_totals(
        texts.applyInArrow(count_tokens, tally.MESSAGE_SCHEMA), n_blocks, at_least=1
    )
    replies = frames.by_number(replies, "block", n_blocks)
    doc_stats = frames.settle(
        texts.cogroup(replies).applyInArrow(summarize_block, _SUMS_SCHEMA)
    )
    train_tokens, vocab_size = frames.collect_sums(doc_stats, "learned", "kinds")
    base_score = F.col("log_counts") - F.col("n_tokens") * float(
        np.log10(train_tokens + vocab_size + 1)
    )
    train_tokens = F.lit(train_tokens).cast("long").alias("train_tokens")
    columns = ["doc_id", "text_hash", "n_tokens", "n_known"]
    return doc_stats.select(*columns, train_tokens, base_score.alias("base_score"))
