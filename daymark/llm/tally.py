"""Corpus-wide counts of hashed words and n-grams, with lookup of the counts for each document.

Shuffling one row per token would move several times more data than the text itself. Instead, each
block of documents sends its distinct keys once, in sorted and compressed messages, to the bucket
for that key range. A bucket therefore gets at most one entry per key per block, even for hot keys.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.arrays import lengths_to_offsets, pack, run_start_mask, unpack
from daymark.llm.frames import by_number

MESSAGE_SCHEMA = "bucket int, block int, parcel binary"
REPLY_SCHEMA = "block int, parcel binary"
SHORT_KEY_MASK = np.uint64(0xFFFF_FFFF_FFFF_0000)


def assign_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Add a ``block`` column by hashing ``doc_id``, so duplicate texts are distributed evenly."""
    return docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
    )


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each unsigned 64-bit key to one of ``n_buckets`` equal-width ranges."""
    return (((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)).astype(
        np.int32
    )


def serialize_message(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Delta-encode sorted keys and pack them with their values into one message."""
    deltas = keys.copy()
    deltas[1:] -= keys[:-1]
    return pack(deltas, *columns)


def deserialize_messages(
    messages: pa.ChunkedArray, n_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys, the ``n_columns`` value columns and the message offsets."""
    tables = [unpack(message.as_py(), 1 + n_columns) for message in messages]
    for table in tables:
        np.cumsum(table[0], out=table[0])
    combined = np.concatenate([np.empty((1 + n_columns, 0), np.int64), *tables], axis=1)
    return (
        combined[0].view(np.uint64),
        combined[1:],
        lengths_to_offsets([table.shape[1] for table in tables]),
    )


def scatter(
    block: int, n_buckets: int, keys: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Partition a block's sorted, distinct keys into one ``MESSAGE_SCHEMA`` row per bucket."""
    bucket = assign_buckets(keys, n_buckets)
    bucket_starts = np.flatnonzero(run_start_mask(bucket))
    messages = [
        serialize_message(keys[start:end], *(column[start:end] for column in columns))
        for start, end in pairwise([*bucket_starts, len(keys)])
    ]
    block_ids = np.full(len(bucket_starts), block, np.int32)
    return pa.table(
        {
            "bucket": bucket[bucket_starts],
            "block": block_ids,
            "parcel": pa.array(messages, pa.binary()),
        }
    )


def build_replies(
    block_ids: pa.ChunkedArray, offsets: np.ndarray, mask: np.ndarray, *columns
) -> pa.Table:
    """Build ``REPLY_SCHEMA`` rows for deserialized messages.

    Each reply contains the keys and new values in ``columns`` that ``mask`` selects.
    """
    columns = [column[mask] for column in columns]
    offsets = lengths_to_offsets(mask)[offsets]
    non_empty = np.flatnonzero(np.diff(offsets))
    replies = [
        serialize_message(*(column[offsets[i] : offsets[i + 1]] for column in columns))
        for i in non_empty
    ]
    return pa.table(
        {"block": block_ids.take(non_empty), "parcel": pa.array(replies, pa.binary())}
    )


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.diff(
        lengths_to_offsets(counts[order])[np.append(starts, len(keys))]
    )


def aggregate_by_key(
    keys: np.ndarray, counts: np.ndarray, source_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group entries by key.

    Returns the sorted distinct keys, each key's total count and minimum source id, and the group
    index of each input entry.
    """
    order = np.argsort(keys)
    keys = keys[order]
    is_group_start = run_start_mask(keys)
    starts = np.flatnonzero(is_group_start)
    group_idx = np.empty(len(order), np.int64)
    group_idx[order] = np.cumsum(is_group_start) - 1
    sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
    return keys[starts], sums, np.minimum.reduceat(source_ids[order], starts), group_idx


def corpus_totals(messages: DataFrame, n_buckets: int, at_least: int) -> DataFrame:
    """Reply to (key, count, source id) messages with each key's total count and minimum source id.

    Keys whose total is below ``at_least`` are omitted from the replies.
    """

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        keys, (counts, source_ids), offsets = deserialize_messages(bucket["parcel"], 2)
        _, sums, min_ids, group_idx = aggregate_by_key(keys, counts, source_ids)
        sums = sums[group_idx]
        return build_replies(
            bucket["block"], offsets, sums >= at_least, keys, sums, min_ids[group_idx]
        )

    return by_number(messages, "bucket", n_buckets).applyInArrow(
        aggregate_bucket, REPLY_SCHEMA
    )


def look_up(replies: pa.ChunkedArray, n_columns: int, keys: np.ndarray) -> np.ndarray:
    """Look up the values for ``keys`` in a block's replies, returning zeros for missing keys."""
    reply_keys, values, _ = deserialize_messages(replies, n_columns)
    result = np.zeros((n_columns, len(keys)), np.int64)
    if len(reply_keys):
        reply_order = np.argsort(reply_keys)
        query_order = np.argsort(keys)
        reply_keys = reply_keys[reply_order]
        keys = keys[query_order]
        positions = np.minimum(np.searchsorted(reply_keys, keys), len(reply_keys) - 1)
        is_match = reply_keys[positions] == keys
        result[:, query_order[is_match]] = values[:, reply_order[positions[is_match]]]
    return result
