"""Test word tokenization, key-value serialization and prefix sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daymark.llm import arrays, frames, tally
from daymark.llm.words import Words, chunk_slices
from tests.builders import records
from tests.llm.corpus import reference_connected_components, words_of

TEXTS = st.lists(
    st.none() | st.text(st.sampled_from("ab \t\n\x0b\x08\x0e\0é😀"), max_size=60)
)


@given(TEXTS)
def test_words_match_regex_and_hash_consistently_without_collisions(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.spaced().to_pylist() == [f"{word} ".encode() for word in expected]
    hashes = words.hashes().tolist()
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    variants = ["a" * n + "b" + "a" * (39 - n) for n in range(40)] + [
        "a" * n for n in range(1, 41)
    ]
    variants += [
        "p" * 8 + "q" * 8 + "r" * 8,
        "p" * 8 + "r" * 8 + "q" * 8,
        "q" * 8 + "p" * 8 + "r" * 8,
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


@given(TEXTS, st.integers(1, 200))
def test_chunk_slices_cover_every_row_exactly_once(texts, chunk_size):
    chunks = [
        texts[rows] for rows in chunk_slices(pa.array(texts, pa.string()), chunk_size)
    ]
    assert all(chunks) and sum(chunks, []) == texts


@given(st.dictionaries(st.integers(0, 2**64 - 1), st.integers(-(2**63), 2**63 - 1)))
def test_scatter_and_lookup_round_trip_64_bit_keys_and_values(entries):
    keys = np.array(sorted(entries), np.uint64)
    values = np.array([entries[key] for key in sorted(entries)], np.int64)
    payloads = tally.scatter(0, 7, keys, values)["parcel"]
    assert tally.look_up(payloads, 1, keys[::-1])[0].tolist() == values[::-1].tolist()


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_label_components_matches_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(arrays.label_components(30, left, right))
    ) == reference_connected_components(range(30), edges)


def test_prefix_sums_span_partitions_and_reset_per_group(spark, many_partitions):
    df = spark.range(300).withColumn("part", F.expr("nullif(least(id % 10, 2), 0)"))
    result = frames.with_prefix_sums(df, {"before": F.col("id")}, ["id"], within="part")
    expected = [
        (n, sum(m for m in range(n) if min(m % 10, 2) == min(n % 10, 2)))
        for n in range(300)
    ]
    assert records(result, "id", "before") == expected
