"""Test substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import numpy as np
import pytest

from daymark.llm import substrings
from tests.builders import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    words_of,
)


def brute_force_repeated_substrings(texts, width):
    seen, rows = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), cleaned_text))
    return rows


def generate_repetitive_texts(seed):
    rng = random.Random(seed)
    passages = [generate_words(rng, length) for length in (9, 19, 20, 21, 60)]
    texts = [
        generate_words(rng, rng.randrange(30))
        + rng.choice(passages)
        + generate_words(rng, 9)
        for _ in range(150)
    ]
    texts += [apply_random_edits(rng, passages[-1], 2) for _ in range(10)] + [
        ["same"] * 50,
        passages[2] * 3,
    ]
    texts += [
        generate_words(rng, 3000, vocabulary=2),
        generate_words(rng, 40_000) + passages[-1],
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    return rng.sample(texts, len(texts)) + [" ".join(passages[-1]).upper()]


@pytest.mark.parametrize(
    ("width", "bucket_bytes", "hot_contexts"),
    [
        (20, 1 << 20, 128),
        (20, 400, 2),
        (3, 9000, 5),
        (1, 9000, 1),
    ],
)
def test_remove_repeats_matches_brute_force(spark, width, bucket_bytes, hot_contexts):
    texts = generate_repetitive_texts(width)
    result = substrings.remove_repeats(
        documents(spark, texts), width, bucket_bytes, hot_contexts
    )
    assert records(result.drop("removed")) == brute_force_repeated_substrings(
        texts, width
    )


def test_oversized_bucket_processed_in_chunks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings.frames, "groups_for", lambda *_: 1)
    texts = generate_repetitive_texts(0)
    result = substrings.remove_repeats(
        documents(spark, texts).repartition(12), bucket_bytes=10
    )
    assert records(result.drop("removed")) == brute_force_repeated_substrings(texts, 20)


def test_merges_overlapping_spans_and_keeps_first_occurrence(spark):
    result = substrings.remove_repeats(
        documents(spark, ["x a b c d y a b c", "a b c d"], [5, 2]), 3
    )
    spans = [{"start": 1, "end": 5}, {"start": 6, "end": 9}]
    assert records(result) == [(2, 4, 0, [], "a b c d"), (5, 9, 7, spans, "x y")]


def test_duplicate_rows_do_not_self_match_and_null_ids_are_dropped(spark):
    docs = documents(spark, ["a b c"] * 6, [None, 1, 1, 1, 1, 2])
    assert records(substrings.remove_repeats(docs, 3), "doc_id", "text") == [
        (1, "a b c")
    ] * 4 + [(2, "")]


def test_sort_windows_resolves_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        substrings, "_window_hashes", lambda _, starts, width: starts * 0
    )
    word_ids = np.array([1, 2, 1, 2, 3, 1, 2], np.int32)
    order, is_group_start = substrings.sort_windows(word_ids, np.arange(6), 2)
    groups = np.split(order, np.flatnonzero(is_group_start)[1:])
    assert sorted(sorted(group) for group in groups) == [[0, 2, 5], [1], [3], [4]]
