"""Test the Bloom filter language model against a reference model that uses exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymark.llm import bloom, scoring
from tests.builders import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowered,
    generate_words,
    words_of,
)

END = " end"


def tokenize(text):
    return [*words_of(lowered(text)), END]


def generate_phrase_texts(seed, count):
    """Generate texts from a fixed set of phrases so that word order is predictive."""
    phrases = [generate_words(random.Random(n), 4, 60) for n in range(40)]
    rng = random.Random(seed)
    return [
        " ".join(sum(rng.choices(phrases, k=15), generate_words(rng, 2)))
        for _ in range(count)
    ]


TRAINING_TEXTS = generate_phrase_texts(0, 200) + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark):
    return scoring.train(documents(spark, TRAINING_TEXTS))


def reference_scores(texts, weights=(0.5, 0.25)):
    def extract_ngrams(text):
        tokens = [END, *tokenize(text)]
        return [
            [tuple(tokens[pos - n : pos + 1]) for n in range(min(pos, 2) + 1)]
            for pos in range(1, len(tokens))
        ]

    counts = Counter(
        ngram
        for text in TRAINING_TEXTS
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def quantized_count(ngram):
        return (
            bloom.LEVEL_COUNTS[bloom.quantize_counts(counts[ngram])]
            if len(ngram) == 1 or counts[ngram] > 1
            else 0
        )

    def estimate_probability(unigram, *higher_order_ngrams):
        prob = (quantized_count(unigram) + 1) / (
            sum(unigram_counts) + len(unigram_counts) + 1
        )
        for ngram, weight in zip(higher_order_ngrams, weights):
            prob += (
                weight
                * (quantized_count(ngram) - quantized_count(ngram[:-1]) * prob)
                / (quantized_count(ngram[:-1]) + 20)
            )
        return prob

    return [
        sum(
            math.log10(estimate_probability(*ngrams)) for ngrams in extract_ngrams(text)
        )
        for text in texts
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(1.7, 40_000) - 1
    levels = bloom.quantize_counts(counts)
    min_levels = np.ones(40_000, np.int64)
    shard = bloom.build_shard(keys, levels, min_levels)
    estimates = bloom.ShardedBloomFilter(shard, np.array([0, len(shard)])).levels(
        keys, min_levels
    )
    assert (estimates >= levels).all() and (estimates > levels).mean() < 0.015
    assert (np.abs(bloom.LEVEL_COUNTS[levels] - counts) <= 0.23 * counts).all()


def test_scores_approximate_exact_count_reference(spark, model):
    texts = generate_phrase_texts(1, 30) + EDGE_CASE_TEXTS
    _, lengths, scores = zip(
        *records(scoring.score(documents(spark, texts), model)), strict=True
    )
    assert list(lengths) == [len(tokenize(text)) for text in texts]
    assert scores == pytest.approx(reference_scores(texts), rel=0.05)
    assert sum(scores) == pytest.approx(sum(reference_scores(texts)), rel=0.005)


def test_unseen_text_scores_higher_than_shuffled_text(spark, model):
    words = " ".join(generate_phrase_texts(2, 2000)).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    (_, _, ordered), (_, _, shuffled) = records(
        scoring.score(documents(spark, texts), model)
    )
    assert shuffled < ordered < 0
    assert [ordered, shuffled] == pytest.approx(reference_scores(texts), rel=0.005)


def test_scores_match_with_and_without_broadcast(spark, model):
    docs = documents(
        spark, generate_phrase_texts(3, 12) + EDGE_CASE_TEXTS, [None, 1, 1, *range(17)]
    )
    assert records(scoring.score(docs, model, broadcast_bytes=0)) == records(
        scoring.score(docs, model)
    )


def test_model_trained_on_empty_input_scores_zero(spark):
    docs = documents(spark, ["a b", None])
    assert records(scoring.score(docs, scoring.train(docs.filter("false")))) == [
        (0, 3, 0),
        (1, 1, 0),
    ]


def test_baseline_uses_exact_counts_from_training_rows_only(spark):
    texts = [*EDGE_CASE_TEXTS, *generate_phrase_texts(4, 20), "one", "one", "one"]
    ids = [*range(28), 28, 28, None]
    rows = sorted(
        zip(ids, texts, strict=True), key=lambda row: -1 if row[0] is None else row[0]
    )
    counts = Counter(
        token for n, text in rows if n and n % 3 for token in tokenize(text)
    )
    actual = records(
        scoring.add_one_baseline(documents(spark, texts, ids), F.col("doc_id") % 3 > 0)
    )
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row == (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            pytest.approx(base_score),
        )


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark):
    texts = ["a b c", "a b c", "c b a", "a b c", "c b a", None]
    docs = documents(spark, texts, [1, 1, 1, 2, None, None])
    scored_rows = scoring.score_with_baseline(docs, docs["doc_id"] > 0).collect()
    metrics_by_id = {
        n: [row[1:] for row in scored_rows if row.doc_id == n] for n in (1, 2, None)
    }
    (forward,), (empty, backward) = metrics_by_id[2], sorted(metrics_by_id[None])
    assert sorted(metrics_by_id[1]) == sorted([forward, forward, backward])
    assert backward[-1] < forward[-1] and empty[0] == 1
