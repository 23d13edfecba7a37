"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from daymark.llm import jaccard, signature_tree
from daymark.llm.signature_tree import PackedSets
from tests.builders import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_connected_components,
    lowered,
    generate_words,
    words_of,
)


def brute_force_jaccard_groups(texts, width=5, percent=75):
    sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, map(lowered, texts))
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    roots = reference_connected_components(range(len(sets)), edges)
    degrees = Counter(chain(*edges))
    return [(n, len(shingles), roots[n], degrees[n]) for n, shingles in enumerate(sets)]


def generate_near_duplicates(seed):
    """Generate edited copies, overlapping windows, recombined passages and one very long pair."""
    rng, texts = random.Random(seed), []
    for length in (6, 12, 40, 120, 120):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(24)
        ]
    base_words = generate_words(rng, 300)
    texts += [base_words[start : start + 80] for start in range(0, 220, 7)]
    passages = [generate_words(rng, 30) for _ in range(4)]
    texts += [sum(rng.choices(passages, k=rng.randint(1, 5)), []) for _ in range(40)]
    texts += [generate_words(rng, rng.randint(1, 30), vocabulary=2) for _ in range(40)]
    long_doc = generate_words(rng, 70_000)
    texts = [
        *map(" ".join, [*texts, long_doc, apply_random_edits(rng, long_doc, 200)]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "tree_docs"), [(5, 75, 768), (5, 75, 6), (2, 40, 20)]
)
def test_components_and_degrees_match_brute_force(spark, width, percent, tree_docs):
    texts = generate_near_duplicates(tree_docs)
    result = jaccard.jaccard_components(
        documents(spark, texts), width, percent, tree_docs, 50_000
    )
    assert records(result) == brute_force_jaccard_groups(texts, width, percent)


def test_large_near_duplicate_cluster_skips_most_tree_pairs(spark, monkeypatch):
    rng = random.Random(0)
    original = generate_words(random.Random(1), 100)
    edit_counts = [1] * 500 + [2, 3, 4, 5] * 5
    texts = [
        " ".join(apply_random_edits(rng, original, count)) for count in edit_counts
    ]
    texts += texts[::7]
    calls, pair_trees = [], jaccard._pair_up
    monkeypatch.setattr(
        jaccard, "_pair_up", lambda trees: calls.append(trees) or pair_trees(trees)
    )
    result = jaccard.jaccard_components(documents(spark, texts), tree_docs=10)
    assert records(result) == brute_force_jaccard_groups(texts)
    assert pair_trees(calls[0].filter("grove = 0")).count() < 52 * 53 / 2 / 5


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h", "A B C D E F G", "a b c d e f", "É", "é"]
    assert records(jaccard.jaccard_components(documents(spark, texts))) == [
        (0, 4, 0, 1),
        (1, 3, 0, 1),
        (2, 2, 2, 0),
        (3, 1, 3, 0),
        (4, 1, 4, 0),
    ]


def test_handles_duplicate_and_null_ids(spark):
    docs = documents(
        spark, ["a", "a", "a", "a", "b", "c"], [-(2**63), -(2**63), 7, None, 9, 9]
    )
    result = jaccard.jaccard_components(docs)
    assert records(result) == [
        (-(2**63), 1, -(2**63), 1),
        (7, 1, -(2**63), 1),
        (9, 1, 9, 0),
    ]


def test_deduplication_keeps_lowest_id_per_component_and_all_columns(spark):
    docs = documents(spark, ["b", "a", "A", None, None])
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert records(deduplicated_df, "doc_id") == [(0,), (1,), (3,), (4,)]


def test_traversal_prunes_dissimilar_sets_at_internal_nodes(monkeypatch):
    elements = np.random.default_rng(0).integers(0, 2**62, (256, 200)).repeat(4, axis=0)
    sizes = np.full(1024, 200)
    leaves = signature_tree.build_leaves(
        PackedSets(sizes, elements.ravel()), sizes, signature_tree.bitmap_bits(200)
    )
    comparisons = []
    common_bits = signature_tree._common_bits
    monkeypatch.setattr(
        signature_tree,
        "_common_bits",
        lambda *args: comparisons.extend(args[2]) or common_bits(*args),
    )
    a, b = signature_tree.traverse(leaves, leaves, 75)
    assert len(a) == 256 * 10 and (a // 4 == b // 4).all()
    assert len(comparisons) < 1024 * 1023 / 2 / 10
