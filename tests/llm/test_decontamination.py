"""Test decontamination against a reference edit distance. All benchmark items are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daymark.llm import cgk, decontamination
from tests.builders import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)

QUESTION = "What is the tallest tree that grows on the northern shore of Lake Madeup?"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def build_index(items):
    table = pa.table(
        {"item_id": range(len(items)), "text": [" ".join(item) for item in items]}
    )
    return decontamination.BenchmarkIndex.of(
        table, edit_percent=25, recall=0.98, min_words=5
    )


@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=90)
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert cgk.least_edits(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("percent", "recall"), [(0, 1), (10, 0.99), (25, 0.97), (35, 0.9)]
)
def test_fuzzy_matching_meets_target_recall_without_false_positives(percent, recall):
    rng = random.Random(percent)
    items = [
        generate_words(rng, rng.choice([5, 8, 15, 30, 50, 64, 65, 150]), 800)
        for _ in range(300)
    ]
    texts = [
        generate_words(rng, rng.choice([0, 30]), 800)
        + apply_random_edits(rng, item, len(item) * percent // 100)
        + generate_words(rng, rng.choice([0, 30]), 800)
        for item in items
    ]
    matches_by_doc = build_index(items).find(pa.array(map(" ".join, texts)))
    distances = [
        reference_edit_distance(item, text)
        for item, text in zip(items, texts, strict=True)
    ]
    expected = {
        (n, n, edits)
        for n, edits in enumerate(distances)
        if edits <= len(items[n]) // 4
    }
    actual = {
        (n, *match) for n, matches in enumerate(matches_by_doc) for match in matches
    }
    assert actual <= expected and len(actual) >= recall * len(expected)


def test_matches_do_not_cross_document_boundaries():
    item = generate_words(random.Random(0), 40)
    assert build_index([item]).find(
        pa.array([" ".join(item[:20]), " ".join(item[20:])])
    ) == [[], []]


@pytest.mark.parametrize("index_bytes", [100, decontamination.INDEX_BYTES])
def test_handles_edge_case_documents_and_items(spark, index_bytes):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, "one"),
        (None, QUESTION),
        (4, "la " * 12),
        (5, ""),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    filler = " ".join(generate_words(random.Random(0), 100_000))
    texts = [
        f"{filler}({QUESTION})",
        f"“{QUESTION.upper()}”".replace(" ON ", " by—"),
        "la " * 3000,
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, [*texts, QUESTION, "one"], [*range(len(texts)), None, 6])
    matched_df = decontamination.with_matches(docs, benchmark, index_bytes=index_bytes)
    assert records(matched_df.selectExpr("doc_id", "inline(matches)")) == [
        (None, 1, 0),
        (0, 1, 0),
        (1, 1, 1),
        (2, 4, 0),
    ]
    clean_df = decontamination.drop_contaminated(
        docs, benchmark, index_bytes=index_bytes
    )
    assert clean_df.columns == docs.columns and records(clean_df) == records(
        docs.filter("doc_id > 2")
    )
    assert (
        decontamination.drop_contaminated(docs, benchmark.filter("false")).count()
        == docs.count()
    )


def test_duplicate_item_ids_split_within_size_limit_and_report_min_distance(spark):
    items = [" ".join(f"item{n}word{pos}" for pos in range(8)) for n in range(5)]
    items.append(items[0].replace("item0word0", "other0word"))
    rows = [(7, text) for text in items * 2]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    chunks = [
        chunk.collect()
        for chunk in decontamination.split_items(benchmark, index_bytes=350)
    ]
    assert [sorted(row.text for row in chunk) for chunk in chunks] == [
        items[:3],
        items[3:],
    ]

    docs = documents(
        spark, [items[0], items[0], items[5], "clean", None], [1, 1, None, 2, 3]
    )
    matched_df = decontamination.with_matches(docs, benchmark, index_bytes=350)
    assert matched_df.columns == [*docs.columns, "matches"]
    actual = matched_df.select("doc_id", "matches").sort("doc_id").collect()
    assert actual == [(None, [(7, 0)]), (1, [(7, 0)]), (1, [(7, 0)]), (2, []), (3, [])]
