"""Test source targets against an iterative reference allocation, and samples against targets."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from daymark.llm import mixing
from tests.builders import records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words_of

REPEATING_WEIGHTS = mixing.cyclic_weights([1, 2, 3])


def reference_allocation(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: 1 + n % 3 for n, name in enumerate(names)}, {}
    while True:
        uncapped = [name for name in names if name not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    counts = {"hot": 900, "Z": 150, "a": 40, "": 3, "é": 70, "😀": 25, "￿": 9, None: 60}
    sources = [name for name, count in counts.items() for _ in range(count)]
    texts = ["w " * int(rng.lognormvariate(4, 1)) for _ in sources]
    return [
        *zip(texts, sources),
        *((text, "a") for text in EDGE_CASE_TEXTS),
        (None, "blank"),
        ("", "blank"),
    ]


def make_documents_df(spark, rows):
    return documents(
        spark, [text for text, _ in rows], source=[source for _, source in rows]
    )


def test_sampled_sizes_are_within_one_document_of_source_targets(
    spark, rows, many_partitions
):
    plan = mixing.plan_mix(make_documents_df(spark, rows), REPEATING_WEIGHTS).collect()
    assert sorted((row.doc_id, row.size) for row in plan) == [
        (n, len(words_of(r[0]))) for n, r in enumerate(rows)
    ]
    sizes = {row.source: row.source_size for row in plan}
    for source, target in reference_allocation(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert sizes[source] == sum(row.size for row in source_rows)
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(
            abs(row.copies - target / max(sizes[source], 1)) < 1 for row in source_rows
        )
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in plan)
    assert sorted(plan) == sorted(
        mixing.plan_mix(
            make_documents_df(spark, rows).repartition(7), REPEATING_WEIGHTS
        ).collect()
    )


def test_mix_replicates_rows_according_to_plan(spark, rows):
    docs = make_documents_df(spark, rows)
    mixed_df = mixing.mix(docs, REPEATING_WEIGHTS, seed=5)
    plan_df = mixing.plan_mix(docs, REPEATING_WEIGHTS, seed=5)
    assert mixed_df.columns == docs.columns and mixed_df.subtract(docs).isEmpty()
    assert records(mixed_df.groupBy("doc_id").count()) == records(
        plan_df.filter("copies > 0"), "doc_id", "copies"
    )


def test_named_weights_with_duplicate_and_null_ids(spark):
    docs = documents(
        spark,
        ["a b"] * 7,
        [1, 1, 2, 3, 4, 5, None],
        source=["x", "x", None, "y", "y", "z", "x"],
    )
    mixed_df = mixing.mix(docs, mixing.named_weights({"x": 2, None: 1, "y": 0}))
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, 2: 2}


def test_targets_are_capped_when_budget_exceeds_upsampling_limit(spark):
    docs = documents(spark, ["a", "b c"], source=["x", "y"])
    assert records(
        mixing.plan_mix(docs, REPEATING_WEIGHTS, share=9), "target", "taken"
    ) == [(3, 3), (6, 6)]
