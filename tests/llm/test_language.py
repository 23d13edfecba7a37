"""Test language identification on held-out documents and edge-case texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymark.llm import language, queries
from tests.builders import records
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return queries.read_table(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return queries.train_language_model(docs)


def test_high_accuracy_and_low_rejection_rate_on_held_out_documents(
    spark, docs, data_dir
):
    predictions_df = (
        queries.document_languages(spark, data_dir)
        .join(docs, "doc_id")
        .filter("held_out")
    )
    count, accuracy, rejection_rate, min_score, max_score = predictions_df.selectExpr(
        "count(*)",
        "avg(int(lang = lang_pred))",
        "avg(int(rejected))",
        "min(score)",
        "max(score)",
    ).first()
    assert (
        count > 100
        and accuracy > 0.98
        and rejection_rate < 0.02
        and 0 <= min_score <= max_score <= 1
    )


def test_short_snippet_scores_are_calibrated_and_rejection_improves_accuracy(
    docs, model
):
    rng = random.Random(0)
    rows = docs.filter(queries.in_fold(0, 5)).filter("n_chars > 300").collect() * 10
    snippets = [
        row.text[(start := rng.randrange(280)) : start + rng.randint(4, 16)]
        for row in rows
    ]
    labels, scores, rejected = (
        field.to_numpy(False) for field in model.predict(snippets).flatten()
    )
    correct = labels == [row.lang for row in rows]
    assert abs(scores.mean() - correct.mean()) < 0.06
    assert correct[~rejected].mean() > correct[rejected].mean() + 0.2


def test_training_is_independent_of_held_out_labels_and_partitioning(docs, model):
    relabelled_df = docs.withColumn(
        "lang", F.when(queries.in_fold(0, 5), "xx").otherwise(docs.lang)
    )
    retrained = queries.train_language_model(relabelled_df.repartition(5))
    assert retrained.languages == model.languages and np.array_equal(
        retrained.embeddings, model.embeddings
    )


def test_training_sample_is_bounded_and_balanced_despite_duplicates(spark):
    texts = [f"common {n}" for n in range(2000)] + [f"rare {n}" for n in range(30)] * 5
    docs = documents(spark, texts, lang=[text.split()[0] for text in texts])
    sample = language._sample_examples(docs, max_examples=100, example_chars=9, seed=0)
    assert len(set(sample)) == 100 and max(len(row.text) for row in sample) == 9
    assert sum(row.lang == "rare" for row in sample) > 10


def test_handles_edge_case_texts(spark, docs, model):
    german, french = (
        docs.filter(f"lang = '{lang}' AND n_chars > 2000").first().text
        for lang in ("de", "fr")
    )
    texts = [
        None,
        "",
        "12 + 3 … 😀",
        "только русские слова",
        french * 3 + german * 300,
        german,
        german,
    ]
    input_df = documents(spark, texts, [None, 1, 2, 3, 4, 5, 5], language=["taken"] * 7)
    result = language.with_language(input_df, model)
    assert result.columns == input_df.columns
    rows = [row[1:] for row in records(result.select("doc_id", "language.*"))]
    assert rows[:3] == [("und", 0, True)] * 3
    assert rows[3][0] in model.languages and rows[3][2]
    assert [(label, rejected) for label, _, rejected in rows[4:]] == [("de", False)] * 3
    assert records(language.drop_rejected(input_df, model)) == records(
        input_df.filter("doc_id > 3")
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([None, "en", "en"], "und"), (["it", "en", None], "it")]
)
def test_training_skips_rows_with_null_label_or_no_letters(spark, labels, expected):
    model = language.train(documents(spark, ["parola", None, "42"], lang=labels))
    assert model.predict(["word"])[0]["lang_pred"].as_py() == expected
