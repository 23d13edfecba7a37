"""Test the built-in corpus queries and the pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from daymark.llm import frames, queries, queries_sql
from tests.builders import records
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import write_edge_case_tables
from tests.test_lost_executors import lose_executor_state

QUERIES_WITH_SQL = [
    "near_copy_groups",
    "repeated_passages",
    "archived_pages",
    "near_vector_groups",
]
QUERIES_WITHOUT_SQL = [
    "document_languages",
    "url_verdicts",
    "document_scores",
    "source_mix",
    "token_shards",
    "benchmark_leaks",
]


def load_texts_by_id(data_dir, table):
    ids, texts, *_ = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().values()
    return dict(zip(ids, texts, strict=True))


def expected_token_rows(texts, doc_ids):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    encoded = tokenizer.encode_batch(
        [texts[n] for n in doc_ids], add_special_tokens=False
    )
    encoded = [np.array([*encoding.ids, 1], "<u4") for encoding in encoded]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (n, start, len(ids), zlib.crc32(ids))
        for n, start, ids in zip(doc_ids, starts, encoded)
    ]


@pytest.fixture(scope="module")
def no_corpus_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("no-corpus")
    for table in ("documents", "pages", "embeddings", "benchmark"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{table}.parquet")[:0],
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus_dir(data_dir, tmp_path_factory):
    return write_edge_case_tables(data_dir, tmp_path_factory.mktemp("odd-corpus"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_after_executor_loss(spark, data_dir, name):
    result = getattr(queries, name)(spark, data_dir)
    lose_executor_state(spark)
    assert_same_rows(result, run_sql(getattr(queries_sql, name.upper()), data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_accepts_empty_tables(spark, no_corpus_dir, name):
    assert getattr(queries, name)(spark, no_corpus_dir).collect() == []


@pytest.mark.parametrize(
    ("name", "table", "one_row_per"),
    [
        ("near_copy_groups", "documents", "id"),
        ("near_vector_groups", "embeddings", "id"),
        ("repeated_passages", "documents", "row with an id"),
        ("source_mix", "documents", "row with an id"),
        ("token_shards", "documents", "row with an id"),
        ("document_languages", "documents", "row"),
        ("document_scores", "documents", "row"),
        ("benchmark_leaks", "documents", "row"),
        ("url_verdicts", "pages", "row"),
        ("archived_pages", "pages", "row"),
    ],
)
def test_query_has_expected_grain_on_edge_case_rows(
    spark, odd_corpus_dir, name, table, one_row_per
):
    ids = pq.read_table(f"{odd_corpus_dir}/{table}.parquet")[0].to_pylist()
    non_null_ids = [n for n in ids if n is not None]
    expected = {"row": ids, "row with an id": non_null_ids, "id": set(non_null_ids)}[
        one_row_per
    ]
    result = getattr(queries, name)(spark, odd_corpus_dir).collect()
    assert Counter(row[0] for row in result) == Counter(expected)


def test_baseline_matches_reference_sql_and_model_outperforms_it_on_held_out_texts(
    spark, data_dir
):
    held_out_ids = [
        n
        for n in load_texts_by_id(data_dir, "documents")
        if zlib.crc32(b"%d" % n) % 7 == 2
    ]
    sql = f"WITH held_out AS (SELECT unnest({held_out_ids})) FROM ({queries_sql.BASELINE_SCORES})"
    scores = queries.document_scores(spark, data_dir).toArrow()
    assert_same_rows(scores.drop("score"), run_sql(sql, data_dir))
    held_out_scores = scores.filter(scores["held_out"])
    assert np.sum(held_out_scores["base_score"]) < np.sum(held_out_scores["score"]) < 0


def test_token_shards_match_reference_tokenizer(spark, data_dir):
    texts = load_texts_by_id(data_dir, "documents")
    assert records(queries.token_shards(spark, data_dir)) == expected_token_rows(
        texts, sorted(texts)
    )


def test_benchmark_leaks_match_exact_substring_search(spark, data_dir):
    items = load_texts_by_id(data_dir, "benchmark")
    texts = load_texts_by_id(data_dir, "documents")
    expected = [
        (n, [item_id for item_id, item in items.items() if item in text])
        for n, text in texts.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        records(queries.benchmark_leaks(spark, data_dir), "doc_id", "item_ids")
        == expected
    )


def test_each_pipeline_stage_produces_expected_output(spark, data_dir):
    docs, ids_by_stage = queries.read_table(spark, data_dir, "documents"), []
    columns = docs.columns
    texts = load_texts_by_id(data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = frames.settle(stage(spark, docs, data_dir))
        assert docs.columns == columns
        ids_by_stage.append([n for (n,) in records(docs, "doc_id")])
    filtered_ids, deduplicated_ids, clean_ids, mixed_ids = ids_by_stage
    assert len(filtered_ids) > 0.98 * len(texts)
    filtered_cte = (
        f"WITH documents AS (FROM main.documents WHERE doc_id IN {tuple(filtered_ids)})"
    )
    groups = run_sql(f"{filtered_cte} FROM ({queries_sql.NEAR_COPY_GROUPS})", data_dir)
    assert deduplicated_ids == sorted(set(groups["component_id"].to_pylist()))
    items = load_texts_by_id(data_dir, "benchmark").values()
    assert clean_ids == [
        n for n in deduplicated_ids if not any(item in texts[n] for item in items)
    ]
    assert set(mixed_ids) < set(clean_ids) and len(mixed_ids) > len(set(mixed_ids))
    assert records(corpus_pipeline.run(spark, data_dir)) == expected_token_rows(
        texts, mixed_ids
    )


def test_pipeline_accepts_empty_tables(spark, no_corpus_dir):
    assert corpus_pipeline.run(spark, no_corpus_dir).collect() == []


def test_pipeline_writes_contiguous_token_stream_for_edge_case_rows(
    spark, odd_corpus_dir
):
    result = corpus_pipeline.run(spark, odd_corpus_dir)
    starts, lengths, doc_ids = zip(
        *records(result, "start", "n_tokens", "doc_id"), strict=True
    )
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    assert list(doc_ids) == sorted(doc_ids)
