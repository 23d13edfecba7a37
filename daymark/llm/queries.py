"""Queries that run each corpus operator on a full table with the pipeline's settings.

Each query takes a session and a directory containing the ``documents``, ``pages``, ``embeddings``
and ``benchmark`` Parquet tables, and returns one summary row per input row. Output files are
written to the shared scratch directory.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm import (
    decontamination,
    embeddings,
    jaccard,
    language,
    mixing,
    scoring,
    substrings,
    tokens,
    urls,
    warc,
)
from daymark.session import create_scratch_dir

URL_RULES = [
    (urls.ALLOW, "org/"),
    (urls.BLOCK, "example.org/es/"),
    (urls.BLOCK, "example.org/en/1"),
    (urls.ALLOW, "com/fr/"),
    (urls.BLOCK, "com/de/"),
]
SOURCE_WEIGHTS = mixing.cyclic_weights([1, 2, 3])
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a document is in ``fold``, using the CRC-32 of its string id mod ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identifier on 80% of the documents, holding out the rest for evaluation."""
    return language.train(docs.filter(~in_fold(0, 5)))


def write_and_summarize_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token shards, then read them back and summarize each document."""
    folder = folder or f"{create_scratch_dir(docs.sparkSession)}/tokens"
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    tokens.write_tokens(docs, folder, tokenizer_path, END_ID)
    tokenized = tokens.read_tokens(docs.sparkSession, folder, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over 5-word shingles."""
    return jaccard.jaccard_components(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows; return word counts and the cleaned text's hash."""
    cleaned = substrings.remove_repeats(read_table(spark, sf_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language, score, and held-out and rejection status."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = language.with_language(docs, train_language_model(docs))
    return predictions.select("doc_id", in_fold(0, 5).alias("held_out"), "language.*")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rules matching its URL or its aliases."""
    return urls.apply_url_rules(
        read_table(spark, sf_dir, "pages"), urls.build_rule_table(spark, URL_RULES)
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to a new content-addressed archive and summarize the WARC records read back."""
    folder = f"{create_scratch_dir(spark)}/archive"
    warc.store(warc.build_page_records(read_table(spark, sf_dir, "pages")), folder)
    record = F.col("record")
    return warc.load(spark, folder).select(
        warc.extract_field(record, "Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        warc.extract_field(record, "WARC-Type").alias("record_type"),
        warc.extract_field(record, "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and an add-one baseline."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 7)
    scored = scoring.score_with_baseline(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors at cosine similarity 0.9 and flag each representative."""
    return embeddings.cosine_components(read_table(spark, sf_dir, "embeddings"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count with round-robin source weights of 1, 2, 3."""
    return mixing.plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's span in the range-coded token stream and its token id checksum."""
    return write_and_summarize_tokens(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination, with the matched item ids and minimum word edit distance."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    matched = decontamination.with_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return matched.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.col("matches.item_id").alias("item_ids"),
        F.array_min("matches.edits").alias("least_edits"),
    )
