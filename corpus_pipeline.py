"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last return rows of ``documents``. This module is part of :mod:`daymark.llm`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from daymark import build_session
from daymark.llm import decontamination, frames, jaccard, language, mixing, queries


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop those it cannot classify."""
    return language.drop_rejected(docs, queries.train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from an item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights. A document can appear up to three times, with the same id."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards and return each document's position and checksum."""
    return queries.write_and_summarize_tokens(docs, token_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory.

    Token shards are written to ``token_dir``, which must be a new directory. If it is omitted,
    they are kept only for the lifetime of the application.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *selection_stages, encoding_stage = (stage for _, stage in STAGES)
    for stage in selection_stages:
        docs = frames.settle(stage(spark, docs, sf_dir))
    return frames.settle(encoding_stage(spark, docs, sf_dir, token_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="a new folder for the token shards")
    args = parser.parse_args()
    summary_df = run(build_session(), args.tables, args.tokens)
    summary_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
