"""Builders for small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "a\0b c d",
    "Ünï çödé 😀 字",
    "x" * 70_000,
]
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    block bucket copies digest found key node place root row score size spans start target weight
    _salt _range _group _language _matches component_id n_links address payload host path rule
    vector""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or replacements."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + num_deleted] = generate_words(rng, num_inserted)
    return words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None, **extra_columns
) -> DataFrame:
    """Build a documents DataFrame with conflicting column names. IDs start at 0 unless given."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    )
    return with_conflicting_columns(df.repartition(3))


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Write a sample of each table with duplicates, nulls in every column and conflicting names."""
    for name in ("documents", "pages", "embeddings", "benchmark"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = table[:60].to_pylist()
        columns = table.column_names
        for row, column in zip(rows, columns):
            row[column] = None
        rows[20][columns[0]] = rows[21][columns[0]]
        edge_cases = pa.Table.from_pylist(
            [*rows, *rows[:10], dict.fromkeys(columns)], table.schema
        )
        for extra_column in CONFLICTING_COLUMNS:
            edge_cases = edge_cases.append_column(
                extra_column, pa.array(["extra"] * len(edge_cases))
            )
        pq.write_table(edge_cases, output_dir / f"{name}.parquet")
    return str(output_dir)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
