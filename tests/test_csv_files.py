"""Tests for CSV ingestion, using Python's ``csv`` module as the reference parser."""

from __future__ import annotations

import contextlib
import csv
import datetime as dt
import io
import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daymark.jobs import intake
from daymark.queries import landing
from daymark.schemas import RETURNS, MissingColumnsError
from daymark.session import pin_columnar
from daymark.sources import csv_files, csv_splits
from tests.builders import at, day, make_df, records, make_warehouse, write_tables
from tests.compare import assert_same_rows

COLUMN_TYPES = {
    name: layout.types[name].typeName()
    for kind, layout in csv_files.KINDS.items()
    for name in csv_files.data_columns(kind)
}
REQUIRED_COLUMNS = {
    "universe": ["id", "symbol", "name", "rank_on_2025_12_01"],
    "daily": ["id", "date", "current_price"],
    "queue": ["id", "date"],
}


def iter_landed_files(data_dir):
    for file in pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist():
        text = (file["body"] or "").removeprefix("\ufeff")
        header, *rows = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        missing = [
            name
            for name in REQUIRED_COLUMNS.get(file["kind"], [])
            if name not in header
        ]
        yield file["file_id"], file["kind"], header, rows, missing


def iter_loadable_fields(data_dir):
    for _, kind, header, rows, missing in iter_landed_files(data_dir):
        for row in rows:
            if not missing and len(row) == len(header):
                yield from ((kind, column, text) for column, text in zip(header, row))


def parse_field(column, text):
    data_type = COLUMN_TYPES[column]
    if data_type == "string":
        return text or None
    with contextlib.suppress(ValueError):
        if data_type == "date":
            return dt.datetime.fromisoformat(text).date() if text[4:5] == "-" else None
        if data_type == "timestamp":
            timestamp = dt.datetime.fromisoformat(text)
            return timestamp if timestamp.tzinfo else None
        if text != text.strip():
            return None
        if data_type == "double":
            return float(text) if math.isfinite(float(text)) else None
        number = int(text.removesuffix(".0"))
        return number if abs(number) < 2**31 else None
    return None


def make_file_row(kind, body):
    return {
        "kind": kind,
        "file_name": "a.csv",
        "landed_at": at("2026-01-01"),
        "body": body,
    }


def test_conform_schema_reports_status_and_row_counts_per_file(spark, any_dir):
    expected = [
        (
            file_id,
            kind,
            "empty" if not header else "missing_columns" if missing else "ok",
            ",".join(missing) if header and missing else None,
            len(rows),
            sum(len(row) != len(header) for row in rows),
        )
        for file_id, kind, header, rows, missing in iter_landed_files(any_dir)
    ]
    assert records(landing.conform_schema(spark, any_dir)) == sorted(expected)


@pytest.mark.parametrize(
    ("wanted", "query"),
    [
        ("universe", landing.scan_universe),
        ("daily", landing.scan_fact),
        ("queue", landing.scan_queue),
    ],
)
def test_scans_resolve_columns_by_name_and_cast_types(spark, any_dir, wanted, query):
    actual_df = query(spark, any_dir)
    defaults = {"status": "queued", "attempts": 0, "last_error": ""}
    expected = []
    for file_id, kind, header, rows, missing in iter_landed_files(any_dir):
        for record_no, row in enumerate(rows, start=1):
            if kind != wanted or missing or len(row) != len(header):
                continue
            fields = {name: row[header.index(name)] for name in header}
            values = {
                name: (
                    parse_field(name, fields[name])
                    if name in fields
                    else defaults.get(name)
                )
                for name in actual_df.columns[2:]
            }
            if values["id"] and values.get("date", True):
                expected.append((file_id, record_no, *values.values()))
    assert expected
    assert records(actual_df) == sorted(expected)


def test_counts_empty_and_unparsable_fields_per_non_string_column(spark, any_dir):
    totals = Counter()
    empty = Counter()
    unparsable = Counter()
    for kind, column, text in iter_loadable_fields(any_dir):
        if COLUMN_TYPES.get(column, "string") != "string":
            totals[kind, column] += 1
            empty[kind, column] += not text
            unparsable[kind, column] += bool(text) and parse_field(column, text) is None
    expected = sorted(
        (*key, totals[key], empty[key], unparsable[key]) for key in totals
    )
    assert records(landing.cast_fields(spark, any_dir)) == expected


def test_normalize_date_lists_every_distinct_date_string(spark, any_dir):
    fields = iter_loadable_fields(any_dir)
    date_counts = Counter(
        text for _, column, text in fields if column == "date" and text
    )
    expected = sorted(
        (text, count, parse_field("date", text)) for text, count in date_counts.items()
    )
    assert records(landing.normalize_date(spark, any_dir)) == expected


def test_queue_defaults_apply_only_to_missing_columns(spark, tmp_path):
    bodies = [
        "id,date,attempts\na,2026-01-01,\n",
        "id,date,status,attempts,last_error\nb,2026-01-01,,4,\n",
    ]
    data_dir = write_tables(
        tmp_path, csv_files=[make_file_row("queue", body) for body in bodies]
    )
    assert records(landing.default_columns(spark, data_dir)) == [
        (1, 1, "a", day("2026-01-01"), "queued", None, "", "status,last_error"),
        (2, 1, "b", day("2026-01-01"), None, 4, None, None),
    ]


@pytest.fixture
def tiny_splits(spark, monkeypatch):
    """Read text in 150-byte splits, keeping the default split size for the intermediate Parquet."""

    def materialize_lines(lines_df):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
        try:
            materialized_df = pin_columnar(lines_df)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert materialized_df.select("split").distinct().count() > 20
        return materialized_df

    monkeypatch.setattr(csv_splits, "pin_columnar", materialize_lines)


def test_stored_and_landed_files_produce_same_rows_and_rejects(
    spark, any_dir, tmp_path
):
    landed_df = spark.read.parquet(f"{any_dir}/csv_files.parquet").filter(
        "kind = 'daily' AND body != ''"
    )
    for file in landed_df.collect():
        (tmp_path / f"file {file.file_id}.csv").write_bytes(file.body.encode())
    actual_df = csv_files.read_stored_records(spark, str(tmp_path), "daily")
    actual_df = actual_df.withColumn(
        "file_id", F.regexp_extract("file_name", r"(\d+)\.csv", 1).cast("long")
    )
    dfs = actual_df, csv_files.read_records(landed_df, "daily")
    assert_same_rows(*(df.drop("file_name", "landed_at") for df in dfs))


def test_migration_preserves_record_order_across_split_boundaries(
    spark, tmp_path, tiny_splits
):
    rng = random.Random(0)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        "x,2026-01-01,1,y\n" * 12,
        "é",
        " ",
        "\\",
    ]
    names = ["".join(rng.choices(fragments, k=rng.randrange(1, 6))) for _ in range(60)]
    with (tmp_path / "store.csv").open("w", newline="", encoding="utf-8-sig") as file:
        file.write(
            f'id,date,current_price,name,{RETURNS[0]}\n\nb,2026-01-01,0,5" wide,\nragged\n'
        )
        csv.writer(file).writerows(
            ("a", "2026-01-01", n, name, 2.5) for n, name in enumerate(names)
        )
    warehouse = make_warehouse(spark, tmp_path)
    for _ in range(2):
        result = intake.migrate_daily_csv(
            spark, f"{tmp_path}/store.csv", warehouse.daily.path
        )
    expected = [
        (1, 0, '5" wide', None),
        *((n + 3, n, name, 2.5) for n, name in enumerate(names)),
    ]
    assert (
        records(warehouse.daily.read(), "row_id", "current_price", "name", RETURNS[0])
        == expected
    )
    assert records(result.rejects, "record_no", "reason") == [(2, "ragged")]


def test_single_split_sort_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch, many_partitions
):
    materialized_dfs, num_lines = [], 100_000

    def materialize_lines(lines_df):
        materialized_dfs.append(
            pin_columnar(lines_df.withColumn("task", F.spark_partition_id()))
        )
        return materialized_dfs[-1].drop("task")

    monkeypatch.setattr(csv_splits, "pin_columnar", materialize_lines)
    (tmp_path / "numbers.csv").write_text("".join(f"{n}\n" for n in range(num_lines)))
    actual_df = csv_splits.read_numbered_records(spark, f"{tmp_path}/numbers.csv")

    [lines_df] = materialized_dfs
    assert lines_df.select("split").distinct().count() == 1
    assert (
        lines_df.groupBy("task").count().agg(F.max("count")).first()[0]
        < 0.6 * num_lines
    )
    assert records(actual_df, "record_no", "record") == [
        (n, str(n)) for n in range(num_lines)
    ]


@pytest.mark.parametrize("block_lines", [1, 3])
def test_multiline_records_stay_intact_across_block_boundaries(
    spark, tmp_path, monkeypatch, tiny_splits, block_lines
):
    monkeypatch.setattr(csv_splits, "BLOCK_LINES", block_lines)
    rng = random.Random(1)
    # Generate synthetic fields that put quotes and line breaks at block boundaries.
    fragments = ['"', '""', ",", "\n", "\r\n", "\n\n", "x,y\n" * 9, '"\n"', "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(1, 8))) for _ in range(150)]
    csv_records = [
        f'{n},"{text.replace('"', '""')}",5" wide' for n, text in enumerate(texts)
    ]
    (tmp_path / "quoted.csv").write_bytes("\r\n\n".join(csv_records).encode())
    actual_df = csv_splits.read_numbered_records(spark, f"{tmp_path}/quoted.csv")
    assert records(actual_df, "record_no", "record") == list(enumerate(csv_records))


@pytest.mark.parametrize("text", [None, "", "id,date\na,2026-01-01\n"])
def test_migration_raises_on_missing_file_or_required_column(spark, tmp_path, text):
    if text is not None:
        (tmp_path / "store.csv").write_text(text)
    with pytest.raises(FileNotFoundError if text is None else MissingColumnsError):
        intake.migrate_daily_csv(spark, f"{tmp_path}/store.csv", f"{tmp_path}/daily")
    assert not list(tmp_path.glob("daily*"))


def test_invalid_files_and_records_are_quarantined_with_reasons(spark, tmp_path):
    # Synthetic files, each with a different defect.
    files = [
        make_file_row(
            "daily",
            "id,date,current_price\na,2026-01-01,1\na,1\n,2026-01-01,1\na,never,1\n",
        ),
        make_file_row("daily", "ID,date\na,2026-01-01\n"),
        make_file_row("daily", "\n"),
        make_file_row("daily", "id,date,current_price"),
    ]
    warehouse = make_warehouse(spark, tmp_path, csv_files=files)
    intake.import_csv(warehouse, "daily")
    assert records(
        warehouse.output("imported_daily").read_whole(), "id", "record_no"
    ) == [("a", 1)]
    assert records(
        warehouse.output("rejected_daily").read_whole().drop("file_name")
    ) == [
        (1, 2, "ragged", "a,1"),
        (1, 3, "no_id", ",2026-01-01,1"),
        (1, 4, "bad_date", "a,never,1"),
        (2, None, "missing_columns", "id,current_price"),
        (3, None, "empty", None),
    ]


def test_import_without_files_returns_empty_df_with_schema(spark, tmp_path):
    imported_df = intake.import_csv(make_warehouse(spark, tmp_path), "daily").records
    assert imported_df.isEmpty()
    assert dict(imported_df.dtypes)["current_price"] == "double"


def test_long_fields_and_records_are_not_truncated(spark):
    name = 'say "hi",\n' * 50_000
    body = (
        "id,date,name"
        + ",x" * 20_000
        + '\na,2026-01-01,"'
        + name.replace('"', '""')
        + '"'
    )
    files_df = make_df(
        spark, "csv_files", [make_file_row("queue", body + "," * 20_000)]
    )
    assert records(csv_files.read_records(files_df, "queue"), "name", "reason") == [
        (name, None)
    ]


def test_promotes_daily_csv_import_in_file_order(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(
        "date,id,current_price,written\n"
        "2026-01-01,0041,1,2026-01-01T00:10:00+00:00\n"
        "2026-01-01,0041,2,2026-01-02T00:10:00+00:00\n"
    )
    warehouse = make_warehouse(spark, tmp_path)
    csv_path = str(tmp_path / "prices.csv")
    result = intake.import_csv(
        warehouse, "daily", csv_path, {"last_run_utc": "written"}
    )
    intake.promote_import(warehouse, "daily", result.records)
    columns = ["row_id", "id", "date", "current_price", "last_run_utc"]
    assert records(warehouse.daily.read(), *columns) == [
        (1, "0041", day("2026-01-01"), 1.0, at("2026-01-01 00:10")),
        (2, "0041", day("2026-01-01"), 2.0, at("2026-01-02 00:10")),
    ]


def test_promotes_history_csv_import(spark, tmp_path):
    (tmp_path / "history.csv").write_text(
        "id,market_cap_rank,timestamp_utc,timestamp_ms\n"
        "a,3.0,2025-01-01 00:00:00+00:00,1735689600000\n"
        "a,3,never,0\n"
    )
    warehouse = make_warehouse(spark, tmp_path)
    csv_path = str(tmp_path / "history.csv")
    result = intake.import_csv(warehouse, "history", csv_path)
    intake.promote_import(warehouse, "history", result.records)
    assert records(result.rejects, "record_no", "reason") == [(2, "bad_date")]
    history_rows = records(
        warehouse.history.read(), "market_cap_rank", "timestamp_utc", "timestamp_ms"
    )
    assert history_rows == [(3, at("2025-01-01"), 1735689600000)]
