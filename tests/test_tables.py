"""Tests for stored tables and CSV exports: round trips and recovery from failed writes."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daymark import Table, Warehouse, schemas
from daymark.sources import tables
from daymark.sources.csv_export import CsvExport
from tests.builders import (
    day,
    list_files_recursively,
    make_df,
    queued,
    records,
    stored,
    make_warehouse,
)
from tests.plans import plan_text


def make_daily_rows(spark, *rows):
    return make_df(spark, "daily_markets", rows).drop("row_id")


def inject_failure(df):
    return df.withColumn(
        "name", F.expr("IF(id = 'bad', raise_error('made-up failure'), name)")
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    rows = [stored("a", "2025-11-30", 1.0, row_id=70)]
    return make_warehouse(spark, tmp_path, daily_markets=rows)


def test_reading_missing_table_raises_unless_missing_ok(warehouse):
    with pytest.raises(FileNotFoundError, match="retry_queue"):
        warehouse.queue.read()
    empty_df = warehouse.queue.read(missing_ok=True)
    assert empty_df.isEmpty() and empty_df.columns == schemas.RETRY_QUEUE.columns


def test_schema_error_lists_missing_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"name": ["A"], "id": ["a"]}), tmp_path / "universe.parquet"
    )
    with pytest.raises(schemas.MissingColumnsError, match="symbol, rank_on_2025_12_01"):
        Warehouse.at(spark, str(tmp_path)).tracked_assets()


def test_queue_read_defaults_missing_columns_and_preserves_extra_columns(
    spark, tmp_path
):
    legacy_data = {"date": [day("2026-01-01")], "id": ["a"], "owner.name": ["ops"]}
    pq.write_table(pa.table(legacy_data), tmp_path / "retry_queue.parquet")
    (row,) = Warehouse.at(spark, str(tmp_path)).queue.read_whole().collect()
    assert (row.status, row.attempts, row.last_error, row.symbol) == (
        "queued",
        0,
        "",
        None,
    )
    assert row["owner.name"] == "ops"


def test_append_preserves_defaults_and_explicit_nulls(spark, tmp_path):
    pq.write_table(
        pa.table({"date": [day("2026-01-01")], "id": ["a"]}),
        tmp_path / "retry_queue.parquet",
    )
    queue = Warehouse.at(spark, str(tmp_path)).branch().queue
    queue.append(
        make_df(spark, "retry_queue", [queued("b", "2026-01-01", status=None)])
    )
    queue.append(
        make_df(spark, "retry_queue", [queued("c", "2026-01-01")]).select("id", "date")
    )
    for df in queue.read(), queue.read_whole():
        assert records(df, "id", "status", "attempts", "last_error") == [
            ("a", "queued", 0, ""),
            ("b", None, 1, None),
            ("c", "queued", 0, ""),
        ]


def test_change_replaces_only_matching_keys_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 3)
    queue_rows = [queued(asset_id, "2026-01-01", owner="ops") for asset_id in "aabc"]
    warehouse = make_warehouse(spark, tmp_path, retry_queue=queue_rows)
    for asset_id, attempts in [
        ("a", [2]),
        ("b", []),
        ("a", []),
        ("a", [3]),
        ("d", [4]),
    ]:
        updates_df = make_df(
            spark,
            "retry_queue",
            [queued(asset_id, "2026-01-01", attempts=n) for n in attempts],
        )
        warehouse.queue.change(
            spark.createDataFrame([(asset_id,)], "id STRING"), updates_df.drop("row_id")
        )
    assert records(warehouse.queue.read_whole(), "id", "attempts", "owner") == [
        ("a", 3, None),
        ("c", 1, "ops"),
        ("d", 4, None),
    ]
    assert warehouse.superseded() == [f"{warehouse.queue.path}/snapshot=0"]


def test_failed_change_deletes_no_rows_even_after_next_write(spark, warehouse):
    failing_df = inject_failure(
        make_daily_rows(spark, stored("bad", "2025-12-01", 3.0))
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.daily.change(warehouse.daily.read().select("id"), failing_df)
    warehouse.daily.append(make_daily_rows(spark, stored("b", "2025-12-01", 2.0)))
    assert records(warehouse.daily.read(), "id") == [("a",), ("b",)]


def test_row_ids_increase_across_appends_even_after_empty_batch(spark, warehouse):
    warehouse.daily.append(make_daily_rows(spark, stored("a", "2025-11-30", 2.0)))
    assert warehouse.daily.append(make_daily_rows(spark)).isEmpty()
    warehouse.daily.append(make_daily_rows(spark, stored("a", "2025-12-01", 3.0)))
    by_row_id = records(warehouse.daily.read(), "row_id", "current_price")
    assert [price for _, price in by_row_id] == [1, 2, 3]
    assert records(warehouse.daily.read_own(), "current_price") == [(2,), (3,)]


def test_table_can_overwrite_itself_without_modifying_source(warehouse, tmp_path):
    files_before = list_files_recursively(tmp_path / "given")
    for _ in range(2):
        doubled_df = warehouse.daily.read().withColumn(
            "current_price", F.col("current_price") * 2
        )
        warehouse.daily.replace(doubled_df)
    assert records(warehouse.daily.read(), "row_id", "current_price") == [(70, 4.0)]
    assert list_files_recursively(tmp_path / "given") == files_before
    assert warehouse.superseded() == [f"{warehouse.daily.path}/snapshot=1"]


def test_replace_with_empty_dataframe_preserves_columns(spark, tmp_path):
    queue_rows = [queued("a", "2026-01-01", owner="x")]
    queue = make_warehouse(spark, tmp_path, retry_queue=queue_rows).queue
    queue.replace(queue.read_whole().filter("false"))
    assert queue.read_whole().isEmpty() and "owner" in queue.read_whole().columns


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, warehouse, write
):
    df = make_daily_rows(
        spark, stored("good", "2025-12-01", 2.0), stored("bad", "2025-12-01", 3.0)
    )
    with pytest.raises(Exception, match="made-up failure"):
        write(warehouse.daily, inject_failure(df.repartition(2)))
    assert records(warehouse.daily.read(), "id") == [("a",)]
    write(warehouse.daily, df)
    assert warehouse.daily.read().filter("id != 'a'").count() == 2


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_uncommitted_files_are_ignored(spark, warehouse, write):
    for batch_dir in ("snapshot=0/batch=0", "snapshot=1/batch=0"):
        uncommitted_dir = Path(warehouse.daily.path, batch_dir, "month=2025-12-01")
        uncommitted_dir.mkdir(parents=True)
        (uncommitted_dir / "part-0.parquet").write_text(
            "made up: not a whole Parquet file"
        )
    assert records(warehouse.daily.read_whole(), "id") == [("a",)]
    write(warehouse.daily, make_daily_rows(spark, stored("b", "2025-12-01", 2.0)))
    assert records(warehouse.daily.read_own(), "id") == [("b",)]


def test_reading_by_date_prunes_month_partitions(spark, warehouse):
    dates = ["2025-10-31", "2025-11-01", "2025-11-20", "2025-12-01"]
    warehouse.daily.replace(
        make_daily_rows(spark, *(stored("a", date, 1.0) for date in dates))
    )
    df = warehouse.daily.read([day("2025-11-02"), day("2025-11-20"), day("2025-11-21")])
    assert records(df, "date") == [(day("2025-11-20"),)]
    assert "PartitionFilters: [isnotnull(month" in plan_text(df)


def test_plain_parquet_is_read_only(spark, warehouse, tmp_path):
    parquet_table = Warehouse.at(spark, str(tmp_path / "given")).daily
    with pytest.raises(PermissionError):
        parquet_table.append(parquet_table.read())
    with pytest.raises(FileExistsError):
        parquet_table.link(warehouse.daily)


EDGE_CASE_TEXTS = ["\r", "a\r\nb", '"', '""', "\\", '\\"', " a ", "#", "\0", '"\0']
SPECIAL_TEXT = (
    st.text(st.sampled_from(list(",\"\\\r\n \t#'\0\ufeffaé😀"))) | st.text() | st.none()
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@given(
    st.lists(
        st.tuples(SPECIAL_TEXT, st.floats(allow_nan=False), SPECIAL_TEXT), min_size=40
    )
)
@example([(text, 5e-324, text) for text in EDGE_CASE_TEXTS])
def test_csv_export_round_trips(spark, tmp_path_factory, rows):
    export = CsvExport(spark, str(tmp_path_factory.mktemp("export")))
    indexed_rows = [(*row, n) for n, row in enumerate(rows)]
    input_df = spark.createDataFrame(
        indexed_rows, "a STRING, x DOUBLE, b STRING, n INT"
    )
    input_df = input_df.select("a", "n", "x", "b")
    export.replace(input_df)
    expected = [(n, a or None, x, b or None) for a, x, b, n in indexed_rows]
    assert records(export.read(input_df.schema), "n", "a", "x", "b") == expected


def test_export_replaces_previous_export_and_writes_header_per_file(spark, warehouse):
    export = warehouse.export("dashboard")
    export.replace(spark.range(100, 200))
    export.replace(spark.range(4, numPartitions=2))
    file_contents = [
        list(csv.reader(path.open()))
        for path in sorted(Path(export.path).rglob("[!.]*"))
    ]
    assert file_contents == [[["id"], ["0"], ["1"]], [["id"], ["2"], ["3"]]]
    assert spark.read.csv(warehouse.superseded(), header=True).count() == 100


def test_failed_export_preserves_previous_export(spark, warehouse):
    path = warehouse.export("dashboard").replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        CsvExport(spark, path).replace(
            inject_failure(make_daily_rows(spark, stored("bad", "2025-12-01", 3.0)))
        )
    assert records(spark.read.csv(path, header=True)) == [("0",), ("1",), ("2",)]


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("mine")
    with pytest.raises(FileExistsError):
        CsvExport(spark, str(tmp_path)).replace(spark.range(1))
    assert list_files_recursively(tmp_path) == {tmp_path / "notes.csv"}
