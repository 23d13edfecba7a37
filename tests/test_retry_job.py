"""Tests for how the retry job updates the daily table and the retry queue."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daymark.jobs import retry as job
from daymark.schemas import QUEUE_COLUMNS, RETURNS, MissingColumnsError
from tests.builders import (
    at,
    chart,
    day,
    list_files_recursively,
    queued,
    records,
    response,
    stored,
    make_warehouse,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.stops import stopping

DAY = day("2025-12-05")
STAMP = at("2025-12-05 19:00")
TWO_DAY_CHART = chart({"2025-12-02": 125, "2025-12-03": 250})
TABLES = {
    "daily_markets": [stored("alpha", "2025-12-01", 100.0)],
    "retry_queue": [
        queued("gamma", "2025-08-01"),
        queued("alpha", "2025-12-01"),
        queued("alpha", "2025-12-03"),
        queued("alpha", "2025-12-02"),
        queued("alpha", "2025-12-02"),
        queued("beta", "2025-12-04", owner="x"),
    ],
    "chart_payloads": [
        response("gamma", "retry", "2025-12-05 06:00", chart({"2025-09-06": 7})),
        response("alpha", "retry", "2025-12-05 06:00", error="made-up timeout"),
        response("alpha", "retry", "2025-12-05 18:00", TWO_DAY_CHART),
        response("beta", "retry", "2025-12-05 06:00", error="made-up refusal"),
    ],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return make_warehouse(spark, tmp_path, **TABLES)


def assert_drained_once(warehouse):
    assert records(
        warehouse.daily.read_own(), "id", "date", "current_price", RETURNS[0]
    ) == [
        ("alpha", day("2025-12-02"), 125, 25),
        ("alpha", day("2025-12-03"), 250, 100),
        ("gamma", day("2025-08-01"), 7, None),
    ]
    assert records(warehouse.queue.read_whole(), "id", *QUEUE_COLUMNS[4:], "owner") == [
        ("beta", "error", 2, "made-up refusal", at("2025-12-04"), STAMP, "x")
    ]


def test_returns_use_fills_from_same_run_and_failures_stay_queued(warehouse):
    result = job.run_retry(warehouse, DAY, STAMP)
    assert (result.filled, result.removed, result.remaining, result.failed) == (
        3,
        4,
        1,
        1,
    )
    assert_drained_once(warehouse)


def test_rerun_appends_nothing_and_increments_attempts(warehouse):
    job.run_retry(warehouse, DAY, STAMP)
    assert job.run_retry(warehouse, DAY, STAMP).appended.isEmpty()
    assert warehouse.daily.read().count() == 4
    assert records(warehouse.queue.read(), "attempts") == [(3,)]


@pytest.mark.parametrize(
    "write", [("append", "daily_markets"), ("replace", "retry_queue")]
)
def test_rerun_recovers_from_interruption_before_either_write(warehouse, write):
    with stopping(*write):
        job.run_retry(warehouse, DAY, STAMP)
    assert warehouse.queue.read().count() == 6
    job.run_retry(warehouse, DAY, STAMP)
    assert_drained_once(warehouse)


def test_dates_without_a_sample_within_tolerance_stay_queued(warehouse):
    result = job.run_retry(warehouse, DAY, STAMP, tolerance=dt.timedelta(hours=12))
    assert records(result.queue, "id", "attempts") == [("beta", 2), ("gamma", 2)]


def test_fully_drained_queue_preserves_schema(spark, tmp_path):
    queue_rows = [queued("alpha", "2025-12-02", owner="x")]
    warehouse = make_warehouse(spark, tmp_path, **{**TABLES, "retry_queue": queue_rows})
    job.run_retry(warehouse, DAY, STAMP)
    queue_df = warehouse.queue.read_whole()
    assert queue_df.isEmpty() and queue_df.columns == [
        "row_id",
        *QUEUE_COLUMNS,
        "owner",
    ]


@pytest.mark.parametrize("tables", [{}, {"retry_queue": []}])
def test_retry_is_noop_when_queue_is_missing_or_empty(spark, tmp_path, tables):
    warehouse = make_warehouse(spark, tmp_path, **tables)
    files_before = list_files_recursively(tmp_path)
    assert job.run_retry(warehouse, DAY, STAMP).appended.isEmpty()
    assert list_files_recursively(tmp_path) == files_before


def test_retry_raises_when_daily_table_or_date_column_is_missing(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, retry_queue=TABLES["retry_queue"])
    with pytest.raises(FileNotFoundError, match="daily_markets"):
        job.run_retry(warehouse, DAY, STAMP)
    table_without_date = pa.table(
        {"row_id": [1], "id": ["alpha"], "current_price": [1.0]}
    )
    pq.write_table(table_without_date, tmp_path / "given" / "daily_markets.parquet")
    with pytest.raises(MissingColumnsError, match="date"):
        job.run_retry(warehouse, DAY, STAMP)


def test_single_pass_replay_matches_incremental_half_day_runs(
    spark, warehouse, tmp_path
):
    job.replay_retries(warehouse)
    incremental = make_warehouse(spark, tmp_path / "stepwise", **TABLES)
    for start_hour in (0, 12):
        payload_rows = [
            row
            for row in TABLES["chart_payloads"]
            if row["fetched_at"].hour - start_hour == 6
        ]
        write_tables(tmp_path / "stepwise" / "given", chart_payloads=payload_rows)
        job.run_retry(incremental, DAY, STAMP.replace(hour=start_hour))
    assert_same_rows(*(w.daily.read().drop("row_id") for w in (warehouse, incremental)))
    assert_same_rows(
        *(w.queue.read_whole().drop("row_id") for w in (warehouse, incremental))
    )
