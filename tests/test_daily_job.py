"""Tests for how the daily job updates the warehouse tables."""

from __future__ import annotations

import datetime as dt

import pytest

from daymark import Warehouse
from daymark.functions.times import date_range, utc_instant
from daymark.jobs import daily as job
from daymark.jobs.retry import run_retry
from daymark.schemas import KEY, RETURNS
from tests.builders import (
    asset,
    at,
    chart,
    day,
    list_files_recursively,
    queued,
    records,
    response,
    stored,
    make_warehouse,
)
from tests.compare import assert_same_rows
from tests.stops import stopping

DAY = day("2025-12-01")
STAMP = at("2025-12-01 18:00")
AROUND_MIDNIGHT = chart({"2025-12-01 01:00": 102, "2025-11-30 23:00": 100})
TABLES = {
    "universe": [asset(asset_id) for asset_id in ("alpha", "beta", "gamma", "delta")],
    "daily_markets": [
        stored("alpha", "2025-12-01", None),
        stored("beta", "2025-11-30", 80.0),
    ],
    "chart_payloads": [
        response("alpha", "daily", "2025-12-01 00:10", AROUND_MIDNIGHT),
        response("beta", "daily", "2025-12-01 00:10", AROUND_MIDNIGHT),
        response("gamma", "daily", "2025-12-01 00:10", AROUND_MIDNIGHT[:-1]),
        response("gamma", "daily", "2025-12-01 00:40", AROUND_MIDNIGHT, pass_no=2),
        response("delta", "daily", "2025-11-30 00:10", AROUND_MIDNIGHT),
        response(
            "delta", "daily", "2025-12-01 00:40", pass_no=2, error="made-up timeout"
        ),
    ],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return make_warehouse(spark, tmp_path, **TABLES)


def test_appends_successes_from_both_passes_and_enqueues_failures(warehouse):
    result = job.run_daily(warehouse, DAY, STAMP)
    assert records(
        result.appended, "id", "date", "current_price", RETURNS[0], "last_run_utc"
    ) == [
        ("beta", DAY, 100, 25, STAMP),
        ("gamma", DAY, 100, None, STAMP),
    ]
    assert warehouse.daily.read().count() == 4
    assert records(
        warehouse.queue.read(), "id", "status", "attempts", "last_error"
    ) == [("delta", "queued", 1, "made-up timeout")]
    assert records(
        warehouse.output("attempt_log").read_whole(), "id", "status", "rows"
    ) == [
        ("alpha", "already_have", 0),
        ("beta", "ok", 1),
        ("delta", "error_first_pass", 0),
        ("delta", "error_second_pass", 0),
        ("gamma", "error_first_pass", 0),
        ("gamma", "ok_second_pass", 1),
    ]
    assert result.health == [(DAY, 4, 1, 1, 2, 1, 1, True)]


def test_rerun_appends_no_rows(warehouse):
    job.run_daily(warehouse, DAY, STAMP)
    files_before = list_files_recursively(warehouse.daily.path)
    assert job.run_daily(warehouse, DAY, STAMP).appended.isEmpty()
    assert list_files_recursively(warehouse.daily.path) == files_before
    assert warehouse.queue.read().count() == 1


def test_rerun_recovers_from_crash_before_queue_write(warehouse):
    with stopping("replace", "retry_queue"):
        job.run_daily(warehouse, DAY, STAMP)
    assert warehouse.daily.read().count() == 4 and not warehouse.queue.exists()
    job.run_daily(warehouse, DAY, STAMP)
    assert warehouse.daily.read().count() == 4
    assert records(warehouse.queue.read(), "id") == [("delta",)]


def test_raises_on_missing_universe_table(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, chart_payloads=TABLES["chart_payloads"])
    with pytest.raises(FileNotFoundError, match="universe"):
        job.run_daily(warehouse, DAY, STAMP)


def test_first_run_creates_daily_table_and_skips_empty_queue(spark, tmp_path):
    tables = {"universe": [asset("beta")], "chart_payloads": TABLES["chart_payloads"]}
    warehouse = make_warehouse(spark, tmp_path, **tables)
    job.run_daily(warehouse, DAY, STAMP)
    assert records(warehouse.daily.read(), "id") == [("beta",)]
    assert not warehouse.queue.exists()


def test_run_without_responses_is_unhealthy_and_enqueues_all_assets(warehouse):
    assert not job.run_daily(warehouse, day("2025-12-02"), STAMP).healthy
    assert warehouse.queue.read().count() == 4


def test_requeue_resets_matching_key_and_preserves_other_rows(spark, tmp_path):
    queue_rows = [
        queued("delta", "2025-12-01", status="error", attempts=3, owner="x"),
        queued("gamma", "2025-11-30", attempts=2, owner="y"),
    ]
    warehouse = make_warehouse(spark, tmp_path, **TABLES, retry_queue=queue_rows)
    job.run_daily(warehouse, DAY, STAMP)
    assert records(
        warehouse.queue.read_whole(), "id", "attempts", "first_seen_utc", "owner"
    ) == [
        ("delta", 1, STAMP, None),
        ("gamma", 2, at("2025-11-30"), "y"),
    ]


def test_catch_up_matches_sequential_daily_runs(spark, awkward_dir):
    days = date_range(day("2026-01-12"), day("2026-01-14"))
    noon = dt.time(12)
    batched, sequential = (Warehouse.at(spark, awkward_dir).branch() for _ in range(2))
    job.catch_up(batched, days[0], days[-1], noon)
    for run_day in days:
        job.run_daily(sequential, run_day, utc_instant(run_day, noon))
    assert_same_rows(
        *(w.daily.read_own().drop("row_id") for w in (batched, sequential))
    )
    assert_same_rows(*(w.queue.read().drop("row_id") for w in (batched, sequential)))
    assert job.catch_up(batched, days[0], days[-1], noon).appended.isEmpty()


def test_enqueue_missed_days_is_idempotent(spark, tmp_path):
    queue_rows = [queued("gamma", "2025-11-30", attempts=2)]
    warehouse = make_warehouse(spark, tmp_path, **TABLES, retry_queue=queue_rows)
    for _ in range(2):
        job.enqueue_missed_days(warehouse, day("2025-11-30"), day("2025-11-30"), STAMP)
    attempts = records(warehouse.queue.read(), "id", "attempts")
    assert attempts == [("alpha", 0), ("delta", 0), ("gamma", 2)]


def test_each_key_is_in_exactly_one_table_after_daily_and_retry_jobs(
    spark, awkward_dir
):
    warehouse = Warehouse.at(spark, awkward_dir).branch()
    today = day("2026-01-15")
    expected_keys = {*records(warehouse.queue.read(), *KEY)}
    expected_keys |= {
        (asset_id, today) for (asset_id,) in records(warehouse.universe.read(), "id")
    }
    job.run_daily(warehouse, today, at("2026-01-15 12:00"))
    run_retry(warehouse, today, at("2026-01-15 19:00"))
    daily_keys, queued_keys = (
        {*records(table.read(), *KEY)} for table in (warehouse.daily, warehouse.queue)
    )
    assert queued_keys == expected_keys - daily_keys
