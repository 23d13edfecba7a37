"""Tests for how the backfill jobs update the price history table."""

from __future__ import annotations

import json

import pytest

from daymark.jobs import backfill as job
from tests.builders import (
    asset,
    at,
    chart,
    day,
    list_files_recursively,
    records,
    response,
    make_warehouse,
)
from tests.compare import assert_same_rows

DAY = day("2026-01-15")
YEAR_CHART = chart({"2025-12-01": 101, "2025-12-02": 202})
LISTED_ASSETS = [
    {"id": "bad", "symbol": "b", "market_cap": 10},
    {"id": "one", "symbol": "aaa", "market_cap": 9},
    {"id": "two", "symbol": "aaa", "market_cap": 8},
    {"id": "big", "symbol": "AAA", "market_cap": 7},
]
TABLES = {
    "universe": [asset("one"), asset("bad"), asset("new"), asset("silent")],
    "listing_pages": [
        {
            "fetched_at": at("2026-01-15"),
            "page_no": 1,
            "body": json.dumps(LISTED_ASSETS),
        }
    ],
    "chart_payloads": [
        *(
            response(asset_id, "backfill", "2026-01-15", YEAR_CHART)
            for asset_id in ("one", "two", "big", "bad")
        ),
        response("bad", "backfill", "2026-01-15", error="made-up refusal"),
        response("new", "backfill", "2026-01-15", chart({})),
    ],
    "price_history": [
        asset("one", timestamp_utc=at("2025-12-01"), current_price=100.0, note="kept")
    ],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return make_warehouse(spark, tmp_path, **TABLES)


def test_backfill_largest_overwrites_history_and_isolates_asset_failures(warehouse):
    result = job.backfill_largest(warehouse, DAY, count=2)
    assert result.written
    assert records(warehouse.history.read(), "id", "current_price") == [
        ("one", 101),
        ("one", 202),
    ]
    summary_df = warehouse.export("backfill_summary").read(result.summary.schema)
    assert records(summary_df, "id", "status", "rows", "error") == [
        ("bad", "error", 0, "made-up refusal"),
        ("one", "ok", 2, None),
    ]


def test_empty_chart_is_ok_and_missing_response_is_an_error(warehouse):
    assert records(
        job.backfill_universe(warehouse).summary, "id", "status", "rows"
    ) == [
        ("bad", "error", 0),
        ("new", "ok", 0),
        ("one", "ok", 2),
        ("silent", "error", 0),
    ]


def test_backfill_symbols_matches_exactly_and_preserves_existing_rows(warehouse):
    first_run_df = job.backfill_symbols(warehouse, DAY, ["aaa", "zzz"]).history
    assert records(warehouse.history.read_whole(), "id", "current_price", "note") == [
        ("one", 100, "kept"),
        ("one", 202, None),
        ("two", 101, None),
        ("two", 202, None),
    ]
    assert_same_rows(
        job.backfill_symbols(warehouse, DAY, ["aaa"]).history, first_run_df
    )


@pytest.mark.parametrize(
    "run",
    [
        lambda warehouse: job.backfill_largest(warehouse, DAY, count=1),
        lambda warehouse: job.backfill_symbols(warehouse, DAY, ["b"]),
        lambda warehouse: job.backfill_symbols(warehouse, DAY, ["zzz"]),
    ],
)
def test_skips_write_when_no_rows_are_loaded(warehouse, tmp_path, run):
    files_before = list_files_recursively(tmp_path)
    assert not run(warehouse).written
    assert list_files_recursively(tmp_path) == files_before


def test_merge_requires_existing_history_table(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, listing_pages=TABLES["listing_pages"])
    with pytest.raises(FileNotFoundError, match="price_history"):
        job.backfill_symbols(warehouse, DAY, ["aaa"])
