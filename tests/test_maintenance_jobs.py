"""Tests for the compaction, restatement, seeding, rebuild and publishing jobs."""

from __future__ import annotations

from daymark import Warehouse
from daymark.jobs import intake, maintenance, publish
from daymark.jobs.daily import run_daily
from daymark.schemas import FROZEN_RANK, IDENTITY, RETURNS
from tests.builders import (
    asset,
    at,
    chart,
    day,
    records,
    response,
    stored,
    make_warehouse,
)
from tests.stops import stopping

TIMESTAMP = at("2025-12-02 12:00")


def test_compaction_keeps_latest_row_and_loses_no_rows_if_interrupted(spark, tmp_path):
    rows = [stored("a", "2025-12-01", 1.0), stored("a", "2025-12-01", None, remark="x")]
    warehouse = make_warehouse(spark, tmp_path, daily_markets=rows)
    with stopping("replace", "daily_markets"):
        maintenance.compact_daily(warehouse)
    assert warehouse.daily.read().count() == 2
    for _ in range(2):
        maintenance.compact_daily(warehouse)
        compacted_rows = records(
            warehouse.daily.read_whole(), "row_id", "current_price", "remark"
        )
        assert compacted_rows == [(2, None, "x")]


def test_restatement_updates_only_stale_returns_and_is_idempotent(spark, tmp_path):
    rows = [
        stored("a", "2025-12-01", 50.0),
        stored("a", "2025-12-08", 100.0, **dict(zip(RETURNS, [None, 100.0, 33.0]))),
        stored("a", "2025-12-07", 80.0),
        stored("a", "2025-12-01", 0.0),
    ]
    warehouse = make_warehouse(spark, tmp_path, daily_markets=rows)
    original_rows = records(warehouse.daily.read().drop(*RETURNS))
    for _ in range(2):
        corrections = maintenance.restate_returns(warehouse)
        assert records(corrections.drop("id", "date")) == [
            (1, None, 25),
            (7, 100, None),
        ]
        assert records(warehouse.daily.read().filter("row_id = 2"), *RETURNS) == [
            (25, None, 33)
        ]
        assert records(warehouse.daily.read().drop(*RETURNS)) == original_rows
    assert warehouse.superseded() == []


def test_daily_job_computes_returns_from_table_seeded_from_history(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        universe=[asset("a")],
        price_history=[
            asset("a", timestamp_utc=at("2025-12-01 00:05"), current_price=80.0)
        ],
        chart_payloads=[
            response("a", "daily", "2025-12-02", chart({"2025-12-02": 100}))
        ],
    )
    maintenance.seed_daily_from_history(warehouse, TIMESTAMP)
    run_daily(warehouse, day("2025-12-02"), TIMESTAMP)
    assert records(warehouse.daily.read(), "current_price", RETURNS[0]) == [
        (80, None),
        (100, 25),
    ]
    assert warehouse.history.read_own().isEmpty()


def test_rebuild_without_usable_responses_leaves_table_unchanged(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        universe=[asset("a")],
        daily_markets=[stored("a", "2025-12-01", 1.0)],
        chart_payloads=[
            response("a", "daily", "2025-12-02", body) for body in ("{", chart({}))
        ],
    )
    assert not maintenance.rebuild_daily(warehouse, TIMESTAMP).written
    assert warehouse.daily.read().count() == 1
    assert records(warehouse.output("rejected_payloads").read_whole(), "body") == [
        ("{",)
    ]


def test_frozen_universe_export_can_be_imported_and_promoted(spark, data_dir):
    warehouse = Warehouse.at(spark, data_dir).branch()
    freeze_date = day("2025-12-01")
    top_assets = publish.freeze_universe(warehouse, freeze_date, count=20)
    export_path = warehouse.export("universe").path
    imported = intake.import_csv(warehouse, "universe", export_path)
    intake.promote_import(warehouse, "universe", imported.records)
    frozen_rows = records(
        top_assets.filter(top_assets.listing_date == freeze_date), *IDENTITY, "cap_rank"
    )
    assert len(frozen_rows) == 20
    assert records(warehouse.tracked_assets(), *IDENTITY, FROZEN_RANK) == frozen_rows
