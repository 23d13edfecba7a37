"""Tests for backfilling gaps from chart responses, price history and the sample feed."""

from __future__ import annotations

import pytest

from daymark.jobs.repair import repair_gaps
from daymark.schemas import RETURNS
from tests.builders import (
    asset,
    at,
    chart,
    day,
    ms,
    queued,
    records,
    response,
    stored,
    make_warehouse,
)
from tests.stops import stopping


@pytest.fixture
def warehouse(spark, tmp_path):
    feed = {
        "2026-01-03 00:00": 9.0,
        "2026-01-03 12:00:00.001": 6.0,
        "2026-01-05 12:00:00.001": 9.0,
    }
    history = {"2026-01-02 01:00": 9.0, "2026-01-03 00:00": 3.0}
    return make_warehouse(
        spark,
        tmp_path,
        universe=[asset("a"), asset("never stored")],
        daily_markets=[stored("a", "2026-01-01", 1.0), stored("a", "2026-01-06", None)],
        chart_payloads=[
            response("a", "retry", "2026-01-08", chart({"2026-01-02 01:00": 2})),
            response("a", "daily", "2026-01-07", chart({"2026-01-02 01:00": 9})),
            response("a", "daily", "2026-01-09", "made up: not JSON"),
        ],
        price_history=[
            asset("a", timestamp_utc=at(t), current_price=p) for t, p in history.items()
        ],
        price_samples=[
            {"id": "a", "timestamp_ms": ms(t), "price": p} for t, p in feed.items()
        ],
        retry_queue=[
            queued("a", f"2026-01-0{day_of_month}") for day_of_month in (2, 5, 5, 6)
        ],
    )


def repair(warehouse):
    return repair_gaps(warehouse, day("2026-01-06"), at("2026-01-09"))


def test_repair_uses_nearest_sample_within_12_hours_and_is_idempotent(warehouse):
    assert records(
        repair(warehouse), "date", "source", "current_price", RETURNS[0]
    ) == [
        (day("2026-01-02"), "payload", 2, 100),
        (day("2026-01-03"), "history", 3, 50),
        (day("2026-01-04"), "feed", 6, 100),
        (day("2026-01-05"), None, None, None),
    ]
    assert records(repair(warehouse), "date", "source") == [(day("2026-01-05"), None)]
    assert [
        price for _, price in records(warehouse.daily.read(), "date", "current_price")
    ] == [1, 2, 3, 6, None]


def test_rerun_after_interruption_dequeues_only_filled_keys(warehouse):
    with stopping("append", "daily_markets", after=True):
        repair(warehouse)
    repair(warehouse)
    assert records(warehouse.queue.read(), "row_id") == [(2,), (3,), (4,)]
    assert warehouse.daily.read().count() == 5
