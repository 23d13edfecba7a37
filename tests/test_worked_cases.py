"""Tests that check query results on small tables against hand-calculated values."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from daymark.queries import catalog
from tests.builders import asset, at, day, ms, queued, records, stored, write_tables

HOUR_MS = 3_600_000


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, *columns, **tables):
        rows = records(
            catalog.get_queries()[query_name](spark, write_tables(tmp_path, **tables)),
            *columns,
        )
        return [
            tuple(pytest.approx(v, abs=1e-9) if type(v) is float else v for v in r)
            for r in rows
        ]

    return run_query


def january_date(number):
    return dt.date(2026, 1, 1) + dt.timedelta(days=number - 1)


def series(asset_id, prices, first=1, step=1, **overrides):
    """Build daily rows starting on day ``first`` of January 2026, skipping ``...`` prices."""
    dated_prices = (
        (str(january_date(first + n * step)), price) for n, price in enumerate(prices)
    )
    return [
        stored(asset_id, date, price, **overrides)
        for date, price in dated_prices
        if price is not ...
    ]


def sample(asset_id, time, price=1.0):
    return {
        "id": asset_id,
        "timestamp_ms": ms(time),
        "received_at": at(time),
        "price": price,
    }


def test_nearest_midnight_breaks_ties_by_earliest_timestamp_then_arrival_order(run):
    samples = [
        sample("a", "2026-01-10 01:00", 1.0),
        sample("a", "2026-01-09 23:00", 2.0),
        sample("a", "2026-01-09 23:00", 3.0),
        sample("a", "2026-01-12 00:00", math.nan),
    ]
    nearest_samples = run(
        "nearest_midnight", "date", "distance_ms", "price", price_samples=samples
    )
    assert len(nearest_samples) == 46
    assert nearest_samples[39:44] == [
        (january_date(9), 23 * HOUR_MS, 2),
        (january_date(10), HOUR_MS, 2),
        (january_date(11), 23 * HOUR_MS, 1),
        (january_date(12), 0, None),
        (january_date(13), 24 * HOUR_MS, None),
    ]


QUEUE = [
    queued("a", "2026-01-10", attempts=5, last_attempt_utc=None),
    queued("a", "2026-01-10", attempts=2),
    queued("a", "2026-01-10", attempts=3),
    queued("a", "2026-01-12", symbol="first", first_seen_utc=at("2026-01-02")),
    queued("b", "2025-06-01", first_seen_utc=None),
    queued("c", "2026-01-01"),
    queued("d", "2026-01-20"),
]
QUEUE_TABLES = {"retry_queue": QUEUE, "daily_markets": series("c", [None]) * 2}


def test_split_queue_deduplicates_orders_and_flags_resolved_entries(run):
    columns = "queue_position", "id", "row_id", "attempts", "copies", "resolved"
    assert run("split_queue", *columns, **QUEUE_TABLES) == [
        (1, "c", 6, 1, 1, True),
        (2, "a", 4, 1, 1, False),
        (3, "a", 3, 3, 3, False),
        (4, "d", 7, 1, 1, False),
        (5, "b", 5, 1, 1, False),
    ]


def test_retry_plan_has_one_request_per_asset_clamped_to_2_to_90_days(run):
    assert run("retry_plan", **QUEUE_TABLES) == [
        ("a", "first", "A", 2, january_date(10), 7, 1),
        ("b", "b", "B", 1, day("2025-06-01"), 90, 3),
        ("d", "d", "D", 1, january_date(20), 2, 2),
    ]


def test_market_index_is_weighted_by_previous_day_market_cap(run):
    daily = [
        *series("a", [100], market_cap=300.0),
        *series("a", [110, 110], first=2, market_cap=100.0),
        *series("b", [50, 40, 60], market_cap=100.0),
        *series("no cap", [1, 9, 1]),
    ]
    assert run("market_index", daily_markets=daily) == [
        (january_date(2), 2, 1, 1, (3 * 0.1 - 0.2) / 4, 102.5),
        (january_date(3), 2, 1, 0, 0.25, 128.125),
    ]


@pytest.mark.parametrize(
    ("prices", "phases"),
    [
        ([100, 100, 80], [("bull", 2, 2, 100, 100), ("bear", 3, 3, 80, 80)]),
        ([100, 100, 80.01], [("bull", 2, 3, 80.01, 100)]),
        ([100, 100, 50, 59.99], [("bull", 2, 2, 100, 100), ("bear", 3, 4, 50, 59.99)]),
        (
            [100, 100, 50, 60],
            [("bull", 2, 2, 100, 100), ("bear", 3, 3, 50, 50), ("bull", 4, 4, 60, 60)],
        ),
    ],
)
def test_reversal_of_exactly_20_percent_starts_new_phase(run, prices, phases):
    assert run("market_cycles", daily_markets=series("a", prices, market_cap=1.0)) == [
        (number, phase, january_date(start), january_date(end), low, high)
        for number, (phase, start, end, low, high) in enumerate(phases, start=1)
    ]


# Returns alternate between +100% and -50%, each 75 percentage points from their mean.
ALTERNATING_PRICES = [1, 2] * 40


def alternating_returns_stddev(num_returns):
    num_gains = (num_returns + 1) // 2
    num_losses = num_returns // 2
    return 150 * math.sqrt(num_gains * num_losses / num_returns / (num_returns - 1))


def test_only_volatile_asset_in_two_asset_market_has_beta_two(run):
    daily = (
        series("a", ALTERNATING_PRICES[:31])
        + series("peg", [1] * 31)
        + series("young", [1] * 30, first=50)
    )
    assert run("market_beta", daily_markets=daily) == [
        ("a", 30, 2, 1, 75 * math.sqrt(30 / 29)),
        ("peg", 30, 0, None, 0),
    ]


def test_rolling_volatility_requires_20_returns_and_gaps_reduce_window_count(run):
    daily = series("a", [*ALTERNATING_PRICES[:33], *[...] * 11, 1, 2])
    rows = run(
        "rolling_volatility",
        "date",
        "return_pct",
        "window_returns",
        "volatility",
        daily_markets=daily,
    )
    assert [rows[n] for n in (18, 19, 31, 32)] == [
        (january_date(20), 100, 19, None),
        (january_date(21), -50, 20, 75 * math.sqrt(20 / 19)),
        (january_date(33), -50, 30, 75 * math.sqrt(30 / 29)),
        (january_date(46), 100, 18, None),
    ]


def test_volatility_consistency_ranks_steady_first_and_excludes_flat_or_short_series(
    run,
):
    daily = [
        *series("steady", ALTERNATING_PRICES[:50]),
        *series("calming", ALTERNATING_PRICES[:10] + [2] * 40),
        *series("short", ALTERNATING_PRICES[:49]),
        *series("flat", [1] * 50),
    ]
    volatilities = [
        alternating_returns_stddev(min(num_returns, 30))
        for num_returns in range(20, 50)
    ]
    mean = sum(volatilities) / 30
    coeff_of_variation = (
        math.sqrt(sum((vol - mean) ** 2 for vol in volatilities) / 29) / mean
    )
    calming_row, steady_row = run("volatility_consistency", daily_markets=daily)
    assert (
        steady_row == ("steady", 30, mean, coeff_of_variation, 1)
        and calming_row[-1] == 2
    )


def test_max_drawdown_uses_first_peak_and_first_trough(run):
    daily = (
        series("a", [8, 8, 4, ..., 4, 8, 10, 7])
        + series("b", [5, 0, 4])
        + series("c", [1, 2])
    )
    assert run("max_drawdown", daily_markets=daily) == [
        ("a", 0.5, january_date(1), january_date(3), january_date(6)),
        ("b", 0.2, january_date(1), january_date(3), None),
        ("c", 0, None, None, None),
    ]


def test_momentum_reverses_for_alternating_prices_and_persists_in_uptrend(run):
    daily = series("seesaw", ALTERNATING_PRICES[:5]) + series(
        "rise", [1, 2, 4, 4], step=7
    )
    assert run("momentum_persistence", daily_markets=daily) == [
        ("rise", 7, 2, None, 1),
        ("seesaw", 1, 3, -1, 0),
    ]


# Closing prices for consecutive Mondays, starting January 5.
MONDAY_CLOSES = {
    "a": [10, 5, 10],
    "b": [10, 10, ...],
    "c": [10, 10, 11],
    "d": [10, 20, 30],
    "e": [10, 20, 10],
    "f": [10, 30, 30],
}
WEEKLY_ROWS = [
    row
    for name, closes in MONDAY_CLOSES.items()
    for row in series(name, closes, first=5, step=7)
]


def test_momentum_quintiles_assign_remainder_to_lowest_and_break_ties_by_id(run):
    assert run("momentum_quintiles", daily_markets=WEEKLY_ROWS)[:6] == [
        (january_date(12), 1, 2, -0.25, 1, 1),
        (january_date(12), 2, 1, 0, 1, 0.1),
        (january_date(12), 3, 1, 1, 1, 0.5),
        (january_date(12), 4, 1, 1, 1, -0.5),
        (january_date(12), 5, 1, 2, 1, 0),
        (january_date(19), 1, 1, -0.5, 0, None),
    ]


def test_momentum_portfolio_holds_top_quintile_rounded_up(run):
    assert run("momentum_portfolio_returns", daily_markets=WEEKLY_ROWS) == [
        (january_date(12), 2, 2, 0.25, 1.1 / 6, 1.25, 7.1 / 6),
        (january_date(19), 1, 1, 0, 0, 1.25, 7.1 / 6),
    ]


def test_missing_day_spans_count_queued_and_unreachable_days(run):
    daily = [
        stored("a", "2025-10-14", 1.0),
        *series("a", [None, ..., ..., 1, 1], first=10),
    ]
    queue_rows = [
        queued("a", date) for date in ("2026-01-11", "2026-01-11", "2026-01-13")
    ]
    assert run("missing_day_spans", daily_markets=daily, retry_queue=queue_rows) == [
        ("a", day("2025-10-15"), january_date(9), 87, 0, 2),
        ("a", january_date(11), january_date(12), 2, 1, 0),
        ("a", january_date(15), january_date(15), 1, 0, 0),
    ]


def test_suspect_prices_report_first_matching_reason(run):
    prices = [math.inf, 0, 4, 8, 4, 4, 4, 7.9, 4, 2, 4, ..., 99, 4]
    assert run(
        "suspect_prices",
        "date",
        "reason",
        "current_price",
        daily_markets=series("a", prices),
    ) == [
        (january_date(1), "missing", None),
        (january_date(2), "not_positive", 0),
        (january_date(4), "spike", 8),
        (january_date(7), "frozen", 4),
        (january_date(10), "spike", 2),
    ]


def test_intraday_bars_keep_first_duplicate_and_do_not_span_midnight(run):
    times = [
        "01 00:00",
        "01 00:30",
        "01 00:30",
        "01 05:00",
        "01 05:00",
        "01 23:59",
        "02 00:00",
    ]
    samples = [
        sample("a", f"2026-01-{time}", price)
        for time, price in zip(times, [2, 4, 9, 0, 9, 1, 7])
    ]
    assert run("intraday_volatility", price_samples=samples) == [
        ("a", january_date(1), 3, 2, 4, 1, 1, math.sqrt(5) * math.log(2)),
        ("a", january_date(2), 1, 7, 7, 7, 7, None),
    ]


def test_outage_is_open_ended_when_feed_never_resumes(run):
    times_by_asset = {
        "back": ["01 00:00", "01 02:00", "01 02:00", "03 02:00", "03 06:00"],
        "gone": ["01 00:00", "01 01:00"],
        "once": ["02 00:00"],
        "daily": ["01 06:00", "02 06:00"],
    }
    samples = [
        sample(asset_id, f"2026-01-{time}")
        for asset_id, times in times_by_asset.items()
        for time in times
    ]
    assert run("feed_outages", price_samples=samples) == [
        ("back", at("2026-01-01 02:00"), at("2026-01-03 02:00"), 48, 3),
        ("gone", at("2026-01-01 01:00"), None, 53, 1),
        ("once", at("2026-01-02 00:00"), None, 30, None),
    ]


def test_feed_misquotes_flag_decimal_shift_but_not_price_crash(run):
    quotes = [(10.0, 1000.0), (100.0, 1000.0), (10.0, 1000.0), (1.0, 100.0)]
    samples = [
        sample("a", f"2026-01-01 0{n}:00", price) | {"market_cap": market_cap}
        for n, (price, market_cap) in enumerate(quotes)
    ]
    assert run("feed_misquotes", price_samples=samples) == [
        ("a", ms("2026-01-01 01:00"), 100, 10)
    ]


def test_fixed_universe_outperforms_point_in_time_universe(run):
    daily = [
        *series("winner", [1]),
        *series("winner", [2, 3], first=2, market_cap=5.0),
        *series("loser", [4, 2], market_cap=9.0),
    ]
    assert run(
        "survivorship_bias", universe=[asset("winner")], daily_markets=daily
    ) == [
        (january_date(2), 0, 1, 1, 1, -0.5, 4),
        (january_date(3), 1, 1, 1, 0.5, 0.5, 4),
    ]
