"""Boundary-value tests for column expressions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from daymark.functions import numbers, text, times
from daymark.operators.queue import lookback_days
from tests.builders import at, day, ms, records


@pytest.fixture
def check(spark):
    def assert_cases(function, cases):
        columns = (
            function(F.lit(value)).alias(f"c{n}") for n, value in enumerate(cases)
        )
        assert dict(zip(cases, records(spark.range(1).select(*columns))[0])) == cases

    return assert_cases


def test_non_finite_numbers_become_null(check):
    non_finite = {math.nan: None, math.inf: None, -math.inf: None}
    check(numbers.finite, {**non_finite, -1.0: -1.0, 0.0: 0.0})
    check(numbers.positive, {**non_finite, -1.0: None, 0.0: None, 5e-324: 5e-324})


def test_pct_change_is_null_for_zero_or_null_base(check):
    check(
        lambda base: numbers.pct_change(F.lit(3.0), base),
        {2.0: 50.0, 0.0: None, None: None},
    )


def test_dates_roll_over_at_utc_midnight_and_windows_at_noon(check):
    check(
        times.date_of_ms,
        {-1: day("1969-12-31"), ms("2026-01-02") - 1: day("2026-01-01")},
    )
    noon = ms("2026-01-01 12:00")
    check(times.nearest_date, {noon - 1: day("2026-01-01"), noon: day("2026-01-02")})
    check(
        times.dates_within_half_day,
        {noon: [day("2026-01-01"), day("2026-01-02")], noon + 1: [day("2026-01-02")]},
    )


def test_timestamps_are_formatted_in_utc_with_microsecond_precision(check):
    timestamps = [
        at("2026-01-15 00:10:03.7005"),
        at("2025-03-09 05:30"),
        at("1969-12-31 23:59:59.9"),
    ]
    check(
        times.iso_stamp,
        {ts: ts.isoformat(timespec="microseconds") for ts in timestamps},
    )


def test_naive_timestamp_is_treated_as_utc(spark):
    timestamp = times.timestamp_literal(dt.datetime(2026, 1, 15, 12))
    assert records(spark.range(1).select(timestamp)) == [(at("2026-01-15 12:00"),)]


def test_lookback_is_clamped_between_2_and_90_days(check):
    cases = {
        day("2026-02-01"): 2,
        day("2026-01-12"): 5,
        day("2025-01-01"): 90,
        None: None,
    }
    check(lambda oldest_date: lookback_days(oldest_date, day("2026-01-15")), cases)


def test_field_parsers_require_a_full_match(check):
    late_evening = "2026-01-05T23:30:00-05:00"
    invalid_dates = dict.fromkeys(
        ["2026-02-30", "2026-1-5", "2026-01-05\n", "2026-01-05 soon"]
    )
    check(text.parse_date, {late_evening: day("2026-01-05"), **invalid_dates})
    check(
        text.parse_stamp,
        {late_evening: at("2026-01-06 04:30"), "2026-01-05T23:30:00": None},
    )
    check(
        text.parse_number,
        {"-.5e1": -5.0, "1d": None, " 1": None, "0x1p3": None, "1e999": None},
    )
    check(text.parse_integer, {"3.0": 3, "-3": -3, "3.5": None, "1e2": None})


def test_parse_json_rejects_malformed_input_and_schema_mismatches(check):
    # These payloads are synthetic and intentionally invalid.
    invalid_bodies = [
        '[{"a":1}]]',
        '[{"a":1}]}',
        '[{"a":1}',
        '{"a":1}',
        '[{"a":"x"}]',
        "[{'a':1}]",
    ]
    cases = {
        ' [{"a":1,"b":2}]\n': [{"a": 1}],
        "[]": [],
        **dict.fromkeys(invalid_bodies),
    }
    check(lambda body: text.parse_json(body, "ARRAY<STRUCT<a: INT>>"), cases)
