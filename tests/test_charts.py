"""Tests for joining a chart response's price, market cap and volume series on timestamp."""

from __future__ import annotations

import itertools
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daymark.jobs import intake
from daymark.sources import charts, listing, series
from tests.builders import at, chart, day, make_df, records, response, make_warehouse

PAIRS = st.lists(
    st.tuples(st.integers(-3, 3), st.none() | st.integers(0, 99)), max_size=7
)


def make_responses_df(spark, response_series):
    bodies = (json.dumps(dict(zip(charts.SERIES, lists))) for lists in response_series)
    return make_df(
        spark,
        "chart_payloads",
        (response("a", "daily", "1970-01-01", b) for b in bodies),
    )


def combinations(lists):
    matched = [
        (*p, c[1], v[1])
        for p, c, v in itertools.product(*lists)
        if p[0] == c[0] == v[0]
    ]
    return sorted(matched, key=lambda sample: sample[0])


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.tuples(PAIRS, PAIRS, PAIRS), min_size=30, max_size=40))
def test_aligned_samples_match_ordered_inner_join_on_timestamp(spark, response_series):
    responses_df = make_responses_df(spark, response_series)
    expected = dict(enumerate(map(combinations, response_series), start=1))
    assert records(
        series.extract_aligned_samples(responses_df).drop("id", "timestamp_utc")
    ) == [
        (payload_id, sample_no, *sample)
        for payload_id, samples in expected.items()
        for sample_no, sample in enumerate(samples)
    ]

    nearest = charts.nearest_sample(F.lit(day("1970-01-01"))).dropFields("distance_ms")
    actual_df = charts.decode(responses_df).select(
        "payload_id", series.sample_count(), nearest
    )
    assert sorted(actual_df.collect()) == [
        (
            payload_id,
            len(samples),
            min(samples, key=lambda sample: abs(sample[0]), default=None),
        )
        for payload_id, samples in expected.items()
    ]


def test_counts_heavily_duplicated_timestamp_without_materializing_samples(spark):
    decoded_df = charts.decode(
        make_responses_df(spark, [[[(0, n) for n in range(2000)]] * 3])
    )
    assert records(series.profile_responses(decoded_df), "samples") == [(2000**3,)]
    assert decoded_df.select(F.inline(series.first_samples())).collect() == [
        (0, 0, 0, 0, 0, 1999)
    ]


def test_streams_millions_of_samples_for_one_timestamp_in_order(spark):
    pairs = [(-1, 0), *((0, n) for n in range(400)), (1, 0)]
    samples_df = series.extract_aligned_samples(make_responses_df(spark, [[pairs] * 3]))
    index_expr = "1 + 160000 * price + 400 * market_cap + total_volume"
    expected = f"CASE timestamp_ms WHEN -1 THEN 0 WHEN 0 THEN {index_expr} ELSE {400**3 + 1} END"
    assert samples_df.selectExpr(
        "count(*)", f"every(sample_no = {expected})"
    ).first() == (400**3 + 2, True)


def test_trailing_content_and_non_numeric_values_invalidate_body(spark):
    # Synthetic bodies, each deliberately malformed.
    suffixes = [
        ',"x":1',
        ',"x":null',
        ',"ended":true} junk',
        "}}",
        '},"entries":{"x":null',
        " []",
    ]
    valid_body = chart({"2026-01-01": 7})
    values = ['"NaN"', '"Infinity"', '"-INF"', '"7"', '""', "NaN", "true"]
    bodies = [valid_body + suffix for suffix in suffixes] + [
        valid_body.replace(" 7]", f" {v}]") for v in values
    ]
    responses = [
        response("a", "daily", "2026-01-01", body)
        for body in [f" {valid_body}\n", *bodies]
    ]
    decoded_df = charts.decode(make_df(spark, "chart_payloads", responses))
    assert records(decoded_df.filter("verdict != 'bad_body'"), "payload_id") == [(1,)]
    pages_df = make_df(
        spark,
        "listing_pages",
        [{"body": '[{"id":"a"}]' + suffix} for suffix in ["", *suffixes]],
    )
    assert records(listing.decode(pages_df).filter("sound"), "page_id") == [(1,)]


def test_double_overflow_parses_as_null(spark):
    body = chart({"2026-01-01": 7}).replace(" 7]", " 1e999]")
    responses_df = make_df(
        spark, "chart_payloads", [response("a", "daily", "2026-01-01", body)]
    )
    assert records(
        series.extract_aligned_samples(responses_df), "price", "market_cap"
    ) == [(None, 1000)]


def test_invalid_responses_and_pages_are_quarantined_unmodified(spark, tmp_path):
    # The bodies and errors are synthetic.
    responses = [
        response("a", "daily", "2026-01-01", chart({"2026-01-01": 1})),
        response("a", "daily", "2026-01-01", chart({})),
        response("a", "daily", "2026-01-01", "<html>"),
        response("a", "daily", "2026-01-01", chart({}), error="timeout"),
    ]
    bodies = [
        '[{"id": "a"}, {}]',
        '{"id": "b"}',
        '[{"id": "c"}, 7]',
        '[{"id": "d"}, null]',
        "[]",
    ]
    pages = [
        {"fetched_at": at("2026-01-01"), "page_no": 1, "body": body} for body in bodies
    ]
    warehouse = make_warehouse(
        spark, tmp_path, chart_payloads=responses, listing_pages=pages
    )

    verdicts = records(intake.validate_payloads(warehouse), "payload_id", "verdict")
    assert verdicts == [
        (1, "ok"),
        (2, "no_samples"),
        (3, "bad_body"),
        (4, "fetch_error"),
    ]
    assert records(warehouse.output("rejected_payloads").read_whole()) == [
        (3, "a", "bad_body", None, "<html>"),
        (4, "a", "fetch_error", "timeout", chart({})),
    ]
    assert records(intake.validate_listing(warehouse), "id") == [("a",)]
    rejected = records(
        warehouse.output("rejected_pages").read_whole(), "page_id", "body"
    )
    assert rejected == list(enumerate(bodies, start=1))[1:4]
