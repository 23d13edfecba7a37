"""Parse and validate landed chart responses.

A response body is a JSON object with three lists of ``[epoch milliseconds, value]`` pairs. A
response is well-formed (``sound``) if the request succeeded and the body matches that schema
exactly. A *sample* is a price, market cap and volume with the same timestamp, and a response is
*usable* if it has at least one.

All parsing is done per row, so it needs no shuffle and a bad response cannot affect any other.
For jobs that need full time series, see :mod:`daymark.sources.series`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import flat_map, bind_once, alias_columns
from daymark.functions.numbers import finite
from daymark.functions.text import parse_json
from daymark.functions.times import dates_within_half_day, midnight_ms, in_date_range
from daymark.operators.dedupe import last_per_key
from daymark.operators.distribution import with_computed

# Maps each list in a response to the measure it holds.
SERIES = {
    "prices": "price",
    "market_caps": "market_cap",
    "total_volumes": "total_volume",
}
LANDING_ORDER = ["fetched_at", "payload_id"]

NO_RESPONSE = "no response has landed"
BAD_BODY = "the response is not a chart"
NO_SAMPLES = "the response has no samples"

_CHART = "STRUCT<" + ", ".join(f"{name}: ARRAY<ARRAY<DOUBLE>>" for name in SERIES) + ">"
SAME_TIMES = "prices_times = market_caps_times AND prices_times = total_volumes_times"
# Timestamps are parsed as doubles, which represent every integer below this limit exactly. The
# limit itself is the sentinel timestamp for a malformed pair.
_MALFORMED = 2**53


def filter_by_job(
    payloads: DataFrame, job: str, day: dt.date | None = None
) -> DataFrame:
    """Return the responses requested by ``job``, optionally limited to one UTC day."""
    job_payloads = payloads.filter(F.col("job") == job)
    return (
        job_payloads.filter(in_date_range("fetched_at", day, day))
        if day
        else job_payloads
    )


def get_latest_responses(payloads: DataFrame, *key: str) -> DataFrame:
    """Return the latest response for each key, whether or not it is usable."""
    return last_per_key(
        payloads.select(*key, *LANDING_ORDER, "body", "error"), key, LANDING_ORDER
    )


def join_responses(
    requests: DataFrame, responses: DataFrame, key: list[str]
) -> DataFrame:
    """Left-join responses that were just deduplicated by ``key`` and are already sorted by it.

    The optimizer underestimates the size of compressed bodies. A broadcast join would leave all
    parsing to the few tasks that scan ``requests``, so a sort-merge join is hinted instead.
    """
    return requests.join(responses.hint("merge"), key, "left")


def decode(payloads: DataFrame) -> DataFrame:
    """Parse and validate each response from its ``payload_id``, ``body`` and ``error``.

    Adds ``sound``, ``verdict`` and ``failure`` (the reason a response is unusable, otherwise
    null). A null ``payload_id``, as produced by an outer join, indicates a missing response.
    Also adds the parsed ``chart``, each list's timestamps as ``<list>_times``, and ``sample_times``
    (the distinct timestamps common to all three lists, or null unless ``sound`` is true).
    """
    parsed = with_computed(
        payloads, chart=F.when(F.isnull("error"), parse_json(F.col("body"), _CHART))
    )
    with_times = with_computed(
        parsed, **{f"{name}_times": _times(name) for name in SERIES}
    )
    is_well_formed = " AND ".join(
        f"NOT array_contains({name}_times, {_MALFORMED})" for name in SERIES
    )
    common_times = f"""IF({SAME_TIMES}, array_distinct(prices_times), array_intersect(
        array_intersect(prices_times, market_caps_times), total_volumes_times))"""
    matched = with_computed(
        with_times, sample_times=F.expr(f"IF({is_well_formed}, {common_times}, NULL)")
    )
    return matched.selectExpr(
        "*",
        "sample_times IS NOT NULL AS sound",
        """CASE WHEN error IS NOT NULL THEN 'fetch_error'
                WHEN sample_times IS NULL THEN 'bad_body'
                WHEN size(sample_times) = 0 THEN 'no_samples'
                ELSE 'ok' END AS verdict""",
        f"""CASE WHEN payload_id IS NULL THEN '{NO_RESPONSE}'
                 WHEN error IS NOT NULL THEN error
                 WHEN sample_times IS NULL THEN '{BAD_BODY}'
                 WHEN size(sample_times) = 0 THEN '{NO_SAMPLES}' END AS failure""",
    )


def _times(series: str) -> Column:
    """Extract the timestamps of one series, using ``_MALFORMED`` for invalid pairs."""
    return F.expr(f"""transform(chart.{series}, pair -> IF(
                size(pair) = 2 AND pair[0] = rint(pair[0]) AND abs(pair[0]) < {_MALFORMED},
                CAST(pair[0] AS BIGINT), {_MALFORMED}))""")


def nearest_sample(date: Column | str) -> Column:
    """Return a decoded response's sample nearest to 00:00 UTC on ``date``, or null if unusable.

    The struct holds ``timestamp_ms``, ``distance_ms`` and the three measures. Ties are broken by
    earliest timestamp, then by first occurrence.
    """

    def find_nearest(midnight: Column) -> Column:
        candidates = F.transform(
            "sample_times",
            lambda t: F.struct(*alias_columns(distance=F.abs(t - midnight), time=t)),
        )
        return F.array_min(candidates)

    def build_sample(nearest: Column) -> Column:
        def get_first_value(series: str) -> Column:
            position = F.array_position(f"{series}_times", nearest["time"]).cast("int")
            return finite(F.element_at(f"chart.{series}", position)[1])

        measures = {
            measure: get_first_value(series) for series, measure in SERIES.items()
        }
        sample = alias_columns(
            timestamp_ms=nearest["time"], distance_ms=nearest["distance"], **measures
        )
        return F.when(nearest.isNotNull(), F.struct(*sample))

    return bind_once(bind_once(midnight_ms(date), find_nearest), build_sample)


def covered_dates() -> Column:
    """Return the dates whose midnight is at most 12 hours from a sample in a decoded response."""
    return F.array_distinct(flat_map("sample_times", dates_within_half_day))


def explode_raw_pairs(payloads: DataFrame) -> DataFrame:
    """Explode well-formed responses into one row per raw pair, including unmatched timestamps."""
    stack_args = ", ".join(f"'{series}', chart.{series}" for series in SERIES)
    return (
        decode(payloads)
        .filter("sound")
        .selectExpr(
            "payload_id", "id", f"stack({len(SERIES)}, {stack_args}) AS (series, pairs)"
        )
        .selectExpr(
            "payload_id", "id", "series", "posexplode(pairs) AS (pair_no, pair)"
        )
        .withColumn("timestamp_ms", F.expr("bigint(pair[0])"))
        .withColumn("value", finite(F.expr("pair[1]")))
        .drop("pair")
    )
