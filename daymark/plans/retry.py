"""The retry job: fill queued days from later responses.

Each retry strategy returns *outcomes*: one row per queue key with its queue columns, whether it
was already ``resolved``, the ``sample`` that fills it, and otherwise the ``failure`` and the
number of ``failed_tries``. ``last_run_utc`` is the timestamp of the fill or the last attempt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, quoted
from daymark.functions.times import (
    HALF_DAY_MS,
    dates_within_half_day,
    midnight_distance,
    midnight_ms,
    timestamp_literal,
)
from daymark.operators import queue
from daymark.operators.dedupe import first_per_key
from daymark.schemas import IDENTITY, KEY
from daymark.sources import charts, series

NO_NEARBY_SAMPLE_ERROR = "no sample lies near enough to midnight"

_OUTCOME_COLUMNS = [
    "resolved",
    "sample",
    "failure",
    "failed_tries",
    "last_run_utc",
    "payload_id",
]


def plan_requests(queued: DataFrame, daily: DataFrame, today: dt.date) -> DataFrame:
    """Plan one request per asset that covers all its pending dates, in FIFO order."""
    entry = F.struct("symbol", "name", "date", "first_seen_utc")
    assets = (
        queue.get_pending_keys(queued, daily)
        .groupBy("id")
        .agg(
            F.min_by(entry, F.struct(*queue.fifo_order())).alias("head"),
            *alias_columns(pending_days=F.count("*"), oldest_date=F.min("date")),
        )
        .select("id", "head.*", "pending_days", "oldest_date")
    )
    return queue.with_queue_position(assets, "visit_order").select(
        *IDENTITY,
        "pending_days",
        "oldest_date",
        queue.lookback_days("oldest_date", today).alias("lookback_days"),
        "visit_order",
    )


def evaluate_single_run(
    keys: DataFrame,
    payloads: DataFrame,
    run_date: dt.date,
    run_ts: dt.datetime,
    tolerance: dt.timedelta | None = None,
) -> DataFrame:
    """Evaluate each key against its asset's latest retry response on ``run_date``.

    Without a ``tolerance``, the nearest sample is used at any distance, so a date before the
    response's range gets its oldest price. With one, dates with no sample within it stay queued.
    """
    attempts = _match_keys_to_responses(
        keys,
        charts.get_latest_responses(
            charts.filter_by_job(payloads, "retry", run_date), "id"
        ),
    )
    if tolerance is not None:
        exceeds_tolerance = F.col("sample.distance_ms") > tolerance / dt.timedelta(
            milliseconds=1
        )
        attempts = attempts.withColumns(
            {
                "sample": F.when(~exceeds_tolerance, F.col("sample")),
                "failure": F.when(exceeds_tolerance, NO_NEARBY_SAMPLE_ERROR).otherwise(
                    F.col("failure")
                ),
            }
        )
    return attempts.withColumns(
        {"failed_tries": F.lit(1), "last_run_utc": timestamp_literal(run_ts)}
    )


def evaluate_half_day_runs(keys: DataFrame, payloads: DataFrame) -> DataFrame:
    """Evaluate one run per 12-hour UTC window that has retry responses, in a single pass.

    Each run attempts the unfilled keys up to its own date and uses the window start as its
    timestamp. A usable response fills all of them, so later runs only fill later dates, and the
    returns match those from executing the runs sequentially.
    """
    fetched_ms = F.unix_millis("fetched_at")
    retries = charts.filter_by_job(payloads, "retry").withColumn(
        "run_ms", fetched_ms - F.pmod(fetched_ms, F.lit(HALF_DAY_MS))
    )
    # Safe to collect: there are at most two values per calendar day.
    run_starts = sorted(
        row.run_ms for row in retries.select("run_ms").distinct().collect()
    )
    all_runs = F.lit(run_starts).cast("ARRAY<BIGINT>")

    run_ms = F.col("run_ms")
    due_ms = midnight_ms("date")
    attempts = _match_keys_to_responses(
        keys, charts.get_latest_responses(retries, "id", "run_ms"), "run_ms"
    )
    attempts = attempts.withColumn("sample", F.when(run_ms >= due_ms, F.col("sample")))
    filled = F.isnotnull("sample")
    attempt_priority = [~filled, F.when(filled, run_ms).otherwise(-run_ms)]
    last_run_ms = F.array_max(all_runs)
    failed_runs = F.filter(
        all_runs, lambda start: (start >= due_ms) & (~filled | (start < run_ms))
    )
    outcome = {
        "failed_tries": F.size(failed_runs),
        "failure": F.when(filled | (run_ms == last_run_ms), F.col("failure")).otherwise(
            charts.NO_RESPONSE
        ),
        "last_run_utc": F.timestamp_millis(
            F.when(filled, run_ms).otherwise(last_run_ms)
        ),
    }
    return (
        first_per_key(attempts, KEY, attempt_priority)
        .withColumns(outcome)
        .drop("run_ms")
    )


def fill_from_first_covering_response(
    keys: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Fill each key from the first retry response with a sample within 12 hours of its midnight.

    A response that does not cover a key was not requested for it, so no failed attempt is counted.
    """
    samples = charts.decode(charts.filter_by_job(payloads, "retry")).select(
        "id", *charts.LANDING_ORDER, F.explode(series.first_samples()).alias("sample")
    )
    sample_ms = F.col("sample.timestamp_ms")
    candidates = samples.withColumn("date", F.explode(dates_within_half_day(sample_ms)))
    selected = first_per_key(
        candidates,
        KEY,
        [*charts.LANDING_ORDER, midnight_distance(sample_ms, "date"), sample_ms],
    )
    outcome = {
        "sample": F.when(~F.col("resolved"), F.col("sample")),
        "failure": F.lit(None).cast("string"),
        "failed_tries": F.lit(0),
    }
    fills = selected.withColumnRenamed("fetched_at", "last_run_utc")
    return keys.join(fills, KEY, "left").withColumns(outcome)


def _match_keys_to_responses(
    keys: DataFrame, responses: DataFrame, *keep: str
) -> DataFrame:
    """Return one row per key and response for its asset, or one failure row if there is none.

    Each asset's distinct keys, at most one per calendar day, are collected into an array before
    the join, so each response is parsed once regardless of how many days it fills.
    """
    entry = F.struct(*(quoted(name) for name in keys.columns if name != "id"))
    assets = keys.groupBy("id").agg(
        *alias_columns(entries=F.collect_list(entry), settled=F.bool_and("resolved"))
    )
    joined = charts.join_responses(assets, responses, ["id"])
    decoded = charts.decode(
        joined.withColumn("body", F.when(~F.col("settled"), F.col("body")))
    )

    def with_sample(entry: Column) -> Column:
        sample = F.when(~entry["resolved"], charts.nearest_sample(entry["date"]))
        return F.struct(*alias_columns(entry=entry, sample=sample))

    attempts = decoded.select(
        "id", *keep, "failure", F.inline(F.transform("entries", with_sample))
    )
    return attempts.select("id", "entry.*", "sample", "failure", *keep)


def remaining(outcomes: DataFrame) -> DataFrame:
    """Return the queue with stored and filled keys removed and failed attempts recorded."""
    unfilled = outcomes.filter("NOT resolved AND sample IS NULL")
    marked = queue.mark_failed(
        unfilled, "failure", F.col("last_run_utc"), F.col("failed_tries")
    )
    return marked.drop(*_OUTCOME_COLUMNS, "row_id")


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count the keys that are filled, dequeued, still queued, and still queued after failing."""
    return outcomes.selectExpr(
        "count(sample) AS filled",
        "count_if(resolved OR sample IS NOT NULL) AS removed",
        "count_if(NOT resolved AND sample IS NULL) AS remaining",
        "count_if(NOT resolved AND sample IS NULL AND failed_tries > 0) AS failed",
    )
