"""The daily update: one midnight row for each tracked asset, in up to two passes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, sql, explode_variants
from daymark.functions.times import in_date_range, timestamp_literal, utc_date
from daymark.operators import queue
from daymark.operators.dedupe import exclude_keys
from daymark.operators.distribution import prefilter_by_keys
from daymark.schemas import IDENTITY, KEY
from daymark.sources import charts

RunTimestamps = Mapping[dt.date, dt.datetime]


def targets(assets: DataFrame, runs: RunTimestamps) -> DataFrame:
    """Return one row per asset and run date, with the run timestamp as ``last_run_utc``."""
    days = F.array(
        *(
            F.struct(F.lit(day), timestamp_literal(run_ts))
            for day, run_ts in runs.items()
        )
    )
    typed_days = days.cast("ARRAY<STRUCT<date: DATE, last_run_utc: TIMESTAMP>>")
    return assets.select(*IDENTITY, F.inline(typed_days))


def outcomes(
    assets: DataFrame, payloads: DataFrame, daily: DataFrame, runs: RunTimestamps
) -> DataFrame:
    """Compute the update outcome for each asset and run date.

    Keys that are already ``stored`` are skipped. Other keys use the day's latest first-pass
    response, falling back to the latest second-pass one. ``sample`` is the midnight sample of the
    pass that succeeded; ``first_error`` and ``second_error`` are set for the passes that failed.
    Responses are deduplicated before parsing, since parsing dominates the cost.
    """
    responses = charts.filter_by_job(payloads, "daily")
    if runs:
        responses = responses.filter(in_date_range("fetched_at", min(runs), max(runs)))
        daily = daily.filter(F.col("date").between(min(runs), max(runs)))
    # Union and aggregate the target keys, stored keys and responses to match them in one shuffle.
    target = F.struct("symbol", "name", "last_run_utc").alias("target")
    keys = (
        responses.withColumn("date", utc_date("fetched_at"))
        .unionByName(
            targets(assets, runs).select(*KEY, target), allowMissingColumns=True
        )
        .unionByName(daily.selectExpr(*KEY, "true AS stored"), allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            *sql(target="max(target)", stored="count(stored) > 0"),
            *alias_columns(
                first=_latest_response_for_pass(1), second=_latest_response_for_pass(2)
            ),
        )
        .filter("target IS NOT NULL")
        .select(*KEY, "target.*", "stored", "first", "second")
    )
    keys = _parse_attempt(keys, "first", needed=~F.col("stored"))
    keys = _parse_attempt(keys, "second", needed=F.isnotnull("first_error"))
    return keys.withColumn("sample", F.coalesce("first", "second")).drop(
        "first", "second"
    )


def _latest_response_for_pass(pass_no: int) -> Column:
    landing_order = F.when(F.col("pass_no") == pass_no, F.struct(*charts.LANDING_ORDER))
    return F.max_by(F.struct("payload_id", "body", "error"), landing_order)


def _parse_attempt(keys: DataFrame, response_col: str, needed: Column) -> DataFrame:
    """Replace a response column with its midnight sample and add a column for any error."""
    other_cols = [name for name in keys.columns if name != response_col]
    masked = keys.withColumn(response_col, F.when(needed, F.col(response_col)))
    return charts.decode(masked.select(*other_cols, f"{response_col}.*")).select(
        *other_cols,
        charts.nearest_sample("date").alias(response_col),
        F.when(needed, F.col("failure")).alias(f"{response_col}_error"),
    )


def get_open_keys(
    assets: DataFrame,
    payloads: DataFrame,
    daily: DataFrame,
    queued: DataFrame,
    payload_count: int,
) -> DataFrame:
    """Return the tracked keys in ``payloads`` that are still ``queued`` or not yet ``stored``."""
    requested = payloads.selectExpr(*KEY, "'asked' AS state")
    existing = daily.selectExpr(*KEY, "'stored' AS state").union(
        queued.selectExpr(*KEY, "'queued'")
    )
    flags = {
        state: f"bool_or(state = '{state}')" for state in ("asked", "stored", "queued")
    }
    keys = (
        requested.union(prefilter_by_keys(existing, requested, KEY, payload_count))
        .groupBy(*KEY)
        .agg(*sql(**flags))
    )
    return keys.filter("asked AND (queued OR NOT stored)").join(
        assets.select(*IDENTITY), "id"
    )


def get_first_responses(payloads: DataFrame) -> DataFrame:
    """Aggregate a batch of daily responses to one outcome per asset and ``date``.

    A stream cannot wait for the latest response, so ``sample`` and ``payload_id`` come from the
    first usable response of either pass. ``second_error`` comes from the last failed second pass.
    ``last_run_utc`` is the fetch time of the usable response, falling back to that of the failure.
    """
    attempts = charts.decode(payloads).select(
        *KEY,
        "pass_no",
        "fetched_at",
        "failure",
        *alias_columns(
            landing=F.struct(*charts.LANDING_ORDER),
            sample=charts.nearest_sample("date"),
        ),
    )
    usable = "FILTER (WHERE failure IS NULL)"
    second_failed = "FILTER (WHERE failure IS NOT NULL AND pass_no = 2)"
    return attempts.groupBy(*KEY).agg(
        *sql(
            sample=f"min_by(sample, landing) {usable}",
            payload_id=f"min_by(landing.payload_id, landing) {usable}",
            second_error=f"max_by(failure, landing) {second_failed}",
            last_run_utc=f"coalesce(min(fetched_at) {usable}, max(fetched_at) {second_failed})",
        )
    )


def attempt_log(outcomes: DataFrame) -> DataFrame:
    """Return one log row per key and attempted pass, or a single row if already stored."""

    def build_entry(status: Column, error_col: str) -> dict[str, Column]:
        written = F.isnull(error_col) & ~F.col("stored")
        return {
            "status": status,
            "rows": written.cast("long"),
            "error": F.nvl(error_col, F.lit("")),
        }

    first_status = F.expr("""CASE WHEN stored THEN 'already_have'
                WHEN first_error IS NULL THEN 'ok'
                ELSE 'error_first_pass' END""")
    second_status = F.expr(
        """CASE WHEN second_error IS NOT NULL THEN 'error_second_pass'
                WHEN first_error IS NOT NULL THEN 'ok_second_pass' END"""
    )
    passes = explode_variants(
        [
            build_entry(first_status, "first_error"),
            build_entry(second_status, "second_error"),
        ]
    )
    return outcomes.select(*IDENTITY, passes, "date", "last_run_utc").filter(
        "status IS NOT NULL"
    )


def health(outcomes: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Count the outcomes per run date. A run is ``healthy`` if at least one asset has a row."""
    conditions = {
        "assets": "id IS NOT NULL",
        "already_have": "stored",
        "ok_first_pass": "NOT stored AND first_error IS NULL",
        "failed_first_pass": "first_error IS NOT NULL",
        "ok_second_pass": "first_error IS NOT NULL AND second_error IS NULL",
        "queued": "second_error IS NOT NULL",
    }
    # Placeholder rows keep every run date in the result even if the universe is empty.
    run_dates = F.explode(F.lit(list(days)).cast("ARRAY<DATE>")).alias("date")
    placeholders = outcomes.sparkSession.range(1, numPartitions=1).select(run_dates)
    return (
        outcomes.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(F.col("date").alias("run_date"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .withColumn("healthy", F.col("assets") > F.col("queued"))
    )


def build_failure_entries(outcomes: DataFrame) -> DataFrame:
    """Build retry queue entries for the keys that failed both passes."""
    failed = outcomes.filter("sample IS NULL AND second_error IS NOT NULL")
    return queue.build_queue_entries(
        failed, attempts=1, error="second_error", stamp="last_run_utc"
    )


def build_missed_day_entries(
    assets: DataFrame,
    daily: DataFrame,
    queued: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    run_ts: dt.datetime,
) -> DataFrame:
    """Build retry queue entries for expected keys that are neither stored nor queued.

    A run enqueues only its own failures, so days without a run would otherwise never be queued.
    """
    days = F.sequence(F.lit(start_date), F.lit(end_date), F.expr("INTERVAL 1 DAY"))
    expected = assets.select(*IDENTITY, F.explode(days).alias("date"))
    existing = daily.select(*KEY).union(queued.select(*KEY))
    missed = exclude_keys(
        expected, existing.filter(F.col("date").between(start_date, end_date)), KEY
    )
    return queue.build_queue_entries(
        missed, attempts=0, error=F.lit(""), stamp=timestamp_literal(run_ts)
    )
