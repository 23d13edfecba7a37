"""Streaming daily ingestion, retry and failure monitoring jobs over incoming responses."""

from __future__ import annotations

import dataclasses
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daymark.functions.columns import sql
from daymark.functions.times import Days, utc_date
from daymark.operators import queue
from daymark.operators.calendar import (
    recompute_dependent_returns,
    count_rows_per_date,
    shift_dates,
)
from daymark.operators.dedupe import last_per_key
from daymark.operators.distribution import can_broadcast, prefilter_by_keys
from daymark.plans import daily as daily_plan
from daymark.plans import retry as retry_plan
from daymark.plans.rows import daily_rows, build_filled_rows
from daymark.schemas import (
    DAILY_MARKETS,
    DATE,
    DOUBLE,
    HORIZONS,
    INSTANT,
    INT,
    KEY,
    LONG,
    TEXT,
    TableSchema,
)
from daymark.session import checkpoint
from daymark.sources import charts
from daymark.sources.tables import Table
from daymark.sources.warehouse import Warehouse
from daymark.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

# The daily schema plus a lineage column identifying the source response of each streamed row.
DAILY_WITH_LINEAGE = dataclasses.replace(
    DAILY_MARKETS, types=dict(DAILY_MARKETS.types, payload_id=LONG)
)
OPEN_FAILURES = TableSchema(
    "open_failures",
    dict(
        id=TEXT,
        date=DATE,
        failures=LONG,
        first_seen_utc=INSTANT,
        last_attempt_utc=INSTANT,
        last_http_status=INT,
    ),
)
FETCH_HEALTH = TableSchema(
    "fetch_health",
    dict(
        window_start=INSTANT,
        job=TEXT,
        requests=LONG,
        fetch_errors=LONG,
        rate_limited=LONG,
        unusable_bodies=LONG,
        failure_rate=DOUBLE,
    ),
)
HEALTH_WINDOW = "5 minutes"


def _read_response_stream(
    warehouse: Warehouse, pace: TriggerConfig, *jobs: str
) -> DataFrame:
    """Read the response stream, filtered to ``jobs`` if any are given."""
    payloads = pace.read(warehouse.payloads)
    return payloads.filter(F.col("job").isin(*jobs)) if jobs else payloads


def _repartition_payloads(payloads: DataFrame) -> DataFrame:
    """Repartition to parallelize parsing, since a micro-batch contains only a few files."""
    return payloads.repartition("payload_id")


def daily_ingest(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that appends a tracked asset's daily row once a valid response arrives.

    A failed second pass queues the date for retry, and a later success dequeues it. Assets absent
    from a batch are not treated as failed. Batches are idempotent: the stored tables are the only
    state, and rows are timestamped with their response's fetch time.
    """
    stream = _read_response_stream(warehouse, pace, "daily")
    return start(warehouse, "daily_ingest", stream, partial(ingest, warehouse), pace)


def ingest(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Apply one batch of daily responses to the daily table and then to the retry queue.

    Only responses for tracked keys that are missing or queued are shuffled and parsed.
    """
    warehouse = warehouse.for_one_job()
    payloads = payloads.withColumn("date", utc_date("fetched_at"))
    assets = warehouse.tracked_assets()
    if not (date_counts := count_rows_per_date(payloads)):
        return
    row_count = sum(date_counts.values())
    daily_df = warehouse.daily_around(date_counts)
    queue_df = warehouse.queue.read_whole(missing_ok=True)
    open_keys = checkpoint(
        daily_plan.get_open_keys(assets, payloads, daily_df, queue_df, row_count)
    )
    responses = daily_plan.get_first_responses(
        _repartition_payloads(prefilter_by_keys(payloads, open_keys, KEY, row_count))
    )
    outcomes = checkpoint(responses.join(open_keys, KEY))

    needs_queue_update = (
        "IF(sample IS NULL, second_error IS NOT NULL AND NOT stored, queued)"
    )
    insert_count, queue_update_count = outcomes.selectExpr(
        "count_if(sample IS NOT NULL AND NOT stored)", f"count_if({needs_queue_update})"
    ).first()
    missing_df = outcomes.filter("NOT stored")
    if insert_count:
        _append_outcomes(
            warehouse,
            missing_df,
            prefilter_by_keys(daily_df, missing_df, ["id"], row_count),
            date_counts,
            row_count,
        )
    if queue_update_count:
        failures = daily_plan.build_failure_entries(missing_df)
        failed_keys = (
            F.broadcast(failures.select(*KEY))
            if can_broadcast(queue_update_count)
            else failures
        )
        queue_entries = queue.merge(
            queue_df.join(failed_keys, KEY, "left_semi"), failures
        )
        warehouse.queue.change(
            outcomes.filter(needs_queue_update).select(*KEY), queue_entries
        )


def _append_outcomes(
    warehouse: Warehouse,
    outcomes: DataFrame,
    daily_df: DataFrame,
    dates: Days,
    max_rows: int,
) -> None:
    """Append daily rows for checkpointed ``outcomes`` on ``dates``.

    ``max_rows`` is an upper bound on the number of outcomes. Previously streamed rows whose returns
    depend on a new row are replaced in the same write, so the returns match a single-batch run.
    """
    table = warehouse.daily
    new_rows = daily_rows(outcomes, daily_df, "payload_id")
    if table.exists() and "payload_id" in table.check().names:
        later_rows = prefilter_by_keys(
            table.read_whole(shift_dates(dates, HORIZONS)), outcomes, ["id"], max_rows
        )
        streamed_rows = last_per_key(later_rows, KEY, ["row_id"]).filter(
            "payload_id IS NOT NULL"
        )
        recomputed_rows = checkpoint(
            recompute_dependent_returns(
                streamed_rows.drop("row_id"), build_filled_rows(outcomes)
            )
        )
        if not recomputed_rows.isEmpty():
            combined_rows = new_rows.unionByName(
                recomputed_rows, allowMissingColumns=True
            )
            table.append(combined_rows, replacing=recomputed_rows.select(*KEY))
            return
    table.append(new_rows)


def late_fill(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that fills queued dates as retry responses covering them arrive.

    No watermark is used: the retry queue tracks the pending dates, regardless of age.
    """
    stream = _read_response_stream(warehouse, pace, "retry")
    return start(warehouse, "late_fill", stream, partial(fill, warehouse), pace)


def fill(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Apply one batch of retry responses to the daily table and then to the retry queue."""
    warehouse = warehouse.for_one_job()
    queue_df = warehouse.queue.read_whole(missing_ok=True)
    if not (date_counts := count_rows_per_date(queue_df)):
        return
    warehouse.daily.check()
    row_count = sum(date_counts.values())
    daily_df = prefilter_by_keys(
        warehouse.daily_around(date_counts), queue_df, ["id"], row_count
    )
    queued_keys = queue.with_resolved_flag(queue_df, daily_df, "_copies", row_count)
    retry_payloads = prefilter_by_keys(
        charts.filter_by_job(payloads, "retry"), queue_df, ["id"], row_count
    )
    outcomes = checkpoint(
        retry_plan.fill_from_first_covering_response(
            queued_keys, _repartition_payloads(retry_payloads)
        )
    )

    needs_queue_update = "resolved OR sample IS NOT NULL OR _copies > 1"
    insert_count, queue_update_count = outcomes.selectExpr(
        "count(sample)", f"count_if({needs_queue_update})"
    ).first()
    if insert_count:
        _append_outcomes(
            warehouse,
            outcomes.filter("sample IS NOT NULL"),
            daily_df,
            date_counts,
            insert_count,
        )
    if queue_update_count:
        queue_updates = outcomes.filter(needs_queue_update).drop("_copies")
        warehouse.queue.change(
            queue_updates.select(*KEY), retry_plan.remaining(queue_updates)
        )


def ingest_and_fill(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that runs :func:`ingest` and then :func:`fill` on each micro-batch.

    Both write to the same tables, so they cannot run as concurrent streams.
    """

    def process_batch(payloads: DataFrame) -> None:
        ingest(warehouse, charts.filter_by_job(payloads, "daily"))
        fill(warehouse, payloads)

    stream = _read_response_stream(warehouse, pace, "daily", "retry")
    return start(warehouse, "ingest_and_fill", stream, process_batch, pace)


def open_failures(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that tracks failed (asset, date) keys not covered by a successful response.

    Closed keys remain in the state store, one small row each, so that a failure arriving after a
    success cannot reopen them.
    """
    daily_dates = F.when(F.col("job") == "daily", F.array(utc_date("fetched_at")))
    events = charts.decode(
        _repartition_payloads(_read_response_stream(warehouse, pace, "daily", "retry"))
    ).select(
        "id",
        "failure",
        "http_status",
        *charts.LANDING_ORDER,
        F.explode(daily_dates.otherwise(charts.covered_dates())).alias("date"),
    )
    failure_stats = events.groupBy(*KEY).agg(
        *sql(
            closed="bool_or(failure IS NULL)",
            failures="count(*)",
            first_seen_utc="min(fetched_at)",
            last_attempt_utc="max(fetched_at)",
            last_http_status="max_by(http_status, struct(fetched_at, payload_id))",
        )
    )
    write_batch = partial(
        _upsert_totals, warehouse.table(OPEN_FAILURES), key=KEY, keep="NOT closed"
    )
    return start(warehouse, "open_failures", failure_stats, write_batch, pace)


def fetch_health(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that counts requests and failures per job and five-minute fetch-time window.

    No watermark is used because late responses must be counted. State grows by 288 rows per job
    per day.
    """
    counts = (
        charts.decode(_repartition_payloads(_read_response_stream(warehouse, pace)))
        .groupBy(F.window("fetched_at", HEALTH_WINDOW), "job")
        .agg(
            *sql(
                requests="count(*)",
                fetch_errors="count(error)",
                rate_limited="count_if(error IS NOT NULL AND http_status = 429)",
                unusable_bodies="count(failure) - count(error)",
                failure_rate="count(failure) / count(*)",
            )
        )
        .withColumn("window_start", F.col("window.start"))
    )
    write_batch = partial(
        _upsert_totals, warehouse.table(FETCH_HEALTH), key=["window_start", "job"]
    )
    return start(warehouse, "fetch_health", counts, write_batch, pace)


def _upsert_totals(
    table: Table, changed: DataFrame, key: list[str], keep: str = "true"
) -> None:
    """Upsert changed aggregates by ``key``, deleting those that fail the ``keep`` predicate.

    The values are totals rather than deltas, so the write is idempotent.
    """
    table = table.for_one_job()
    changed = checkpoint(changed)
    if not (table.exists() and changed.isEmpty()):
        table.change(
            changed.select(*key), changed.filter(keep).select(*table.layout.columns)
        )
