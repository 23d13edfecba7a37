"""Queries that run each stream over all landed data and return its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daymark.operators.queue import with_resolved_flag
from daymark.schemas import KEY, MEASURES
from daymark.sources.warehouse import Warehouse
from daymark.streaming import responses, samples


def _run_stream(
    start_stream: Callable[[Warehouse], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
) -> Warehouse:
    warehouse = Warehouse.at(spark, data_dir).branch()
    start_stream(warehouse).awaitTermination()
    return warehouse


def stream_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows appended by the streaming daily job."""
    return (
        _run_stream(responses.daily_ingest, spark, data_dir)
        .daily.read_own()
        .drop("row_id")
    )


def stream_late_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued key's outcome and source payload from the streaming retry job."""
    warehouse = _run_stream(responses.late_fill, spark, data_dir)
    base_warehouse = Warehouse.at(spark, data_dir)
    keys = with_resolved_flag(
        base_warehouse.queue.read(), base_warehouse.daily.read()
    ).select(*KEY, "resolved")
    outcome = (
        F.when(F.col("resolved"), "already_have")
        .when(F.isnotnull("payload_id"), "filled")
        .otherwise("queued")
    )
    backfilled = warehouse.table(responses.DAILY_WITH_LINEAGE).read_own()
    joined = keys.join(backfilled, KEY, "left")
    return joined.select(*KEY, outcome.alias("outcome"), "payload_id", *MEASURES)


def stream_queue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed (asset, date) keys that no response has resolved."""
    warehouse = _run_stream(responses.open_failures, spark, data_dir)
    return warehouse.table(responses.OPEN_FAILURES).read(missing_ok=True)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and failures per job and five-minute window."""
    warehouse = _run_stream(responses.fetch_health, spark, data_dir)
    return warehouse.table(responses.FETCH_HEALTH).read(missing_ok=True)


def stream_sample_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sample feed by asset and timestamp."""
    warehouse = _run_stream(samples.deduplicate, spark, data_dir)
    return warehouse.table(samples.SAMPLES).read(missing_ok=True)


def stream_midnight_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's midnight sample per noon-to-noon window, including the latest windows."""
    return samples.read_snapshots(
        _run_stream(samples.midnight_snapshots, spark, data_dir)
    )


def stream_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midnight prices and returns maintained incrementally from the feed."""
    return samples.read_live_prices(_run_stream(samples.live_prices, spark, data_dir))
