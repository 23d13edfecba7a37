"""Streaming jobs over the price sample feed, which may contain late, duplicate or revised records.

Out-of-range timestamps are retained and dated at the nearest bound of Spark's supported range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daymark.functions.numbers import finite, finite_columns
from daymark.functions.times import (
    HALF_DAY_MS,
    HOUR_MS,
    midnight_distance,
    midnight_ms,
    nearest_date,
    timestamp_literal,
    utc_date,
    clamp_epoch_ms,
)
from daymark.operators import midnight
from daymark.operators.calendar import (
    value_at_day_offset,
    count_rows_per_date,
    shift_dates,
    with_base_dates,
    with_returns,
)
from daymark.operators.dedupe import first_per_key, last_per_key
from daymark.operators.distribution import prefilter_by_keys
from daymark.schemas import (
    DATE,
    DOUBLE,
    HORIZONS,
    INSTANT,
    KEY,
    LONG,
    RETURNS,
    SAMPLE_MEASURES,
    TEXT,
    TableSchema,
    columns_of_type,
)
from daymark.session import checkpoint
from daymark.sources.tables import Table
from daymark.sources.warehouse import Warehouse
from daymark.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

SAMPLES = TableSchema(
    "samples",
    dict(
        id=TEXT,
        timestamp_ms=LONG,
        timestamp_utc=INSTANT,
        sample_id=LONG,
        **columns_of_type(DOUBLE, SAMPLE_MEASURES),
        received_at=INSTANT,
    ),
    dated_by="timestamp_utc",
)
SNAPSHOTS = TableSchema(
    "midnight_snapshots",
    dict(
        id=TEXT,
        date=DATE,
        timestamp_ms=LONG,
        distance_ms=LONG,
        **columns_of_type(DOUBLE, SAMPLE_MEASURES),
        sample_id=LONG,
    ),
    dated_by="date",
)
LIVE_PRICES = TableSchema(
    "live_prices",
    dict(
        row_id=LONG,
        id=TEXT,
        date=DATE,
        current_price=DOUBLE,
        **columns_of_type(DOUBLE, RETURNS),
        timestamp_ms=LONG,
        sample_id=LONG,
    ),
    dated_by="date",
)

# Allowed lateness for samples after a noon-to-noon window ends.
GRACE_MS = HOUR_MS


def deduplicate(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that deduplicates samples by asset and timestamp, keeping the first delivery.

    Duplicates can arrive arbitrarily late, so a state store would have to retain every key
    indefinitely. The target table already holds those keys, so each batch is checked against the
    stored rows for the dates it covers.
    """
    table = warehouse.table(SAMPLES)
    feed = pace.read(warehouse.feed)
    return start(
        warehouse,
        "samples",
        feed,
        lambda batch_df: store_new_samples(table, batch_df),
        pace,
    )


def store_new_samples(table: Table, feed: DataFrame) -> None:
    """Append the first delivery of each (asset, timestamp) key not already in the table."""
    key = ["id", "timestamp_ms"]
    agg_exprs = [
        F.min_by(name, "sample_id").alias(name)
        for name in feed.columns
        if name not in key
    ]
    deduplicated_df = (
        feed.groupBy(*key)
        .agg(*agg_exprs)
        .withColumns(finite_columns(*SAMPLE_MEASURES))
        .withColumn("timestamp_utc", F.timestamp_millis(clamp_epoch_ms("timestamp_ms")))
        .withColumn("date", utc_date("timestamp_utc"))
    )
    _append_new_rows(
        table,
        deduplicated_df,
        key,
        lambda incoming_df, existing_df: incoming_df.join(
            existing_df, key, "left_anti"
        ),
    )


def _append_new_rows(
    table: Table,
    df: DataFrame,
    key: list[str],
    select_new_rows: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Append the rows that ``select_new_rows`` returns, or all of ``df`` if the table is new.

    The callback receives the incoming rows and the existing rows prefiltered by ``key``. Only the
    dates present in ``df`` are read.
    """
    table = table.for_one_job()
    if table.exists():
        df = checkpoint(df)
        if not (date_counts := count_rows_per_date(df)):
            return
        df = select_new_rows(
            df,
            prefilter_by_keys(
                table.read(date_counts), df, key, sum(date_counts.values())
            ),
        )
    table.append(df.select(*table.layout.columns))


def midnight_snapshots(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that keeps each asset's sample nearest to midnight per noon-to-noon window.

    A window closes one hour after it ends, measured by ``received_at``. Only samples received after
    that cutoff are dropped as late. Processing time is irrelevant because the table is the only
    state. Each closer sample is written immediately, and :func:`read_snapshots` distinguishes
    closed windows from open ones.
    """
    write_batch = partial(store_better_picks, warehouse.table(SNAPSHOTS))
    return start(
        warehouse, "midnight_picks", pace.read(warehouse.feed), write_batch, pace
    )


def store_better_picks(table: Table, feed: DataFrame) -> None:
    """Append each window's on-time sample nearest to midnight if it outranks all stored ones."""
    on_time_df = (
        feed.withColumn("date", nearest_date(clamp_epoch_ms("timestamp_ms")))
        .filter(F.col("received_at") <= _snapshot_cutoff_time())
        .withColumns(finite_columns(*SAMPLE_MEASURES))
    )

    def select_closer_samples(
        incoming_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        combined_df = incoming_df.withColumn("new", F.lit(True)).unionByName(
            existing_df.withColumn("new", F.lit(False))
        )
        order_by = ["distance_ms", "timestamp_ms", "sample_id", "new"]
        return first_per_key(combined_df, KEY, order_by).filter("new")

    candidates = midnight.nearest_per_date(on_time_df.drop("received_at"), "sample_id")
    _append_new_rows(table, candidates, KEY, select_closer_samples)


def _snapshot_cutoff_time() -> Column:
    return F.timestamp_millis(midnight_ms("date") + HALF_DAY_MS + GRACE_MS)


def read_snapshots(
    warehouse: Warehouse, closed_by: dt.datetime | None = None
) -> DataFrame:
    """Return one sample per asset and date, optionally only those final before ``closed_by``."""
    snapshots = warehouse.table(SNAPSHOTS).read(missing_ok=True)
    if closed_by:
        snapshots = snapshots.filter(
            _snapshot_cutoff_time() < timestamp_literal(closed_by)
        )
    return midnight.nearest_per_date(snapshots, "sample_id").drop("sample_id")


def live_prices(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates midnight prices and their returns, with no lateness limit."""
    table = warehouse.table(LIVE_PRICES)
    feed = pace.read(warehouse.feed)
    return start(
        warehouse,
        "live_prices",
        feed,
        lambda batch_df: upsert_prices(table, batch_df),
        pace,
    )


def upsert_prices(table: Table, feed: DataFrame) -> None:
    """Append new row versions for prices with a closer sample and for their dependent returns.

    Only the dates needed for those returns are read, and no data is rewritten. A replayed batch
    changes no prices and so appends no rows.
    """
    samples = feed.select(
        "id",
        "timestamp_ms",
        "sample_id",
        nearest_date(clamp_epoch_ms("timestamp_ms")).alias("date"),
        finite("price").alias("current_price"),
    )
    incoming_df = checkpoint(
        midnight.nearest_per_date(samples, "sample_id").select(*samples.columns)
    )
    table = table.for_one_job()
    date_counts = count_rows_per_date(incoming_df)
    related_df = table.read(
        with_base_dates(shift_dates(date_counts, [0, *HORIZONS])), missing_ok=True
    )
    existing_df = prefilter_by_keys(
        related_df, incoming_df, ["id"], sum(date_counts.values())
    ).select(*samples.columns)

    combined_df = existing_df.withColumn("new", F.lit(False)).union(
        incoming_df.withColumn("new", F.lit(True))
    )
    order_by = [
        midnight_distance("timestamp_ms", "date"),
        "timestamp_ms",
        "sample_id",
        "new",
    ]
    is_affected = F.greatest(
        "new", *(value_at_day_offset("new", -days) for days in HORIZONS)
    )
    prices = with_returns(first_per_key(combined_df, KEY, order_by)).withColumn(
        "affected", is_affected
    )
    table.append(prices.filter("affected").drop("new", "affected"))


def read_live_prices(warehouse: Warehouse) -> DataFrame:
    """Return the latest price and returns for each asset and date."""
    prices = warehouse.table(LIVE_PRICES).read(missing_ok=True)
    return last_per_key(prices.drop("timestamp_ms", "sample_id"), KEY, ["row_id"]).drop(
        "row_id"
    )


def compact(warehouse: Warehouse) -> None:
    """Compact each sample stream's table into a single batch, dropping superseded rows.

    Every micro-batch adds a directory, so run this periodically with the streams stopped. They can
    then resume from their existing checkpoints.
    """
    compactions = (
        (SAMPLES, lambda df: df),
        (SNAPSHOTS, lambda df: midnight.nearest_per_date(df, "sample_id")),
        (LIVE_PRICES, lambda df: last_per_key(df, KEY, ["row_id"])),
    )
    for schema, select_current_rows in compactions:
        if (table := warehouse.table(schema)).exists():
            table.replace(select_current_rows(table.read()))
