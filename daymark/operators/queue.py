"""State transitions for the retry queue, which tracks the days that could not be loaded yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import as_column, alias_columns
from daymark.functions.statistics import clamp
from daymark.operators.dedupe import flag_keys, last_per_key, exclude_keys
from daymark.operators.distribution import prefilter_by_keys
from daymark.operators.ranking import number_rows
from daymark.schemas import IDENTITY, KEY

# A retry requests the days since the oldest gap plus a margin, clamped to the range for which the
# provider still returns intraday samples.
LOOKBACK_MARGIN_DAYS = 2
MIN_LOOKBACK_DAYS = 2
MAX_LOOKBACK_DAYS = 90


def get_latest_attempts(queue: DataFrame, copies: str | None = None) -> DataFrame:
    """Return each key's latest attempt. Ties go to the last write; unattempted rows rank lowest."""
    return last_per_key(queue, KEY, ["last_attempt_utc", "row_id"], copies)


def with_resolved_flag(
    queue: DataFrame,
    daily: DataFrame,
    copies: str | None = None,
    size: int | None = None,
) -> DataFrame:
    """Return each key's latest attempt, flagged ``resolved`` if the key is in the daily table.

    The queue is counted unless its ``size`` is given.
    """
    stored = prefilter_by_keys(daily, queue, KEY, size)
    return flag_keys(get_latest_attempts(queue, copies), stored, KEY, "resolved")


def get_pending_keys(queue: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the latest attempt for each key missing from the daily table, regardless of status."""
    return exclude_keys(
        get_latest_attempts(queue), prefilter_by_keys(daily, queue, KEY), KEY
    )


def fifo_order() -> list[Column]:
    """Return the FIFO sort columns: oldest ``first_seen_utc`` first, nulls last."""
    return [
        F.isnull("first_seen_utc"),
        F.col("first_seen_utc"),
        F.col("date"),
        F.col("id"),
    ]


def with_queue_position(
    keys: DataFrame, position_col: str = "queue_position"
) -> DataFrame:
    """Number distinct queue keys from 1 in :func:`fifo_order`."""
    return number_rows(keys, [], fifo_order(), position_col)


def lookback_days(oldest_date: Column | str, today: dt.date) -> Column:
    """Return the days of history to request for ``oldest_date``, within the lookback limits."""
    required_days = F.datediff(F.lit(today), oldest_date) + LOOKBACK_MARGIN_DAYS
    return clamp(required_days, MIN_LOOKBACK_DAYS, MAX_LOOKBACK_DAYS)


def build_queue_entries(
    keys: DataFrame, attempts: int, error: Column | str, stamp: Column | str
) -> DataFrame:
    """Build queue rows for assets and dates first detected as missing at ``stamp``."""
    state_cols = alias_columns(
        status=F.lit("queued"),
        attempts=F.lit(attempts),
        last_error=error,
        first_seen_utc=stamp,
        last_attempt_utc=stamp,
    )
    return keys.select(*IDENTITY, "date", *state_cols)


def fill_first_seen(queue: DataFrame, stamp: Column) -> DataFrame:
    """Fill null ``first_seen_utc`` values with ``stamp``."""
    return queue.withColumn("first_seen_utc", F.coalesce("first_seen_utc", stamp))


def merge(queue: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert new entries into the queue, preserving any extra columns.

    The entire row with the latest attempt is kept, and ties go to the incoming row. Re-enqueuing
    a key therefore resets its attempt count, and the merge is idempotent.
    """
    flagged = incoming.withColumn("_incoming", F.lit(True))
    combined = queue.unionByName(flagged, allowMissingColumns=True)
    merged = last_per_key(combined, KEY, ["last_attempt_utc", "_incoming", "row_id"])
    return merged.drop("_incoming", "row_id")


def mark_failed(
    queue: DataFrame, error: Column | str, stamp: Column, new_attempts: Column | int = 1
) -> DataFrame:
    """Record ``new_attempts`` more failed attempts on each row. There is no retry limit."""
    updates = {
        "status": F.lit("error"),
        "attempts": F.coalesce("attempts", F.lit(0)) + new_attempts,
        "last_error": as_column(error),
        "last_attempt_utc": stamp,
    }
    was_attempted = F.lit(new_attempts) > 0
    return queue.withColumns(
        {
            name: F.when(was_attempted, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
