"""UTC date arithmetic that uses epoch values to stay independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from daymark.functions.columns import as_column

HOUR_MS = 3_600_000
HALF_DAY_MS = 12 * HOUR_MS
DAY_MS = 24 * HOUR_MS
# Just inside Spark's timestamp range: about 285,000 years on either side of the epoch.
_MAX_EPOCH_MS = 9 * 10**15

# Dates read from data use NumPy's datetime64, since Python dates are limited to the year 9999.
Day = dt.date | np.datetime64
Days = Collection[Day]


def utc_instant(day: dt.date, time: dt.time = dt.time()) -> dt.datetime:
    """Combine ``day`` and ``time`` into a timezone-aware UTC datetime."""
    return dt.datetime.combine(day, time, dt.timezone.utc)


def date_range(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + dt.timedelta(days=n)
        for n in range((end_date - start_date).days + 1)
    ]


def month_starts(days: Days) -> list[np.datetime64]:
    """Return the first day of each distinct month in ``days``."""
    return [
        np.datetime64(month, "D") for month in {np.datetime64(day, "M") for day in days}
    ]


def epoch_day(day: Day) -> int:
    """Return the number of days since 1970-01-01."""
    return int(np.datetime64(day, "D").astype(np.int64))


def clamp_epoch_ms(epoch_ms: Column | str) -> Column:
    """Clamp epoch milliseconds to a range Spark timestamps support. The input must not be null."""
    return F.greatest(F.least(epoch_ms, F.lit(_MAX_EPOCH_MS)), F.lit(-_MAX_EPOCH_MS))


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Build a timestamp literal. A naive datetime is treated as UTC, not local time."""
    return F.lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)
    )


def midnight_ms(date: Column | str) -> Column:
    """Return 00:00 UTC on the given date as epoch milliseconds."""
    return F.unix_date(date).cast("long") * DAY_MS


def date_of_ms(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(epoch_ms) / DAY_MS).cast("int"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_of_ms(F.unix_millis(instant))


def nearest_date(epoch_ms: Column | str) -> Column:
    """Return the date of the nearest UTC midnight. Noon rounds up to the next day."""
    return date_of_ms(as_column(epoch_ms) + HALF_DAY_MS)


def dates_within_half_day(epoch_ms: Column | str) -> Column:
    """Return the dates whose midnight is at most 12 hours away: two at noon, otherwise one."""
    epoch_ms = as_column(epoch_ms)
    return F.array_distinct(F.array(nearest_date(epoch_ms - 1), nearest_date(epoch_ms)))


def midnight_distance(epoch_ms: Column | str, date: Column | str) -> Column:
    """Return the absolute difference in milliseconds from 00:00 UTC on ``date``."""
    return F.abs(as_column(epoch_ms) - midnight_ms(date))


def in_date_range(instant: Column | str, start_date: Day, end_date: Day) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range. Supports predicate pushdown."""
    day_bounds = epoch_day(start_date), epoch_day(end_date) + 1
    start, end = (
        F.expr(f"timestamp_millis({bound * DAY_MS}L)") for bound in day_bounds
    )
    return (as_column(instant) >= start) & (as_column(instant) < end)


def in_dates(column: str, days: Days) -> Column:
    """Check whether a date column is in ``days``. Unlike ``isin``, it is built in one JVM call."""
    dates_sql = ", ".join(
        f"date_from_unix_date({day})" for day in sorted(map(epoch_day, days))
    )
    return F.expr(f"{column} IN ({dates_sql})" if days else "false")


def iso_stamp(instant: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, e.g. ``2026-01-15T00:10:03.700500+00:00``."""
    micros = F.pmod(F.unix_micros(instant), F.lit(DAY_MS * 1000))
    seconds = F.floor(micros / 1_000_000)
    time_parts = [F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60]
    return F.concat(
        utc_date(instant).cast("string"),
        F.lit("T"),
        F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in time_parts)),
        F.lit("."),
        F.lpad((micros % 1_000_000).cast("string"), 6, "0"),
        F.lit("+00:00"),
    )
