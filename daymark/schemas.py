"""Schema definitions for every table that the jobs read or write."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, INSTANT = DateType(), TimestampType()

KEY = ["id", "date"]
IDENTITY = ["id", "symbol", "name"]
MEASURES = ["current_price", "market_cap", "total_volume"]
SAMPLE_MEASURES = ["price", "market_cap", "total_volume"]
FROZEN_RANK = "rank_on_2025_12_01"

# Maps each return horizon in days to the column that holds its percentage return.
RETURN_COLUMNS = {
    1: "price_change_percentage_24h_in_currency",
    7: "price_change_percentage_7d_in_currency",
    30: "price_change_percentage_30d_in_currency",
}
HORIZONS = tuple(RETURN_COLUMNS)
RETURNS = list(RETURN_COLUMNS.values())


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


@dataclass(frozen=True)
class TableSchema:
    """A table's column ``types``, constraints and partitioning.

    ``required`` columns must exist in the stored files. Any other missing column is filled from
    ``defaults``, or with null. If ``dated_by`` names a date or timestamp column, the table is
    partitioned by that column's UTC month.
    """

    name: str
    types: Mapping[str, DataType] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(*column) for column in self.types.items()])

    def require(self, columns: Iterable[str]) -> None:
        """Raise :class:`MissingColumnsError` if any required column is not in ``columns``."""
        columns = set(columns)
        missing = [name for name in self.required if name not in columns]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(missing)}"
            )


def columns_of_type(data_type: DataType, names: Iterable[str]) -> dict[str, DataType]:
    """Map each column name to ``data_type``."""
    return dict.fromkeys(names, data_type)


LISTING_PAGES = TableSchema(
    "listing_pages",
    dict(page_id=LONG, fetched_at=INSTANT, page_no=INT, body=TEXT, error=TEXT),
)
CHART_PAYLOADS = TableSchema(
    "chart_payloads",
    dict(
        payload_id=LONG,
        id=TEXT,
        job=TEXT,
        pass_no=INT,
        fetched_at=INSTANT,
        http_status=INT,
        body=TEXT,
        error=TEXT,
    ),
)
PRICE_SAMPLES = TableSchema(
    "price_samples",
    dict(
        sample_id=LONG,
        id=TEXT,
        timestamp_ms=LONG,
        **columns_of_type(DOUBLE, SAMPLE_MEASURES),
        received_at=INSTANT,
    ),
)
CSV_FILES = TableSchema(
    "csv_files",
    dict(file_id=LONG, kind=TEXT, file_name=TEXT, landed_at=INSTANT, body=TEXT),
)

UNIVERSE = TableSchema(
    "universe",
    columns_of_type(TEXT, IDENTITY) | {FROZEN_RANK: INT},
    required=(*IDENTITY, FROZEN_RANK),
)
PRICE_HISTORY = TableSchema(
    "price_history",
    dict(
        row_id=LONG,
        **columns_of_type(TEXT, IDENTITY),
        market_cap_rank=INT,
        timestamp_utc=INSTANT,
        **columns_of_type(DOUBLE, MEASURES + RETURNS),
        timestamp_ms=LONG,
    ),
    required=("id", "timestamp_utc"),
)
DAILY_MARKETS = TableSchema(
    "daily_markets",
    dict(
        row_id=LONG,
        **columns_of_type(TEXT, IDENTITY),
        date=DATE,
        **columns_of_type(DOUBLE, MEASURES + RETURNS),
        last_run_utc=INSTANT,
    ),
    required=("row_id", "id", "date", "current_price"),
    dated_by="date",
)
RETRY_QUEUE = TableSchema(
    "retry_queue",
    dict(
        row_id=LONG,
        **columns_of_type(TEXT, IDENTITY),
        date=DATE,
        status=TEXT,
        attempts=INT,
        last_error=TEXT,
        first_seen_utc=INSTANT,
        last_attempt_utc=INSTANT,
    ),
    required=("id", "date"),
    defaults={"status": "queued", "attempts": 0, "last_error": ""},
)

# The columns that jobs write. The table itself generates row_id, which records write order.
HISTORY_COLUMNS = PRICE_HISTORY.columns[1:]
DAILY_COLUMNS = DAILY_MARKETS.columns[1:]
QUEUE_COLUMNS = RETRY_QUEUE.columns[1:]
