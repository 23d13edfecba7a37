"""Builders for small test tables. All assets, prices and responses are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from daymark import Warehouse, schemas
from daymark.sources.warehouse import CURATED_SCHEMAS, LANDING_SCHEMAS

SCHEMAS_BY_TABLE = {schema.name: schema for schema in LANDING_SCHEMAS + CURATED_SCHEMAS}
USER_ADDED_COLUMNS = {"price_history": ["note"]}


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def at(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def ms(text: str) -> int:
    return (at(text) - at("1970-01-01")) // dt.timedelta(milliseconds=1)


def chart(prices: Mapping[str, float | None]) -> str:
    """Build a response body from prices keyed by timestamp, with a fixed market cap and volume."""
    return json.dumps(
        {
            "prices": [[ms(timestamp), price] for timestamp, price in prices.items()],
            "market_caps": [[ms(timestamp), 1000] for timestamp in prices],
            "total_volumes": [[ms(timestamp), 10] for timestamp in prices],
        }
    )


def asset(name: str, **overrides) -> dict:
    return {"id": name, "symbol": name[:3], "name": name.title(), **overrides}


def response(
    name: str, job: str, fetch_time: str, body: str | None = None, **overrides
) -> dict:
    return {
        "id": name,
        "job": job,
        "pass_no": 1,
        "fetched_at": at(fetch_time),
        "body": body,
        **overrides,
    }


def stored(name: str, date: str, price: float | None, **overrides) -> dict:
    return asset(name, date=day(date), current_price=price, **overrides)


def queued(name: str, date: str, **overrides) -> dict:
    defaults = {"status": "queued", "attempts": 1, "first_seen_utc": at(date)}
    return asset(
        name, date=day(date), **{**defaults, "last_attempt_utc": at(date), **overrides}
    )


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table using the named table's schema.

    Omitted columns are null, and a numeric key auto-increments from 1. As in a newly migrated
    deployment, the return columns are absent unless a row sets them.
    """
    rows, schema = list(rows), to_arrow_schema(SCHEMAS_BY_TABLE[table_name].schema)
    input_columns = {name for row in rows for name in row}.union(
        USER_ADDED_COLUMNS.get(table_name, [])
    )
    fields = [
        f for f in schema if f.name in input_columns or f.name not in schemas.RETURNS
    ]
    fields += [
        pa.field(name, pa.string())
        for name in sorted(input_columns - set(schema.names))
    ]
    numbered_rows = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, pa.schema(fields))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(base_dir: Path, **tables: Iterable[Mapping]) -> str:
    base_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), base_dir / f"{table_name}.parquet"
        )
    return str(base_dir)


def write_shuffled_tables(base_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Like :func:`write_tables`, but with each table's rows shuffled across several files."""
    for table_name, rows in tables.items():
        table = make_arrow_table(table_name, rows)
        table_dir = base_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        shuffled_indices = np.random.default_rng(0).permutation(len(table))
        for part_number, indices in enumerate(np.array_split(shuffled_indices, 5)):
            pq.write_table(
                table.take(indices), table_dir / f"part-{part_number}.parquet"
            )
    return str(base_dir)


def make_warehouse(
    spark: SparkSession, base_dir: Path, **tables: Iterable[Mapping]
) -> Warehouse:
    """Create a writable warehouse containing only the given tables."""
    return Warehouse.at(spark, write_tables(base_dir / "given", **tables)).clone(
        str(base_dir / "live")
    )


def records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, with UTC times and nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    tuples = zip(*(column.to_pylist() for column in table))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def list_files_recursively(directory: str | Path) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}
