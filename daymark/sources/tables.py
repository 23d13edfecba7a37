"""Parquet tables with a declared read schema and atomic writes."""

from __future__ import annotations

import copy
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from daymark.functions.columns import quoted
from daymark.functions.times import (
    Days,
    in_dates,
    month_starts,
    in_date_range,
    utc_date,
)
from daymark.schemas import DATE, TableSchema
from daymark.sources.files import Folder
from daymark.sources.snapshots import (
    SUCCESS_MARKER_OPTIONS,
    Snapshots,
    replaced_keys_path,
)

# An upsert first compacts the table into one batch once it has this many batches.
COMPACT_AFTER = 32

_LINK = "_SOURCE"
_MONTH = "month"
_WRITERS_PER_DAY = 8


@dataclass
class _TableState:
    """Point-in-time table state. Includes the linked ``source`` until the table is first replaced."""

    plain: bool
    writes: Snapshots | None = None
    source: Table | None = None
    schema: StructType | None = None

    @property
    def exists(self) -> bool:
        return self.plain or bool(self.writes.batches or self.source)


class Table:
    """A table at ``path``: either read-only plain Parquet or a table managed by this class.

    Managed tables follow the convention in :mod:`daymark.sources.snapshots`. If the schema has a
    ``row_id``, rows written without one are assigned IDs that increase with each write.
    Column defaults apply to all rows that were stored or written without that column.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableSchema | None = None
    ):
        self.spark = spark
        self.layout = layout or TableSchema("table")
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._remembers = False
        self._remembered: _TableState | None = None
        self._schemas_through: dict[str, list[StructField]] = {}

    def for_one_job(self) -> Table:
        """Return a copy that caches its file listing between writes. Assumes no other writer."""
        table = copy.copy(self)
        table._remembers, table._remembered = True, None
        return table

    def exists(self) -> bool:
        return self._list().exists

    def read(self, days: Days | None = None, missing_ok: bool = False) -> DataFrame:
        """Read the declared columns, optionally filtered to the given ``days``."""
        return self._read(self._list(required=not missing_ok), self.layout.schema, days)

    def read_whole(
        self, days: Days | None = None, missing_ok: bool = False
    ) -> DataFrame:
        """Like :meth:`read`, but include any undeclared columns found in the files."""
        state = self._list(required=not missing_ok)
        stored_schema = self._checked(state) if state.exists else []
        extra_columns = [
            column for column in stored_schema if column.name not in self.layout.columns
        ]
        return self._read(
            state, StructType([*self.layout.schema, *extra_columns]), days
        )

    def read_own(self) -> DataFrame:
        """Read the declared columns, excluding rows from the linked source table."""
        return self._read(
            _TableState(False, Snapshots(self._folder)), self.layout.schema
        )

    def read_stream(self, **options: object) -> DataFrame:
        """Stream the declared columns from a plain Parquet landing folder, oldest file first."""
        if self._folder.has(_LINK):
            return self._linked().read_stream(**options)
        reader = self.spark.readStream.schema(self.layout.schema).options(**options)
        # The file stream source requires a directory or glob, so express a single file as a glob.
        parent, slash, name = self.path.rpartition("/")
        return reader.parquet(
            f"{parent}{slash}{{{name}}}" if self._folder.is_file() else self.path
        )

    def check(self) -> StructType:
        """Return the stored schema, raising if the table or a required column is missing."""
        return self._checked(self._list(required=True))

    def link(self, source: Table) -> None:
        """Initialize this table as a zero-copy link to ``source``. Writes never modify the source."""
        if self._folder.is_file() or self._folder.has("*"):
            raise FileExistsError(f"{self.path} is in use")
        self._folder.write_text(_LINK, source._folder.qualified())
        self._remembered = None

    def append(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Append rows and return them as stored. Existing files are not modified.

        The same commit logically deletes existing rows that match ``replacing`` on all its columns.
        """
        state = self._list_to_write()
        batch_path = state.writes.next_batch()
        first_row_id = self._last_row_id(state) + 1 if self._needs_row_ids(rows) else 0
        if replacing is not None and state.exists:
            replacing.write.parquet(replaced_keys_path(batch_path))
        return self._write(rows, batch_path, first_row_id)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be read from it, and return them as stored."""
        return self._write(rows, self._list_to_write().writes.next_snapshot(), 0)

    def change(self, keys: DataFrame, rows: DataFrame) -> None:
        """Upsert ``rows``, deleting all existing rows that match ``keys``. Compacts periodically."""
        state = self._list()
        if not state.plain and len(state.writes.batches) >= COMPACT_AFTER:
            self.replace(self.read_whole())
        self.append(rows, replacing=keys)

    def _list(self, required: bool = False) -> _TableState:
        state = self._remembered or self._look()
        if self._remembers:
            self._remembered = state
        if required and not state.exists:
            raise FileNotFoundError(f"no {self.layout.name} at {self.path}")
        return state

    def _look(self) -> _TableState:
        folder = self._folder
        if (
            folder.is_file()
            or not folder.has(f"{{snapshot=*,{_LINK}}}")
            and folder.has("[!_.]*")
        ):
            return _TableState(plain=True)
        snapshots = Snapshots(folder)
        source = self._linked() if snapshots.number == 0 and folder.has(_LINK) else None
        return _TableState(
            False, snapshots, source if source and source.exists() else None
        )

    def _list_to_write(self) -> _TableState:
        state, self._remembered = self._list(), None
        if state.plain:
            raise PermissionError(
                f"{self.path} is plain Parquet; link a new table to it instead"
            )
        return state

    def _linked(self) -> Table:
        return Table(
            self.spark, self._folder.read_text(_LINK), self.layout
        ).for_one_job()

    def _checked(self, state: _TableState) -> StructType:
        stored_schema = self._stored_schema(state)
        self.layout.require(stored_schema.names)
        return stored_schema

    def _stored_schema(self, state: _TableState) -> StructType:
        if state.schema is None and state.plain:
            state.schema = self.spark.read.parquet(self.path).schema
        elif state.schema is None:
            source = state.source
            columns = list(source._stored_schema(source._list())) if source else []
            columns = (
                columns + self._columns_of(state.writes.batches) or self.layout.schema
            )
            state.schema = StructType(list({c.name: c for c in columns}.values()))
        return state.schema

    def _columns_of(self, batch_paths: list[str]) -> list[StructField]:
        """Return the columns across all batches. Batches are immutable, so each is read only once."""
        schema_cache = self._schemas_through
        cached_count = max(
            (
                n + 1
                for n, batch_path in enumerate(batch_paths)
                if batch_path in schema_cache
            ),
            default=0,
        )
        columns = (
            list(schema_cache[batch_paths[cached_count - 1]]) if cached_count else []
        )
        # All files in a batch come from one write, so a single Parquet footer gives its schema.
        pattern = "*/*.parquet" if self.layout.dated_by else "*.parquet"
        files = [
            Folder(self.spark, batch_path).first(pattern)
            for batch_path in batch_paths[cached_count:]
        ]
        if any(files):
            columns += self.spark.read.parquet(
                *filter(None, files), mergeSchema=True
            ).schema
        schema_cache.clear()
        schema_cache.update(
            {
                batch_path: list(dict.fromkeys(columns))
                for batch_path in batch_paths[-1:]
            }
        )
        return columns

    def _read(
        self, state: _TableState, schema: StructType, days: Days | None = None
    ) -> DataFrame:
        if state.plain:
            rows = (
                self.spark.read.schema(schema)
                .parquet(self.path)
                .select(*_quote_column_names(schema))
            )
            if self.layout.defaults:
                rows = self._with_defaults(rows, self._stored_schema(state).names)
            return rows if days is None else self._only_on(rows, days)
        source = state.source
        snapshots = state.writes
        dfs = []
        if source:
            dfs.append(
                source._read(source._list(), schema, days).withColumn(
                    "_batch", F.lit(-1)
                )
            )
        if snapshots.batches:
            dfs.append(self._read_batches(snapshots.batches, schema, days))
        if not dfs:
            return create_empty_df(self.spark, schema)
        rows = reduce(DataFrame.union, dfs)
        return (
            self._not_replaced(rows, snapshots) if snapshots.replaced else rows
        ).drop("_batch")

    def _with_defaults(self, rows: DataFrame, existing_columns: list[str]) -> DataFrame:
        defaults = self.layout.defaults.items()
        missing_columns = {
            name: F.lit(value)
            for name, value in defaults
            if name not in existing_columns
        }
        return rows.withColumns(missing_columns) if missing_columns else rows

    def _not_replaced(self, rows: DataFrame, snapshots: Snapshots) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{snapshots.path}/replaced")
        keys = reader.parquet(*snapshots.replaced)
        join_conditions = [
            rows[name] == keys[name] for name in keys.columns if name != "batch"
        ]
        return rows.join(
            keys, [*join_conditions, rows["_batch"] < keys["batch"]], "left_anti"
        )

    def _read_batches(
        self, batch_paths: list[str], schema: StructType, days: Days | None = None
    ) -> DataFrame:
        read_schema = StructType(list(schema)).add("batch", "integer")
        reader = self.spark.read.option("basePath", batch_paths[0].rpartition("/")[0])
        if days is None:
            rows = reader.schema(read_schema).parquet(*batch_paths)
        else:
            rows = reader.schema(read_schema.add(_MONTH, "date")).parquet(*batch_paths)
            rows = self._only_on(
                rows.filter(in_dates(_MONTH, month_starts(days))), days
            )
        return rows.select(*_quote_column_names(schema), F.col("batch").alias("_batch"))

    def _only_on(self, rows: DataFrame, days: Days) -> DataFrame:
        date_column = self.layout.dated_by
        if self.layout.types[date_column] == DATE or not days:
            return rows.filter(in_dates(date_column, days))
        rows_in_range = rows.filter(in_date_range(date_column, min(days), max(days)))
        return (
            rows_in_range.withColumn("_day", utc_date(date_column))
            .filter(in_dates("_day", days))
            .drop("_day")
        )

    def _needs_row_ids(self, rows: DataFrame) -> bool:
        return "row_id" in self.layout.columns and "row_id" not in rows.columns

    def _last_row_id(self, state: _TableState) -> int:
        """Return the maximum ``row_id``, which is found in the latest non-empty batch."""
        schema, source = self.layout.schema, state.source
        if state.plain:
            return self._read(state, schema).agg(F.max("row_id")).first()[0] or 0
        for batch_path in reversed(state.writes.batches):
            max_row_id = (
                self._read_batches([batch_path], schema).agg(F.max("row_id")).first()[0]
            )
            if max_row_id is not None:
                return max_row_id
        return source._last_row_id(source._list()) if source else 0

    def _write(self, rows: DataFrame, batch_path: str, first_row_id: int) -> DataFrame:
        rows = self._with_defaults(rows, rows.columns)
        partition_columns = [_MONTH] if self.layout.dated_by else []
        if partition_columns:
            rows = self._clustered_by_day(rows)
        if self._needs_row_ids(rows):
            rows = rows.withColumn(
                "row_id", F.monotonically_increasing_id() + first_row_id
            )
        rows.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
            *partition_columns
        ).parquet(batch_path)
        return self._read_batches(
            [batch_path], rows.drop(*partition_columns).schema
        ).drop("_batch")

    def _clustered_by_day(self, rows: DataFrame) -> DataFrame:
        """Cluster and sort rows by day to enable data skipping within a month partition.

        Days are salted to handle skew, and rebalancing evens out file sizes.
        """
        date_column = self.layout.dated_by
        day = (
            date_column
            if self.layout.types[date_column] == DATE
            else utc_date(date_column)
        )
        declared_columns = (
            column for column in rows.columns if column in self.layout.types
        )
        salted_key = F.struct(
            day, F.pmod(F.hash(*declared_columns), F.lit(_WRITERS_PER_DAY))
        )
        return (
            rows.withColumns({_MONTH: F.trunc(day, "month"), "_share": salted_key})
            .hint("rebalance", "_share")
            .drop("_share")
            .sortWithinPartitions(_MONTH, date_column)
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(c.dataType).alias(c.name) for c in schema)
    )


def _quote_column_names(schema: StructType) -> list[str]:
    return [quoted(name) for name in schema.names]
