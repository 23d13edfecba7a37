"""Table locations for a single deployment."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from daymark import schemas
from daymark.functions.times import Days
from daymark.operators.calendar import with_base_dates
from daymark.session import create_scratch_dir
from daymark.sources.csv_export import VERSIONS, CsvExport
from daymark.sources.files import Folder
from daymark.sources.snapshots import Snapshots
from daymark.sources.tables import Table

LANDING_SCHEMAS = (
    schemas.LISTING_PAGES,
    schemas.CHART_PAYLOADS,
    schemas.PRICE_SAMPLES,
    schemas.CSV_FILES,
)
CURATED_SCHEMAS = (
    schemas.UNIVERSE,
    schemas.PRICE_HISTORY,
    schemas.DAILY_MARKETS,
    schemas.RETRY_QUEUE,
)


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables that jobs read and write.

    ``paths`` maps table names to locations. It covers ``LANDING_SCHEMAS``, populated by a fetcher,
    and ``CURATED_SCHEMAS``, maintained by the jobs. Logs, rejected records, exports and streaming
    output tables are stored under ``outputs``.
    """

    spark: SparkSession
    paths: dict[str, str]
    outputs: str
    _parent: Warehouse | None = field(default=None, repr=False, compare=False)
    _tables: dict[tuple, Table] = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str, **paths: str) -> Warehouse:
        """Open tables at ``<base_dir>/<name>.parquet``, unless overridden by name in ``paths``."""
        default_paths = _build_table_paths(base_dir, LANDING_SCHEMAS + CURATED_SCHEMAS)
        if unknown_tables := paths.keys() - default_paths.keys():
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
        return cls(spark, default_paths | paths, f"{base_dir}/outputs")

    def clone(self, target_dir: str) -> Warehouse:
        """Create a zero-copy clone of this warehouse in ``target_dir``.

        The clone reads the same landing tables, and its writes do not affect the source.
        """
        return self._linked(target_dir, LANDING_SCHEMAS + CURATED_SCHEMAS)

    def branch(self) -> Warehouse:
        """Create a temporary clone for dry runs that lasts until the application exits."""
        return self._linked(create_scratch_dir(self.spark), CURATED_SCHEMAS)

    def for_one_job(self) -> Warehouse:
        """Return a job-scoped warehouse that caches each table's file listing until a write."""
        return self if self._parent else replace(self, _parent=self, _tables={})

    def _linked(
        self, target_dir: str, table_schemas: tuple[schemas.TableSchema, ...]
    ) -> Warehouse:
        cloned = Warehouse(
            self.spark,
            self.paths | _build_table_paths(target_dir, table_schemas),
            f"{target_dir}/outputs",
        )
        for schema in table_schemas:
            cloned.table(schema).link(self.table(schema))
        return cloned

    def superseded(self) -> list[str]:
        """List the directories holding superseded versions of curated tables and outputs."""
        outputs = Folder(self.spark, self.outputs)
        paths = [self.paths[schema.name] for schema in CURATED_SCHEMAS] + outputs.glob(
            "*"
        )
        tables = (Snapshots(Folder(self.spark, path)) for path in paths)
        old_exports = outputs.glob(f"*{VERSIONS}/old-*")
        return [
            old_dir for table in tables for old_dir in table.superseded()
        ] + old_exports

    def table(self, schema: schemas.TableSchema) -> Table:
        """Return the table for ``schema``, located under ``outputs`` if no path is configured."""
        cache_key = schema.name, *schema.columns
        if cache_key not in self._tables and self._parent:
            self._tables[cache_key] = self._parent.table(schema).for_one_job()
        elif cache_key not in self._tables:
            path = self.paths.get(schema.name, f"{self.outputs}/{schema.name}")
            self._tables[cache_key] = Table(self.spark, path, schema)
        return self._tables[cache_key]

    def output(self, name: str) -> Table:
        """Return a Parquet table under ``outputs`` whose schema comes from the data written."""
        return self.table(schemas.TableSchema(name))

    def export(self, name: str) -> CsvExport:
        """Return the CSV export published at ``<outputs>/<name>``."""
        return CsvExport(self.spark, f"{self.outputs}/{name}")

    def tracked_assets(self) -> DataFrame:
        """Read the universe table after validating that it exists and has its four columns."""
        self.universe.check()
        return self.universe.read()

    def daily_around(self, dates: Days) -> DataFrame:
        """Read the daily rows for ``dates`` and for the base dates of their returns.

        A missing table is allowed, but a missing required column raises an error.
        """
        if self.daily.exists():
            self.daily.check()
        return self.daily.read(with_base_dates(dates), missing_ok=True)

    @property
    def universe(self) -> Table:
        return self.table(schemas.UNIVERSE)

    @property
    def pages(self) -> Table:
        return self.table(schemas.LISTING_PAGES)

    @property
    def payloads(self) -> Table:
        return self.table(schemas.CHART_PAYLOADS)

    @property
    def feed(self) -> Table:
        return self.table(schemas.PRICE_SAMPLES)

    @property
    def csv_files(self) -> Table:
        return self.table(schemas.CSV_FILES)

    @property
    def history(self) -> Table:
        return self.table(schemas.PRICE_HISTORY)

    @property
    def daily(self) -> Table:
        return self.table(schemas.DAILY_MARKETS)

    @property
    def queue(self) -> Table:
        return self.table(schemas.RETRY_QUEUE)


def _build_table_paths(
    base_dir: str, table_schemas: tuple[schemas.TableSchema, ...]
) -> dict[str, str]:
    return {
        schema.name: f"{base_dir}/{schema.name}.parquet" for schema in table_schemas
    }
