"""Ingestion jobs that validate landed responses and files and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.operators.dedupe import last_per_key
from daymark.operators.distribution import repartition_for_decoding
from daymark.operators.ranking import number_rows
from daymark.schemas import DAILY_COLUMNS, DAILY_MARKETS, MissingColumnsError
from daymark.session import checkpoint, pin_columnar
from daymark.sources import charts, csv_files, listing, series
from daymark.sources.files import Folder
from daymark.sources.tables import Table
from daymark.sources.warehouse import Warehouse

# Keep the raw body only for invalid responses, so one parse yields both results and rejects.
ORIGINAL_IF_INVALID = "IF(sound, NULL, struct(error, body)) AS original"


@dataclass(frozen=True)
class CsvImport:
    """Result of a CSV import: valid typed ``records``, and ``rejects`` with rejection reasons."""

    records: DataFrame
    rejects: DataFrame


def validate_payloads(warehouse: Warehouse) -> DataFrame:
    """Validate and profile every chart response, writing invalid ones to ``rejected_payloads``."""
    decoded = charts.decode(
        repartition_for_decoding(warehouse.payloads.read(), "payload_id")
    )
    validated = checkpoint(
        series.profile_responses(decoded, F.expr(ORIGINAL_IF_INVALID))
    )
    quarantine_payloads(warehouse, validated)
    return validated.drop("original")


def quarantine_payloads(warehouse: Warehouse, validated: DataFrame) -> None:
    """Write invalid responses to ``rejected_payloads`` with their verdicts and raw bodies."""
    rejects = validated.filter("original IS NOT NULL")
    warehouse.output("rejected_payloads").replace(
        rejects.select("payload_id", "id", "verdict", "original.*")
    )


def validate_listing(warehouse: Warehouse) -> DataFrame:
    """Return the entries of valid listing pages, writing invalid pages to ``rejected_pages``."""
    decoded = listing.decode(warehouse.pages.read())
    pages = checkpoint(
        decoded.selectExpr(
            "page_id", "fetched_at", "sound", "objects", ORIGINAL_IF_INVALID
        )
    )
    rejects = pages.filter("NOT sound").select("page_id", "fetched_at", "original.*")
    warehouse.output("rejected_pages").replace(rejects)
    return listing.entries(pages)


def import_csv(
    warehouse: Warehouse,
    kind: str,
    path: str | None = None,
    header_names: Mapping[str, str] | None = None,
) -> CsvImport:
    """Parse the CSV files at ``path`` (default: landed files of ``kind``) into ``imported_<kind>``.

    Invalid records, and rejected files with their missing columns, go to ``rejected_<kind>``.
    """
    if path:
        parsed = _parse_stored(warehouse.spark, path, kind, header_names)
    else:
        files = warehouse.csv_files.read(missing_ok=True)
        parsed = checkpoint(csv_files.read_records(files, kind, header_names))
    valid_records = parsed.filter("reason IS NULL").drop("reason", "detail")
    return CsvImport(
        records=warehouse.output(f"imported_{kind}").replace(valid_records),
        rejects=warehouse.output(f"rejected_{kind}").replace(_select_rejects(parsed)),
    )


def migrate_daily_csv(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    header_names: Mapping[str, str] | None = None,
) -> CsvImport:
    """Overwrite the daily table at ``table_path`` from a single CSV file of any size.

    Each record's position in the file becomes its ``row_id``, so the last record per key takes
    precedence and later jobs append after it. Invalid records go to ``<table_path>.rejected``.
    Nothing is written if the file is missing or its header lacks a required column.
    """
    if not Folder(spark, csv_path).is_file():
        raise FileNotFoundError(f"no file at {csv_path}")
    parsed = _parse_stored(spark, csv_path, "daily", header_names)
    file_error = parsed.filter("record_no IS NULL").first()
    if file_error or Folder(spark, csv_path).is_empty_file():
        missing_columns = (
            file_error
            and file_error.detail
            or ",".join(csv_files.required_columns("daily"))
        )
        raise MissingColumnsError(f"{csv_path} lacks the columns {missing_columns}")
    rejects = Table(spark, f"{table_path.rstrip('/')}.rejected").replace(
        _select_rejects(parsed)
    )
    valid_records = parsed.filter("reason IS NULL").selectExpr(
        "record_no AS row_id", *DAILY_COLUMNS
    )
    return CsvImport(
        Table(spark, table_path, DAILY_MARKETS).replace(valid_records), rejects
    )


def _parse_stored(
    spark: SparkSession, path: str, kind: str, header_names: Mapping[str, str] | None
) -> DataFrame:
    if not Folder(spark, path).has(""):
        raise FileNotFoundError(f"no file at {path}")
    return pin_columnar(csv_files.read_stored_records(spark, path, kind, header_names))


def _select_rejects(parsed: DataFrame) -> DataFrame:
    rejects = parsed.filter("reason IS NOT NULL")
    return rejects.select("file_id", "file_name", "record_no", "reason", "detail")


def promote_import(warehouse: Warehouse, kind: str, records: DataFrame) -> DataFrame:
    """Overwrite the universe, history, daily or queue table with imported records.

    Records are ordered by file and then by position, so the last one wins for duplicate keys.
    """
    table = warehouse.table(csv_files.SCHEMAS_BY_KIND[kind])
    columns = csv_files.data_columns(kind)
    order_by = ["landed_at", "file_name", "file_id", "record_no"]
    if "row_id" in table.layout.columns:
        numbered = number_rows(records, [], order_by, "row_id")
        return table.replace(numbered.select("row_id", *columns))
    return table.replace(last_per_key(records, ["id"], order_by).select(*columns))
