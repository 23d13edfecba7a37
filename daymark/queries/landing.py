"""Queries that parse and validate landed CSV files, listing pages and chart responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.text import parse_date
from daymark.jobs import intake, maintenance
from daymark.operators.distribution import repartition_for_decoding
from daymark.schemas import IDENTITY, KEY, MEASURES, QUEUE_COLUMNS, RETRY_QUEUE
from daymark.sources import charts, csv_files, series
from daymark.sources.warehouse import Warehouse


def _read_csv_records(
    spark: SparkSession, data_dir: str, kind: str, columns: list[str]
) -> DataFrame:
    records = intake.import_csv(Warehouse.at(spark, data_dir).branch(), kind).records
    return records.select("file_id", "record_no", *columns)


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.at(spark, data_dir).csv_files.read()


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_decoding(
        Warehouse.at(spark, data_dir).payloads.read(), "payload_id"
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed CSV file has the columns that its job requires."""
    return csv_files.validate_files(_read_csv_files(spark, data_dir))


def scan_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the assets from the landed universe files."""
    return _read_csv_records(spark, data_dir, "universe", IDENTITY)


def scan_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rows from the landed daily table files."""
    return _read_csv_records(
        spark, data_dir, "daily", [*IDENTITY, "date", *MEASURES, "last_run_utc"]
    )


def scan_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rows from the landed queue files, applying defaults for missing columns."""
    return _read_csv_records(spark, data_dir, "queue", QUEUE_COLUMNS)


def default_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed queue row's state and flag the missing columns filled with defaults."""
    rows = csv_files.flag_defaulted_columns(_read_csv_files(spark, data_dir), "queue")
    return rows.select("file_id", "record_no", *KEY, *RETRY_QUEUE.defaults, "defaulted")


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty and unparseable fields per file kind and typed column."""
    return csv_files.count_null_fields(_read_csv_files(spark, data_dir))


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the landed files with its count and parsed date."""
    fields = csv_files.explode_fields(_read_csv_files(spark, data_dir)).filter(
        "column = 'date'"
    )
    date_strings = (
        fields.filter("text IS NOT NULL")
        .groupBy("text")
        .agg(F.count("*").alias("fields"))
    )
    return date_strings.withColumn("date", parse_date("text"))


def scan_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries from valid listing pages."""
    return intake.validate_listing(Warehouse.at(spark, data_dir).branch())


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status, size and time range of each chart response."""
    return intake.validate_payloads(Warehouse.at(spark, data_dir).branch())


def explode_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses into timestamp-value pairs, without aligning the three series."""
    return charts.explode_raw_pairs(_read_payloads(spark, data_dir))


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp-aligned samples of each valid response, in order."""
    return series.extract_aligned_samples(_read_payloads(spark, data_dir))


def consolidate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge responses into one series per asset and flag the prices that the provider revised."""
    return maintenance.consolidate_payloads(Warehouse.at(spark, data_dir).branch())
