"""Read landed CSV files, resolving columns by header name.

The files were written by hand and by several tools, so their columns and column order vary.
Spark's CSV reader applies one schema to all files by position and would silently swap columns.
Each landed file is one row of text, which is split into records with a JVM regular expression and
rebalanced across tasks. Files on storage are split by :mod:`daymark.sources.csv_splits`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark import schemas
from daymark.functions.columns import alias_columns, sql
from daymark.functions.text import parse_as
from daymark.operators.distribution import (
    rebalance_exploded,
    join_skewed,
    with_computed,
)
from daymark.sources import csv_splits

# Target table schema for each kind of landed file.
KINDS = {
    "universe": schemas.UNIVERSE,
    "daily": schemas.DAILY_MARKETS,
    "queue": schemas.RETRY_QUEUE,
}
# Price history is imported only once, from storage, when migrating an existing installation.
SCHEMAS_BY_KIND = KINDS | {"history": schemas.PRICE_HISTORY}

# RFC 4180 fields and records. Possessive quantifiers keep matching linear in time and constant
# in stack usage, regardless of field length.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\r?\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"
_HEADER_WIDTH_EXPR = "size(header) AS width"
_FILE_METADATA_COLUMNS = ["file_name", "landed_at", "rejection", "missing", "at"]


def data_columns(kind: str) -> list[str]:
    """Return the columns that a file of this kind can supply."""
    return [name for name in SCHEMAS_BY_KIND[kind].columns if name != "row_id"]


def required_columns(kind: str) -> list[str]:
    """Return the columns that a file of this kind must have to be accepted."""
    return [name for name in SCHEMAS_BY_KIND[kind].required if name != "row_id"]


def validate_files(files: DataFrame) -> DataFrame:
    """Check each file for required columns and count its total and ragged records."""
    validation_columns = ["kind", "status", "missing"]
    return (
        _records(_split_into_records(files, *KINDS), *validation_columns)
        .groupBy("file_id", *validation_columns)
        .agg(*sql(records="count(record)", ragged_records="count_if(ragged)"))
    )


def read_records(
    files: DataFrame, kind: str, header_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one typed row per record in files of this kind, and one row per rejected file.

    ``reason`` is null for valid records. Otherwise it identifies the error, and ``detail`` holds
    the raw record or the file's missing columns. Unparsable fields become null, and columns
    missing from the header take their default. ``header_names`` maps optional columns to their
    names in the CSV header, where these differ.
    """
    split_files = _resolve_header_positions(
        _split_into_records(files.filter(F.col("kind") == kind), kind),
        kind,
        header_names,
    )
    split_files = split_files.withColumn(
        "records", F.expr("IF(status = 'ok', records, NULL)")
    )
    return _cast_records(_records(split_files, *_FILE_METADATA_COLUMNS), kind)


def read_stored_records(
    spark: SparkSession,
    path: str,
    kind: str,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like :func:`read_records`, for files of any size at a storage path or glob pattern."""
    records = csv_splits.read_numbered_records(spark, path)
    headers = records.filter("record_no = 0").select("file_id", "record")
    files = csv_splits.list_files(spark, path).join(headers, "file_id", "left")
    files = _validate_headers(
        files.withColumn("kind", F.lit(kind)), F.col("record"), kind
    )
    files = _resolve_header_positions(files, kind, header_names).selectExpr(
        "file_id", *_FILE_METADATA_COLUMNS, _HEADER_WIDTH_EXPR
    )
    valid_files = files.filter("rejection IS NULL")
    rejected_files = files.filter("rejection IS NOT NULL")
    rows = join_skewed(
        records.filter("record_no > 0"), valid_files, ["file_id"], salt_by="record_no"
    )
    return _cast_records(
        _with_fields(rows.unionByName(rejected_files, allowMissingColumns=True)), kind
    )


def _resolve_header_positions(
    files: DataFrame, kind: str, header_names: Mapping[str, str] | None
) -> DataFrame:
    """Add each column's header position (``at``) and the file's ``rejection`` reason, if any."""
    positions = {
        name: F.array_position("header", (header_names or {}).get(name, name)).cast(
            "int"
        )
        - 1
        for name in data_columns(kind)
    }
    rejection = F.expr("nullif(status, 'ok')")
    return files.withColumns(
        {"at": F.struct(*alias_columns(**positions)), "rejection": rejection}
    )


def _cast_records(records: DataFrame, kind: str) -> DataFrame:
    columns = data_columns(kind)

    def parse_column(name: str) -> Column:
        position = F.col("at")[name]
        value = parse_as(
            _unquote_field(F.get("fields", position)), SCHEMAS_BY_KIND[kind].types[name]
        )
        return F.when(position >= 0, value).otherwise(
            F.lit(SCHEMAS_BY_KIND[kind].defaults.get(name))
        )

    record_error = F.when(F.col("ragged"), "ragged").when(F.isnull("id"), "no_id")
    for name in {"date", "timestamp_utc"}.intersection(required_columns(kind)):
        record_error = record_error.when(F.isnull(name), "bad_date")
    reason = F.coalesce("rejection", record_error)
    records_and_rejections = records.filter(
        "record IS NOT NULL OR rejection IS NOT NULL"
    )
    return with_computed(
        records_and_rejections, **{name: parse_column(name) for name in columns}
    ).select(
        "file_id",
        "file_name",
        "landed_at",
        "record_no",
        *columns,
        *alias_columns(
            reason=reason,
            detail=F.when(reason.isNotNull(), F.coalesce("record", "missing")),
        ),
    )


def flag_defaulted_columns(files: DataFrame, kind: str) -> DataFrame:
    """Return valid records, listing any columns filled with defaults in ``defaulted``."""
    defaulted_columns = F.array_except(
        F.lit(list(SCHEMAS_BY_KIND[kind].defaults)), "header"
    )
    legacy_files = _split_into_records(
        files.filter(F.col("kind") == kind), kind
    ).filter(F.size(defaulted_columns) > 0)
    legacy_files = legacy_files.select(
        "file_id", F.array_join(defaulted_columns, ",").alias("defaulted")
    )
    records = read_records(files, kind).filter("reason IS NULL")
    return join_skewed(
        records, legacy_files, ["file_id"], salt_by="record_no", how="left"
    )


def explode_fields(files: DataFrame) -> DataFrame:
    """Return each field's ``column`` and ``text``, skipping rejected files and ragged records."""
    return (
        _records(
            _split_into_records(files, *KINDS).filter("status = 'ok'"), "kind", "header"
        )
        .filter("NOT ragged")
        .selectExpr("kind", "inline(arrays_zip(header, fields)) AS (column, text)")
        .withColumn("text", _unquote_field(F.col("text")))
    )


def count_null_fields(files: DataFrame) -> DataFrame:
    """Count the empty and unparsable fields that would load as null, per non-text column."""
    columns_by_type = defaultdict(list)
    for kind, table_schema in KINDS.items():
        for name in data_columns(kind):
            columns_by_type[table_schema.types[name]].append(name)
    del columns_by_type[schemas.TEXT]
    text, column = F.col("text"), F.col("column")
    parses_to_null = F.coalesce(
        *(
            F.when(column.isin(names), parse_as(text, data_type).isNull())
            for data_type, names in columns_by_type.items()
        )
    )
    return (
        with_computed(explode_fields(files), lost=parses_to_null)
        .filter("lost IS NOT NULL")
        .groupBy("kind", "column")
        .agg(
            *sql(
                fields="count(*)",
                empty="count_if(text IS NULL)",
                unparsable="count_if(lost AND text IS NOT NULL)",
            )
        )
    )


def _split_into_records(files: DataFrame, *kinds: str) -> DataFrame:
    """Replace each file's ``body`` with a ``records`` array and apply :func:`_validate_headers`."""
    body = F.col("body")
    text = F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)
    lines = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_RECORD_PATTERN), 0)
    split_files = _validate_headers(
        with_computed(files, lines=lines), F.get("lines", 0), *kinds
    )
    return split_files.withColumn(
        "records", F.expr("slice(lines, 2, size(lines))")
    ).drop("body", "lines")


def _validate_headers(files: DataFrame, first_record: Column, *kinds: str) -> DataFrame:
    """Add each file's ``header``, validation ``status`` and ``missing`` required columns.

    Required columns are checked only for files of the given kinds.
    """
    files = with_computed(
        files, header=F.transform(_split_fields(first_record), _unquote_field)
    )
    required = F.array().cast("ARRAY<STRING>")
    for kind in kinds:
        required = F.when(
            F.col("kind") == kind, F.lit(required_columns(kind))
        ).otherwise(required)
    missing = F.nullif(F.array_join(F.array_except(required, "header"), ","), F.lit(""))
    status = """CASE WHEN header IS NULL THEN 'empty'
                     WHEN missing IS NOT NULL THEN 'missing_columns'
                     ELSE 'ok' END"""
    return files.withColumn("missing", missing).withColumn("status", F.expr(status))


def _records(split_files: DataFrame, *keep: str) -> DataFrame:
    """Explode files into numbered records with ``fields``; a file with none yields a null record."""
    explode_expr = "posexplode_outer(records) AS (index, record)"
    records = rebalance_exploded(
        split_files.selectExpr("file_id", *keep, _HEADER_WIDTH_EXPR, explode_expr),
        "file_id",
        "index",
    )
    return _with_fields(records).withColumn("record_no", F.col("index") + 1)


def _with_fields(records: DataFrame) -> DataFrame:
    tokenized = with_computed(records, fields=_split_fields(F.col("record")))
    return tokenized.withColumn("ragged", F.expr("array_size(fields) != width"))


def _split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )
