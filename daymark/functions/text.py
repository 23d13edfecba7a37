"""Strict parsing of CSV fields and JSON bodies. Input that does not fully match becomes null.

Spark's casts alone are too lenient: they trim whitespace, accept ``2026-1`` as a date and ``1d``
as a number, and interpret timestamps without an offset in the session time zone.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from daymark.functions.columns import bind_once
from daymark.functions.numbers import finite

# Regex fragments for ISO-8601 dates and times, and for decimal numbers.
_DATE = r"\d{4}-\d\d-\d\d"
_MINUTE = r"[T ]\d\d:\d\d"
_SECOND = r":\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# Sentinel keys, randomized so that input data cannot collide with them.
_FIRST = secrets.token_hex(8)
_LAST = secrets.token_hex(8)


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(text, rf"\A{pattern}\z", 1)


def parse_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring any trailing time and offset."""
    return _extract_full_match(
        text, f"({_DATE})(?:{_MINUTE}(?:{_SECOND})?{_OFFSET}?)?"
    ).try_cast("date")


def parse_stamp(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp with seconds, an optional fraction, and ``Z`` or an offset."""
    return _extract_full_match(text, f"({_DATE}{_MINUTE}{_SECOND}{_OFFSET})").try_cast(
        "timestamp"
    )


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    return finite(_extract_full_match(text, f"({_NUMBER})").try_cast("double"))


def parse_integer(text: Column | str) -> Column:
    """Parse an integer, allowing the ``.0`` suffix some tools write in columns with nulls."""
    return _extract_full_match(text, r"([+-]?\d+)(?:\.0)?").try_cast("long")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. String fields are returned unchanged."""
    parsers = {
        DateType(): parse_date,
        TimestampType(): parse_stamp,
        DoubleType(): parse_number,
        IntegerType(): parse_integer,
        LongType(): parse_integer,
    }
    return (
        text
        if data_type == StringType()
        else parsers[data_type](text).try_cast(data_type)
    )


def parse_json(text: Column, sql_type: str) -> Column:
    """Parse exactly one JSON value of the given type, returning null for any other input.

    On its own, ``from_json`` ignores trailing content, wraps an object where an array is expected,
    and returns partial results for malformed values. Parsing the input as the first entry of a
    two-entry map detects all three cases. ``NaN`` and ``Infinity`` are rejected as numbers, whether
    quoted or not.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.from_json(
        F.concat(
            F.lit(f'{{"entries":{{"{_FIRST}":'), text, F.lit(f',"{_LAST}":null}}}}')
        ),
        f"entries MAP<STRING, {sql_type}>, corrupt STRING",
        {"columnNameOfCorruptRecord": "corrupt", **strict_options},
    )

    def extract_value(parsed: Column) -> Column:
        has_expected_keys = (
            F.array_join(F.map_keys(parsed["entries"]), ",") == f"{_FIRST},{_LAST}"
        )
        return F.when(
            has_expected_keys & parsed["corrupt"].isNull(), parsed["entries"][_FIRST]
        )

    return bind_once(wrapped, extract_value)
