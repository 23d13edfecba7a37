"""Per-asset return vectors for distributed numeric processing over Arrow batches.

Each row has an asset's ``id`` and two arrays in date order: epoch ``days`` and their ``values``.
There is at most one value per calendar day, which bounds the row size and the matrix width.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.session import ship_package

Batch = pa.RecordBatch | pa.Table


def collect_series(returns: DataFrame, value_col: str, min_length: int) -> DataFrame:
    """Build one series row per asset that has at least ``min_length`` values, not all zero."""
    ship_package(returns.sparkSession)
    points = F.sort_array(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), value_col))
    )
    is_eligible = F.expr(f"count(*) >= {min_length} AND bool_or({value_col} != 0)")
    return (
        returns.groupBy("id")
        .agg(points.alias("points"), is_eligible.alias("enough"))
        .filter("enough")
        .selectExpr("id", "points.day AS days", f"points.{value_col} AS values")
    )


def collect_day_axis(series: DataFrame) -> np.ndarray:
    """Collect the sorted distinct days on which any asset has a value."""
    days = series.select(F.explode("days").alias("day")).distinct().collect()
    return np.array(sorted(row.day for row in days), dtype=np.int32)


def to_matrix(
    batch: Batch, day_axis: np.ndarray, fill_value: float = 0.0
) -> np.ndarray:
    """Convert a batch to a matrix with one row per asset and one column per day of ``day_axis``."""
    lengths, days = flatten_list_column(batch, "days")
    matrix = np.full((len(lengths), len(day_axis)), fill_value)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    matrix[row_indices, np.searchsorted(day_axis, days)] = flatten_list_column(
        batch, "values"
    )[1]
    return matrix


def to_normalized_matrix(batch: Batch, day_axis: np.ndarray) -> np.ndarray:
    """L2-normalize the rows of :func:`to_matrix`, so that dot products are cosine similarities."""
    matrix = to_matrix(batch, day_axis)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def flatten_list_column(batch: Batch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths and the flattened values of a list column."""
    lists = batch.column(column)
    return pc.list_value_length(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
