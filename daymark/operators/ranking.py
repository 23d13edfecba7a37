"""Exact ranking within groups too large for one task, such as all assets on one date.

A ranking window sorts each group in a single task. These operators range partition instead, so a
group can span many tasks, then offset each partition's row numbers by the preceding row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns, sql
from daymark.operators.distribution import broadcast_if_small
from daymark.session import pin_columnar

# Groups known to have at most this many rows are cheaper to rank with a single-task window.
WINDOW_ROWS = 100_000
# Tied rows are distributed across tasks in buckets of this size.
STRETCH_ROWS = 100_000


def _fits_window(largest_group: int | None) -> bool:
    return largest_group is not None and largest_group <= WINDOW_ROWS


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    position_col: str,
    size: str | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Assign 1-based row numbers within each group by ``order``, which must have no ties.

    Group columns must be non-null. If ``group_cols`` is empty, all rows form one group. If ``size``
    is given, add a column of that name with the group's row count. A plain window is used only if
    ``largest_group``, a caller-measured upper bound on group size, is small enough.
    """
    if not _fits_window(largest_group):
        return _number_rows_by_range(rows, group_cols, order, position_col, size)
    group_window = Window.partitionBy(*group_cols)
    size_cols = {size: F.count("*").over(group_window)} if size else {}
    row_number = F.row_number().over(group_window.orderBy(*order)).cast("long")
    return rows.withColumns(size_cols | {position_col: row_number})


def _number_rows_by_range(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    position_col: str,
    size: str | None,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitions before counting their rows.
    sorted_rows = pin_columnar(
        rows.orderBy(*group_cols, *order).select(
            "*",
            *alias_columns(
                _slice=F.spark_partition_id(), _serial=F.monotonically_increasing_id()
            ),
        )
    )
    partition_stats = sorted_rows.groupBy(*group_cols, "_slice").agg(
        *alias_columns(first=F.min("_serial"), n=F.count("*"))
    )
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("n").over(group_window.orderBy("_slice")) - F.col("n")
    offsets = partition_stats.select(
        *group_cols,
        "_slice",
        (rows_before + 1 - F.col("first")).alias("_shift"),
        *([F.sum("n").over(group_window).alias(size)] if size else []),
    )
    return (
        sorted_rows.join(broadcast_if_small(offsets), [*group_cols, "_slice"])
        .withColumn(position_col, F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def with_average_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank: str,
    largest_group: int | None = None,
) -> DataFrame:
    """Rank ``value_col`` within each group from 1, assigning ties their average rank.

    ``id`` must be unique within a group, which lets a long run of ties span several tasks.
    """
    if _fits_window(largest_group):
        window = Window.partitionBy(*group_cols).orderBy(value_col)
        return rows.withColumn(
            rank, (F.rank().over(window) + F.count("*").over(window)) / 2
        )
    numbered = number_rows(rows, group_cols, [value_col, "id"], "_position")
    # Tied rows are consecutive. Join their average rank back per position bucket to avoid skew.
    ties = (
        numbered.groupBy(*group_cols, value_col)
        .agg(*sql(first="min(_position)", last="max(_position)"))
        .filter("first < last")
        .selectExpr(
            *group_cols,
            value_col,
            "(first + last) / 2 AS _shared",
            f"explode(sequence(first DIV {STRETCH_ROWS}, last DIV {STRETCH_ROWS})) AS _stretch",
        )
    )
    return (
        numbered.withColumn("_stretch", F.expr(f"_position DIV {STRETCH_ROWS}"))
        .join(broadcast_if_small(ties), [*group_cols, value_col, "_stretch"], "left")
        .withColumn(rank, F.coalesce("_shared", "_position"))
        .drop("_shared", "_position", "_stretch")
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    place: str,
) -> DataFrame:
    """Return each group's first ``count`` rows by ``order``, numbered from 1 in column ``place``.

    For a small count, Spark's window group limit keeps only each task's top rows before the
    shuffle. It does not apply beyond its threshold, so range partitioning is used instead.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count < threshold:
        window = Window.partitionBy(*group_cols).orderBy(*order)
        numbered = rows.withColumn(place, F.row_number().over(window))
    else:
        numbered = number_rows(rows, group_cols, order, place)
    return numbered.filter(F.col(place) <= count).withColumn(
        place, F.col(place).cast("int")
    )
