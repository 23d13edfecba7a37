"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from daymark.llm.words import ROW_BYTES
from daymark.operators.distribution import shuffle_partitions
from daymark.session import create_scratch_dir

_GROUPS_PER_TASK = 4
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it.

    The upstream shuffle files are no longer needed after the write, so they are cleaned up eagerly.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES, "false")
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def settle(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared scratch directory so they survive executor loss."""
    return write_table(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, but drop documents with a null ``doc_id``."""
    return select_texts(docs).filter("doc_id IS NOT NULL")


def collect_sums(rows: DataFrame, *values: Column | str) -> list[int]:
    """Collect the sum of each of ``values`` over all rows, returning zeros for empty input."""
    return [total or 0 for total in rows.agg(*map(F.sum, values)).first()]


def text_bytes(docs: DataFrame) -> int:
    """Return total text bytes plus per-row overhead, which operators use to size partitions."""
    return collect_sums(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)[
        0
    ]


def count_partitions(total: int, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed for ``total``, at least one."""
    return max(1, -(-total // partition_size))


def groups_for(rows: DataFrame, total: int, group_size: int) -> int:
    """Like :func:`count_partitions`, but at least the shuffle partition count of ``rows``."""
    return max(count_partitions(total, group_size), shuffle_partitions(rows))


def by_number(rows: DataFrame, number: str, groups: int) -> GroupedData:
    """Group by column ``number``, an integer below ``groups``, spreading groups evenly over tasks.

    Hash partitioning would skew the number of groups per task, and tasks would grow with the data
    unless the session's shuffle partition count did too. Re-aliasing the columns allows DataFrames
    with shared lineage to be cogrouped.
    """
    n_tasks = groups_for(rows, groups, _GROUPS_PER_TASK)
    return rows.toDF(*rows.columns).repartitionById(n_tasks, number).groupBy(number)


def with_prefix_sums(
    rows: DataFrame,
    values: Mapping[str, Column],
    order: Sequence[str],
    within: str | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum for each integer expression in ``values``, grouped by ``within``.

    No group has to fit in a single task. Rows are range-partitioned, each range is summed
    independently, and only the range totals are combined across a group.
    """
    value_columns = {name: value.cast("long") for name, value in values.items()}
    keyed = rows.withColumns(
        {"_group": F.col(within) if within else F.lit(0), **value_columns}
    )
    range_key = F.struct(F.spark_partition_id().alias("number"), "_group")
    keyed = settle(
        keyed.repartitionByRange("_group", *order).withColumn("_range", range_key)
    )

    def sum_preceding(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: (F.sum(name).over(running_window) - F.col(name)).alias(name)
            for name in values
        }

    range_totals = keyed.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offset_columns = sum_preceding(
        Window.partitionBy("_range._group").orderBy("_range.number")
    )
    local_sums = keyed.withColumns(
        sum_preceding(Window.partitionBy("_range").orderBy(*order))
    )
    offsets = range_totals.select(
        "_range", F.struct(*offset_columns.values()).alias("_carried")
    )
    joined = local_sums.join(offsets, "_range")
    summed = joined.withColumns(
        {name: F.col(name) + F.col("_carried")[name] for name in values}
    )
    return summed.drop("_range", "_group", "_carried")
