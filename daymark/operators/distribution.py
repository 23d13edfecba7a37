"""Helpers that control partitioning, join strategy and expression evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import explode_variants
from daymark.session import checkpoint

BROADCAST_ROWS = 500_000
SALTS_PER_PARTITION = 4


def repartition_for_decoding(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition rows that are expensive to decode across all cores.

    Text compresses so well that a few small files can take minutes to parse. A scan with
    several splits per core is already balanced, so large tables are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < 2 * parallelism:
        return rows.repartition(parallelism, unique_key)
    return rows


def rebalance_exploded(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition after an explode, where a single input row can produce most of the output."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, rows.rdd.getNumPartitions()), *unique_key)


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating them only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It
    cannot inline through a generator, so the columns are produced by a single-row generator.
    """
    return rows.select("*", explode_variants([columns]))


def can_broadcast(count: int) -> bool:
    """Return whether a narrow table of ``count`` rows is small enough to broadcast."""
    return count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow join side and broadcast it if small. Otherwise hint a sort-merge join."""
    rows = checkpoint(rows)
    return F.broadcast(rows) if can_broadcast(rows.count()) else rows.hint("merge")


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join where ``rows`` may be skewed on the join key.

    ``lookup`` is counted and broadcast if small. Otherwise this falls back to :func:`join_salted`.
    """
    lookup = checkpoint(lookup)
    if can_broadcast(lookup.count()):
        return rows.join(F.broadcast(lookup), list(key), how)
    return join_salted(rows, lookup, key, salt_by, how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the join key with a hash of the column ``salt_by``.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    replication overhead. ``rows`` is scanned twice and should be cheap to read.
    """
    salted = rows.withColumn("_salt", salt(rows, salt_by))
    salted_lookup = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted.join(salted_lookup, [*key, "_salt"], how).drop("_salt")


def salt(rows: DataFrame, column: str) -> Column:
    """Hash ``column`` into enough salt buckets to spread a hot key over all shuffle partitions."""
    return F.pmod(
        F.xxhash64(column), F.lit(SALTS_PER_PARTITION * shuffle_partitions(rows))
    )


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefilter_by_keys(
    rows: DataFrame,
    filter_keys: DataFrame,
    key: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Filter rows at the scan with a broadcast semi join, if ``filter_keys`` is small enough.

    This only reduces a later join's shuffle: with too many keys to broadcast, all rows are returned.
    ``filter_keys`` is counted unless ``at_most`` gives an upper bound on its row count.
    """
    if not can_broadcast(filter_keys.count() if at_most is None else at_most):
        return rows
    return rows.join(F.broadcast(filter_keys.select(*key)), list(key), "left_semi")
