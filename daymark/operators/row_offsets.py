"""Skew-safe row-offset window functions over each asset's history.

The history allows duplicate timestamps, so an asset's row count is not bounded by its date range.
Assets with more than ``block_rows`` rows are split into blocks of that size. Each block is padded
with copies of the preceding rows, so a window over the block matches one over the whole asset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daymark.functions.numbers import finite, pct_change
from daymark.operators.distribution import can_broadcast
from daymark.operators.ranking import number_rows
from daymark.schemas import HORIZONS, RETURNS, RETURN_COLUMNS
from daymark.session import checkpoint

BLOCK_ROWS = 20_000
HISTORY_ORDER = ("timestamp_utc", "row_id")


def with_row_returns(rows: DataFrame, series: WindowSpec) -> DataFrame:
    """Add the percent change in ``current_price`` over 1, 7 and 30 rows of an ordered window.

    Null prices are forward-filled, so prices of 100, null, 110 give returns of null, 0, 10.
    """
    running_window = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    returns = {
        name: pct_change("_known", F.lag("_known", offset).over(series))
        for offset, name in RETURN_COLUMNS.items()
    }
    filled_price = F.last("current_price", ignorenulls=True).over(running_window)
    return rows.withColumn("_known", filled_price).withColumns(returns).drop("_known")


def history_returns(history: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Recompute the row-offset returns for every row of the stored history."""
    prices = history.drop(*RETURNS).withColumn("current_price", finite("current_price"))
    return apply_series_window(
        prices, with_row_returns, carry="current_price", block_rows=block_rows
    )


def apply_series_window(
    rows: DataFrame,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    order_by: Sequence[str] = HISTORY_ORDER,
    lookback: int = max(HORIZONS),
    carry: str | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``compute(rows, window)`` as if over each asset's full series sorted by ``order_by``.

    ``compute`` may read up to ``lookback`` preceding rows, and may forward-fill the ``carry``
    column from any distance before that.
    """
    if block_rows < lookback:
        raise ValueError("a block must be at least as long as the reach")
    row_counts = rows.groupBy("id").count()
    large_ids = checkpoint(row_counts.filter(F.col("count") > block_rows).select("id"))

    def compute_per_asset(df: DataFrame) -> DataFrame:
        return compute(df, Window.partitionBy("id").orderBy(*order_by))

    def compute_per_block(df: DataFrame) -> DataFrame:
        numbered = number_rows(df, [], ["id", *order_by], "_position")
        blocks = _assign_overlapping_blocks(numbered, lookback, carry, block_rows)
        computed = compute(
            blocks, Window.partitionBy("id", "_block").orderBy("_position")
        )
        return computed.filter(f"_position DIV {block_rows} = _block").drop(
            "_position", "_block"
        )

    large_asset_count = large_ids.count()
    if large_asset_count == 0:
        return compute_per_asset(rows)
    if not can_broadcast(large_asset_count):
        return compute_per_block(rows)
    small, large = (
        rows.join(F.broadcast(large_ids), "id", how) for how in ("anti", "semi")
    )
    return compute_per_asset(small).unionByName(compute_per_block(large))


def _assign_overlapping_blocks(
    numbered: DataFrame, lookback: int, carry: str | None, block_rows: int
) -> DataFrame:
    """Assign each row to its own block, and to the next if within that block's lookback."""
    last_block = f"(_position + {lookback}) DIV {block_rows}"
    blocks = numbered.selectExpr(
        "*", f"explode(sequence(_position DIV {block_rows}, {last_block})) AS _block"
    )
    if carry is None:
        return blocks
    # Seed the forward fill with one extra row per block, holding the last non-null value before
    # the overlap. Its position is null, so it sorts first.
    last_value = F.max_by(carry, F.when(F.isnotnull(carry), F.col("_position"))).alias(
        carry
    )
    segments = numbered.groupBy("id", F.expr(f"{last_block} AS _block")).agg(last_value)
    preceding = (
        Window.partitionBy("id")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = segments.withColumn(carry, F.last(carry, ignorenulls=True).over(preceding))
    return blocks.unionByName(seeds, allowMissingColumns=True)
