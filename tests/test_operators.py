"""Compare skew-handling operators with the single-task implementations they replace."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daymark import Warehouse
from daymark.operators import calendar, distribution, ranking, row_offsets
from daymark.operators.components import connected_components
from daymark.operators.distribution import broadcast_if_small, prefilter_by_keys
from daymark.operators.regression import fit_least_squares
from daymark.reports import quality
from daymark.schemas import RETURNS
from tests.builders import at, make_df, records, stored
from tests.compare import assert_same_rows
from tests.plans import plan_text


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with about half its rows in one group, most sharing one value."""
    return spark.range(3000).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 7) AS part",
        "IF(id % 3 = 0, hash(id) % 40, 0) / 4 AS value",
    )


def make_history_df(spark, prices):
    rows = (
        {
            "id": "a",
            "timestamp_utc": at("2025-01-01") + dt.timedelta(n),
            "current_price": price,
        }
        for n, price in enumerate(prices)
    )
    return make_df(spark, "price_history", rows)


@pytest.mark.parametrize("group", [[], ["part"]])
def test_range_partitioned_row_numbers_match_window_function(
    skewed, many_partitions, group
):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*group)
    expected = {
        "at": F.row_number().over(window.orderBy(*order_by)),
        "n": F.count("*").over(window),
    }
    numbered = ranking.number_rows(skewed, group, order_by, "at", "n")
    assert_same_rows(numbered, skewed.withColumns(expected))


def test_row_numbering_splits_large_tie_group_across_partitions(
    skewed, many_partitions
):
    numbered = ranking.number_rows(skewed, ["part"], ["value", "id"], "at")
    assert (
        max(
            size
            for _, size in numbered.groupBy(F.spark_partition_id()).count().collect()
        )
        < 600
    )


def test_ties_share_average_rank_across_partitions(
    skewed, many_partitions, monkeypatch
):
    monkeypatch.setattr(ranking, "STRETCH_ROWS", 64)
    window = Window.partitionBy("part").orderBy("value")
    expected = skewed.withColumn(
        "rank", (F.rank().over(window) + F.count("*").over(window)) / 2
    )
    assert_same_rows(
        ranking.with_average_rank(skewed, ["part"], "value", "rank"), expected
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group_matches_window_for_small_and_large_n(skewed, count):
    row_number = F.row_number().over(Window.partitionBy("part").orderBy("value", "id"))
    expected = skewed.withColumn("place", row_number).filter(F.col("place") <= count)
    result = ranking.top_n_per_group(skewed, ["part"], ["value", "id"], count, "place")
    assert_same_rows(result, expected)


def test_broadcast_applies_only_up_to_row_threshold(spark, skewed, monkeypatch):
    monkeypatch.setattr(distribution, "BROADCAST_ROWS", 10)
    assert "Broadcast" in plan_text(
        skewed.join(broadcast_if_small(spark.range(10)), "id")
    )
    assert "Broadcast" not in plan_text(
        skewed.join(broadcast_if_small(spark.range(11)), "id")
    )
    assert prefilter_by_keys(skewed, spark.range(10), ["id"]).count() == 10
    assert prefilter_by_keys(skewed, spark.range(11), ["id"]) is skewed


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_skewed_key_and_matches_unsalted_join(
    spark, skewed, many_partitions, monkeypatch, how
):
    monkeypatch.setattr(distribution, "BROADCAST_ROWS", 0)
    lookup = spark.range(5).selectExpr("id AS part", "id * 10 AS found")
    joined = distribution.join_skewed(skewed, lookup, ["part"], "id", how)
    assert_same_rows(joined, skewed.join(lookup, "part", how))
    assert (
        joined.filter("part = 0").select(F.spark_partition_id()).distinct().count() > 4
    )


@pytest.mark.parametrize("compute", [row_offsets.history_returns, quality.offset_audit])
@pytest.mark.parametrize(
    ("block_rows", "broadcast_rows"), [(30, 100), (70, 100), (70, 0)]
)
def test_history_results_are_independent_of_block_size(
    spark,
    awkward_dir,
    many_partitions,
    monkeypatch,
    compute,
    block_rows,
    broadcast_rows,
):
    monkeypatch.setattr(distribution, "BROADCAST_ROWS", broadcast_rows)
    history = Warehouse.at(spark, awkward_dir).history.read()
    assert_same_rows(compute(history, block_rows), compute(history))


def test_prices_are_forward_filled_across_blocks(spark):
    history = make_history_df(spark, [None, 100.0, *[None] * 150, 110.0])
    returns = (
        row_offsets.history_returns(history, block_rows=30).orderBy("row_id").collect()
    )
    assert [row[RETURNS[0]] for row in returns] == pytest.approx(
        [None, None, *[0] * 150, 10]
    )


def test_row_offsets_and_calendar_offsets_differ_where_days_are_missing(spark):
    prices = {
        "11-01": 50.0,
        "11-24": 80.0,
        "11-29": 0.0,
        "11-30": 125.0,
        "12-01": 100.0,
    }
    row_returns = row_offsets.history_returns(
        make_history_df(spark, prices.values())
    ).orderBy("row_id")
    changes = [row[RETURNS[0]] for row in row_returns.collect()]
    assert changes == pytest.approx([None, 60, -100, None, -20])

    daily = make_df(
        spark, "daily_markets", (stored("a", f"2025-{d}", p) for d, p in prices.items())
    )
    *earlier, last = (
        calendar.with_returns(daily).orderBy("date").select(*RETURNS).collect()
    )
    assert set(earlier) == {(None, None, None)}
    assert tuple(last) == pytest.approx((-20, 25, 100))


def test_connected_components_handles_long_chains_in_any_order(spark):
    nodes = list(range(600))
    random.Random(0).shuffle(nodes)
    chain, star = nodes[:400], nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (chain[1], chain[0]),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star)
        for node in sorted(component)[1:]
    )
    assert (
        records(connected_components(spark.createDataFrame(edges, "a INT, b INT")))
        == expected
    )


def test_least_squares_detects_collinear_and_constant_features(spark):
    df = spark.range(20).selectExpr(
        "sqrt(id) AS x", "0.1 - 3 * sqrt(id) AS copy", "0.1D AS flat"
    )
    features = {"a": "x", "b": "copy", "c": "flat"}
    fit = fit_least_squares(
        df.selectExpr("*", "1 + 2 * x AS y"), [], features, "y"
    ).first()
    assert not fit.unique
    assert (fit.intercept, fit.a, fit.b, fit.c, fit.r_squared) == pytest.approx(
        (1, 2, 0, 0, 1)
    )
