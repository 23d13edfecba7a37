"""Tests that query results can be recomputed after executor loss."""

from __future__ import annotations

import pytest

from daymark.queries import catalog
from tests.compare import assert_same_rows


def lose_executor_state(spark):
    """Simulate executor loss by dropping all shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)
    for cached_rdd in list(java_context.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    ["daily_then_retry", "split_queue", "twin_asset_groups", "volatility_clusters"],
)
def test_result_can_be_recomputed_after_executor_loss(spark, awkward_dir, name):
    result = catalog.get_queries()[name](spark, awkward_dir)
    expected = result.toArrow()
    lose_executor_state(spark)
    assert_same_rows(result, expected)
