"""Compare queries with their SQL, with size thresholds zeroed to force large-data code paths."""

from __future__ import annotations

import pytest

from daymark.operators import distribution, ranking
from daymark.queries import catalog
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name",
    [
        "backfill_targeted",
        "daily_cap_rank",
        "daily_then_retry",
        "momentum_portfolio_returns",
        "momentum_quintiles",
        "momentum_rank_correlation",
        "momentum_transitions",
        "restate_returns",
        "retry_drain",
        "split_queue",
        "volatility_rank_stability",
    ],
)
def test_large_data_code_paths_match_equivalent_sql(
    spark, awkward_dir, many_partitions, monkeypatch, name
):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 0)
    monkeypatch.setattr(distribution, "BROADCAST_ROWS", 0)
    result = catalog.get_queries()[name](spark, awkward_dir)
    assert_same_rows(result, run_sql(catalog.get_equivalent_sql(name), awkward_dir))
