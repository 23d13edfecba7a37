"""Check correlations, the market factor, similar pairs and near-duplicates against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from daymark import Warehouse
from daymark.operators import distribution
from daymark.queries import research
from daymark.research import comovement, momentum, similarity, twins
from daymark.schemas import FROZEN_RANK
from tests.brute_force import (
    load_close_matrix,
    make_daily_df,
    log_returns,
    percent_returns,
    unit_vectors,
)
from tests.builders import asset, make_df, records
from tests.compare import assert_same_rows


def brute_force_similar_pairs(returns, threshold):
    normalized = unit_vectors(returns).rename_axis(columns=None)
    cosines = (normalized.T @ normalized).stack()
    return {(a, b): c for (a, b), c in cosines.items() if a < b and c >= threshold}


def brute_force_groups(returns, threshold):
    groups = {asset_id: {asset_id} for asset_id in unit_vectors(returns)}
    for a, b in brute_force_similar_pairs(returns, threshold):
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (asset_id, min(group), len(group)) for asset_id, group in groups.items()
    )


@pytest.fixture(scope="module")
def planted_returns():
    """Generate synthetic asset returns with known cosine similarities.

    Includes uncorrelated assets, pairs near the similarity thresholds, a long transitive
    chain, and a near-duplicate cluster containing a third of the assets.
    """
    rng = np.random.default_rng(0)

    def random_unit_vector():
        vector = rng.normal(size=80)
        return vector / np.linalg.norm(vector)

    def rotate(vector, cosine):
        orthogonal = random_unit_vector()
        orthogonal -= (orthogonal @ vector) * vector
        return cosine * vector + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
            orthogonal
        )

    singletons = [
        random_unit_vector() * (np.arange(80) >= rng.choice([0, 40])) for _ in range(40)
    ]
    anchors = [random_unit_vector() for _ in range(40)]
    neighbors = [
        rotate(anchor, rng.choice([0.849, 0.851, 0.899, 0.901])) for anchor in anchors
    ]
    chain = [random_unit_vector()]
    for _ in range(39):
        chain.append(rotate(chain[-1], 0.91))
    original = random_unit_vector()
    near_duplicates = [rotate(original, 0.999) for _ in range(80)]
    vectors = rng.permutation(
        np.array(singletons + anchors + neighbors + chain + near_duplicates)
    )
    return pd.DataFrame(0.1 * vectors.T).add_prefix("a")


def test_top_asset_correlations_match_pandas(spark, any_dir):
    returns = percent_returns(load_close_matrix(any_dir))
    universe = pd.read_parquet(f"{any_dir}/universe.parquet").sort_values(
        [FROZEN_RANK, "id"]
    )
    leaders = returns.columns.intersection(universe.id[:50])
    correlations = returns.corr(min_periods=30)[leaders]
    actual = research.top_asset_correlations(spark, any_dir).orderBy("place").collect()
    for asset_id in returns:
        expected = (
            correlations.loc[asset_id]
            .drop(asset_id, errors="ignore")
            .dropna()
            .nlargest(3)
        )
        rows = [row for row in actual if row.id == asset_id]
        assert [(row.place, row.leader_id) for row in rows] == list(
            enumerate(expected.index, start=1)
        )
        assert [row.correlation for row in rows] == pytest.approx(list(expected))
        shared_days = [
            len(returns[[asset_id, leader]].dropna()) for leader in expected.index
        ]
        assert [row.shared_days for row in rows] == shared_days


def test_correlations_exclude_series_with_zero_variance_on_shared_days(spark):
    leader_returns, other_returns = np.random.default_rng(0).normal(
        0, 0.01, size=(2, 40)
    )
    daily_df = make_daily_df(
        spark,
        pd.DataFrame({"lead": leader_returns, "free": other_returns, "flat": 0.0}),
    )
    price_expr = "IF(id = 'flat', pow(2, datediff(date, '2025-01-01')), current_price)"
    daily_df = daily_df.selectExpr(
        "row_id", "id", "date", f"{price_expr} AS current_price"
    )
    universe_df = make_df(spark, "universe", [asset("lead"), asset("flat")])
    actual_df = comovement.find_top_correlations(universe_df, daily_df)
    assert records(actual_df, "id", "leader_id") == [("free", "lead")]


def test_market_factor_matches_first_singular_vector(spark, any_dir):
    returns = log_returns(load_close_matrix(any_dir))
    normalized = unit_vectors(returns)
    loadings = normalized.T @ np.linalg.svd(normalized, full_matrices=False)[0][:, 0]
    loadings *= np.sign(loadings.sum())
    actual = research.market_factor(spark, any_dir).toPandas().set_index("id")
    assert sorted(actual.index) == sorted(normalized.columns)
    np.testing.assert_allclose(actual.loading, loadings[actual.index], atol=1e-9)
    np.testing.assert_allclose(actual.explained_share, np.mean(loadings**2))
    np.testing.assert_array_equal(actual.observations, returns.count()[actual.index])


def test_near_duplicate_groups_match_brute_force(spark, any_dir):
    expected = brute_force_groups(log_returns(load_close_matrix(any_dir)), 0.9)
    assert records(research.twin_asset_groups(spark, any_dir)) == expected


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_near_duplicate_chains_and_dense_clusters_merge_across_tiles(
    spark, many_partitions, planted_returns, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(distribution, "BROADCAST_ROWS", broadcast_rows)
    expected = brute_force_groups(planted_returns, 0.9)
    assert {1, 2, 40, 80} <= {size for _, _, size in expected}
    daily_df = make_daily_df(spark, planted_returns)
    assert (
        records(twins.find_near_duplicate_groups(daily_df, tile_assets=16)) == expected
    )


def test_lsh_near_duplicate_groups_match_brute_force(spark, planted_returns):
    actual_df = twins.find_near_duplicate_groups(
        make_daily_df(spark, planted_returns), miss_rate=1e-4
    )
    assert records(actual_df) == brute_force_groups(planted_returns, 0.9)


def test_deduplicated_momentum_counts_each_group_once(spark, data_dir):
    groups = brute_force_groups(log_returns(load_close_matrix(data_dir)), 0.9)
    duplicate_ids = [
        asset_id for asset_id, group_id, _ in groups if asset_id != group_id
    ]
    daily_df = Warehouse.at(spark, data_dir).daily.read()
    expected_df = momentum.summarize_by_cycle(
        daily_df.where(~daily_df.id.isin(duplicate_ids))
    )
    assert duplicate_ids
    assert_same_rows(research.momentum_without_twins(spark, data_dir), expected_df)


def assert_high_recall(actual, expected):
    pairs = {(a, b): cosine for a, b, cosine in actual}
    assert len(pairs) == len(actual) >= 0.97 * len(expected)
    assert pairs == pytest.approx({pair: expected[pair] for pair in pairs})


def test_similar_pairs_have_high_recall_and_no_false_positives(spark, any_dir):
    expected = brute_force_similar_pairs(log_returns(load_close_matrix(any_dir)), 0.85)
    assert_high_recall(
        research.approx_similar_assets(spark, any_dir).collect(), expected
    )


def test_splitting_skewed_buckets_preserves_all_pairs(spark, planted_returns):
    daily_df = make_daily_df(spark, planted_returns)
    expected = brute_force_similar_pairs(planted_returns, 0.85)
    actual = records(similarity.find_similar_pairs(daily_df, chunk_assets=10))
    assert actual == records(similarity.find_similar_pairs(daily_df))
    assert_high_recall(actual, expected)
    borderline = {pair: cosine for pair, cosine in expected.items() if cosine < 0.92}
    assert_high_recall([row for row in actual if row[2] < 0.92], borderline)


@pytest.mark.parametrize("assets", [0, 500, 10**6, 10**9])
def test_banding_meets_target_miss_rate_for_any_asset_count(assets):
    banding = similarity.Banding.choose(assets, threshold=0.85, miss_rate=0.01)
    bit_match_prob = 1 - np.arccos(0.85) / np.pi
    assert (1 - bit_match_prob**banding.bits) ** banding.bands <= 0.01
