"""Check sketch and bootstrap estimates against reference values from pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from daymark.queries import dashboard, feed, research
from daymark.reports.dashboard import RETURN_QUANTILES
from daymark.schemas import HORIZONS
from tests.brute_force import load_close_matrix, to_long_format, percent_returns


def assert_near_quantile(estimate, values, quantile, slack):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert len(ranks)
    assert np.abs(ranks - quantile * len(values)).min() <= slack * len(values) + 1


def test_approx_return_quantiles_are_observed_values_within_rank_tolerance(
    spark, any_dir
):
    closes = load_close_matrix(any_dir)
    returns = {
        days: percent_returns(closes, days).dropna(how="all") for days in HORIZONS
    }
    rows = dashboard.approx_return_quantiles(spark, any_dir).collect()
    assert len(rows) == sum(len(matrix) for matrix in returns.values())
    for row in rows:
        values = returns[row.horizon_days].loc[row.date].dropna()
        assert row.assets == len(values)
        for name, quantile in RETURN_QUANTILES.items():
            assert_near_quantile(row[name], values, quantile, slack=0.01)


def test_feed_profile_approximates_exact_counts_and_delays(spark, any_dir):
    samples = pd.read_parquet(f"{any_dir}/price_samples.parquet")
    samples_by_date = dict(list(samples.groupby(samples.received_at.dt.date)))
    rows = feed.approx_feed_profile(spark, any_dir).collect()
    assert {row.received_date for row in rows} == samples_by_date.keys()
    for row in rows:
        day_samples = samples_by_date[row.received_date]
        assert row.deliveries == len(day_samples)
        assert row.assets == pytest.approx(day_samples.id.nunique(), rel=0.05, abs=2)
        distinct_count = len(day_samples.drop_duplicates(["id", "timestamp_ms"]))
        assert row.samples == pytest.approx(distinct_count, rel=0.05, abs=2)
        delays = (
            day_samples.received_at.dt.as_unit("ms").astype("int64")
            - day_samples.timestamp_ms
        )
        assert_near_quantile(row.delay_p50_ms, delays, 0.5, slack=0.002)
        assert_near_quantile(row.delay_p99_ms, delays, 0.99, slack=0.002)


def test_momentum_confidence_interval_matches_larger_bootstrap(spark, any_dir):
    closes = load_close_matrix(any_dir)
    rows = research.momentum_confidence(spark, any_dir).collect()
    assert sorted(rows) == sorted(
        research.momentum_confidence(spark, any_dir).collect()
    )
    assert sorted(row.horizon_days for row in rows) == list(HORIZONS)
    for row in rows:
        direction = np.sign(closes.diff(row.horizon_days)).replace(0, np.nan)
        direction_pairs = to_long_format(
            past=direction, coming=direction.shift(-row.horizon_days)
        )
        hits = direction_pairs.past == direction_pairs.coming
        assert (row.observations, row.hit_rate) == (
            len(hits),
            pytest.approx(hits.mean()),
        )

        monthly_counts = hits.groupby(
            [date.replace(day=1) for date, _ in hits.index]
        ).agg(["sum", "size"])
        draws = np.random.default_rng(0).integers(
            len(monthly_counts), size=(100_000, len(monthly_counts))
        )
        totals = monthly_counts.to_numpy()[draws].sum(axis=1)
        bounds = np.quantile(totals[:, 0] / totals[:, 1], [0.01, 0.05, 0.95, 0.99])
        assert bounds[0] <= row.lower_bound <= bounds[1]
        assert bounds[2] <= row.upper_bound <= bounds[3]
