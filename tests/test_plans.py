"""Check physical plans for problems that would otherwise surface only on large data."""

from __future__ import annotations

import re

import pytest

from daymark.queries import catalog
from tests.plans import plan_text

QUERIES = catalog.get_queries()

SHUFFLE_BUDGETS = {
    "nearest_midnight": 2,
    "midnight_returns": 2,
    "returns_by_calendar": 2,
    "returns_by_rows": 1,
    "rolling_volatility": 2,
    "momentum_persistence": 2,
    "max_drawdown": 2,
    "asset_name_history": 2,
    "dashboard_monthly": 2,
    "missing_day_spans": 2,
    "return_streaks": 4,
    "intraday_volatility": 3,
    "align_series": 1,
    "conform_schema": 2,
    "attempt_log": 1,
}


def nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_plans_are_jvm_only_and_within_shuffle_budget(spark, data_dir, name):
    plan = plan_text(QUERIES[name](spark, data_dir))
    assert nodes(plan, "Exchange") <= SHUFFLE_BUDGETS[name]
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "passes"),
    [("align_series", 1), ("failures_to_queue", 2), ("run_totals", 1)],
)
def test_json_body_is_parsed_once_per_pass(spark, data_dir, name, passes):
    assert plan_text(QUERIES[name](spark, data_dir)).count("from_json(") == passes


def test_daily_job_pushes_down_job_and_date_filters(spark, data_dir):
    plan = plan_text(QUERIES["attempt_log"](spark, data_dir))
    pushed_filters = "".join(re.findall("PushedFilters.*", plan))
    for predicate in (
        "EqualTo(job,daily)",
        "GreaterThanOrEqual(fetched_at",
        "LessThan(fetched_at",
    ):
        assert predicate in pushed_filters
    assert "EqualTo(date,2026-01-15)" in pushed_filters


def test_research_query_prunes_unused_columns(spark, data_dir):
    plan = plan_text(QUERIES["momentum_persistence"](spark, data_dir))
    assert (
        "ReadSchema: struct<row_id:bigint,id:string,date:date,current_price:double>"
        in plan
    )
    assert nodes(plan, "Window") == 1


def test_top_movers_applies_partial_limit_before_shuffle(spark, data_dir):
    assert ", 10, Partial" in plan_text(
        QUERIES["dashboard_top_movers"](spark, data_dir)
    )
