"""Test every catalog query against its equivalent SQL and on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from daymark.queries import catalog
from tests.awkward import EdgeCaseTableGenerator
from tests.builders import list_files_recursively, write_shuffled_tables
from tests.compare import assert_same_rows, run_sql

QUERIES = catalog.get_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.get_equivalent_sql(name)]


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, empty_dir, tmp_path_factory):
    """Yield dataset directories by name, then verify that no query left files in them."""
    dataset_dirs = {
        "sample": data_dir,
        "awkward": awkward_dir,
        "scattered": write_shuffled_tables(
            tmp_path_factory.mktemp("parts"), **EdgeCaseTableGenerator(4).all()
        ),
        "empty": empty_dir,
    }
    files_before = [list_files_recursively(folder) for folder in dataset_dirs.values()]
    yield dataset_dirs
    assert [
        list_files_recursively(folder) for folder in dataset_dirs.values()
    ] == files_before


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries concurrently, since each uses one core on small tables."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "scattered"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(results, folders, name, tables):
    expected = run_sql(catalog.get_equivalent_sql(name), folders[tables])
    result = results[name, tables].result()
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(results, name, tables):
    rows = [tuple(row.values()) for row in results[name, tables].result().to_pylist()]
    assert rows == ([(0, 0, 0, 0)] if name == "run_totals" else [])
