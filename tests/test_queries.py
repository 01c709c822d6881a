"""Test each named query against its reference SQL, where defined, and on empty tables."""

import sys

import pytest

from candleworks.queries import discover_queries
from candleworks.schemas import LANDED_TABLES
from tests.comparison import assert_same_rows, run_queries_concurrently, run_sql
from tests.made_up_market import write_table

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


def _get_selected_queries(request, test_func):
    """Return the queries selected for ``test_func``, so those deselected by ``-k`` are not run."""
    items = (item for item in request.session.items if item.function is test_func)
    return {(name := item.callspec.params["name"]): QUERIES[name] for item in items}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_queries_concurrently(
        spark, data_dir, _get_selected_queries(request, test_query_equals_its_sql)
    )


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory):
    empty_data_dir = tmp_path_factory.mktemp("empty")
    for table, schema in LANDED_TABLES.items():
        write_table(empty_data_dir / f"{table}.parquet", schema, [])
    return run_queries_concurrently(
        spark,
        str(empty_data_dir),
        _get_selected_queries(request, test_no_input_gives_no_rows),
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_equals_its_sql(results, data_dir, name):
    expected = run_sql(data_dir, REFERENCE_SQL[name])
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_no_input_gives_no_rows(results_without_input, name):
    assert results_without_input[name].result().num_rows == 0
