"""Compare each catalog query with its SQL equivalent on sample tables and on edge-case tables with hot keys split."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries.catalog import all_queries, equivalent_sql
from tests.helpers import FORCE_SPLIT_SETTINGS, assert_same_rows, run_sql, settings

QUERIES = all_queries()
SQL = equivalent_sql()


def run_selected_queries(request, spark, data_dir: str) -> dict:
    """Run the selected tests' queries concurrently, since small inputs leave most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda name=name: QUERIES[name](spark, data_dir).toArrow()
            )
            for name in reversed(names)
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, data_root):
    return run_selected_queries(request, spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with settings(spark, FORCE_SPLIT_SETTINGS):
        return run_selected_queries(request, spark, odd_dir)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_sample_tables(sample_results, data_root, name):
    actual = sample_results[name].result()
    expected = run_sql(f"{data_root}/sf0.001", SQL[name])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_case_tables_with_hot_keys_split(
    odd_results, odd_dir, name
):
    assert_same_rows(odd_results[name].result(), run_sql(odd_dir, SQL[name]))
