"""Compare every query that has an exact expected result with its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.queries.catalog import QUERIES
from orderloom.queries.checking import SQL_FILES
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_table,
    expected_table,
    settings,
)

QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_FILES]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in SQL_FILES]
# The edge-case dataset also exercises the query plans intended for large data.
SETTINGS_BY_DATASET = {"shop": {}, "odd_shop": LARGE_DATA_SETTINGS, "empty_shop": {}}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def comparisons(request, spark, shared_cleaning):
    """Run the selected comparisons concurrently on one dataset and return completed futures by query name."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
        and test.callspec.params["comparisons"] == request.param
    ]

    def assert_matches_sql(name):
        assert_same_table(
            QUERIES[name](spark, data_dir).toArrow(), expected_table(name, data_dir)
        )

    with settings(spark, SETTINGS_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            name: pool.submit(assert_matches_sql, name) for name in selected_queries
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_reference_sql_accept_empty_tables(
    spark, shared_cleaning, empty_shop, name
):
    grand_total_rows = 1 if name == "approx_distinct_overview" else 0
    assert QUERIES[name](spark, empty_shop).toArrow().num_rows == grand_total_rows
