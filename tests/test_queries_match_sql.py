"""Tests that queries with exact results match their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barhouse.queries import sql
from barhouse.queries.catalog import all_queries
from tests.support import assert_matches_sql, get_physical_plan

# Queries with an arbitrary generated ID: query name -> (SQL statement for the other columns, ID column to ignore).
QUERIES_WITH_PARTIAL_SQL = {
    "close_run_log": ("closed_run_log", "log_id"),
    "ingest_prices": ("loaded_bars", "batch_id"),
    "publish_prices": ("published_prices", "price_id"),
    "register_listings": ("registered_stocks", "stock_id"),
    "watchlist_apply": ("final_watchlist", "watchlist_id"),
}
QUERIES_WITH_SQL = [
    name for name in all_queries() if name in (*sql.names(), *QUERIES_WITH_PARTIAL_SQL)
]


def compare(session, data_dir, name):
    statement, ignored_column = QUERIES_WITH_PARTIAL_SQL.get(name, (name, ""))
    result = all_queries()[name](session, data_dir).drop(ignored_column)
    assert_matches_sql(result, data_dir, statement)
    assert not any(
        join in get_physical_plan(result)
        for join in ("CartesianProduct", "NestedLoopJoin")
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, as_if_large, sample_path, awkward_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since a single comparison leaves most cores idle."""
    inputs = {
        "sample": (spark, sample_path),
        "awkward": (as_if_large, awkward_dir),
        "empty": (spark, empty_dir),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            compare, *inputs[case["tables"]], case["name"]
        )
        for case in cases
        if inputs[case["tables"]][1]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, tables, name):
    if (tables, name) not in comparisons:
        pytest.skip("TEST_DATA_DIR is not set")
    comparisons[tables, name].result()
