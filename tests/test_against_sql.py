"""Check that every query with a SQL equivalent returns the same result as that SQL.

Each query runs on typical data, and on edge-case data using the large-table code paths.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.sql_support import assert_same_table, get_queries_with_sql, run_sql

QUERIES = get_queries_with_sql()


@pytest.fixture(scope="module")
def results(request, spark, large_scale_spark, small_dir, awkward_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    setups = {
        "ordinary": (spark, small_dir),
        "awkward": (large_scale_spark, awkward_dir),
    }

    def run_case(name: str, tables: str):
        (query, sql), (session, data_dir) = QUERIES[name], setups[tables]
        return query(session, data_dir).toArrow(), run_sql(data_dir, sql)

    pool = ThreadPoolExecutor(4)
    futures: dict[tuple[str, str], Future] = {}
    for item in request.session.items:
        if item.module is request.module:
            case = item.callspec.params["name"], item.callspec.params["tables"]
            futures[case] = pool.submit(run_case, *case)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_query_matches_reference_sql(results, name, tables):
    actual, expected = results[name, tables].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
