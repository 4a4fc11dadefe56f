"""Test that every query runs on sample, edge-case and empty data, and matches its reference SQL if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillvoice.queries import all_queries, duckdb_sql

QUERIES = all_queries()
# Queries on data this small spend most of their time waiting, so several can run concurrently in one session.
MAX_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected tests' queries up front and yield their futures, keyed by query name and dataset."""

    def run_query(name, data):
        return QUERIES[name](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(results, folders, name, data):
    result = results.pop((name, data)).result()
    if duckdb_sql.has_sql(name):
        assert_matches_sql(result, name, folders[data])
