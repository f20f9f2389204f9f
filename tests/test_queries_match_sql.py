"""Test that every query with an exact result matches its plain SQL reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from examtally.catalog import discover_queries
from examtally.plain_sql import has_plain_sql, plain_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if has_plain_sql(name)
}

# Individual steps are also covered by the jobs composed from them.
JOBS = [
    name for name, query in QUERIES.items() if not query.__module__.endswith("_steps")
]

CASES = [
    *((name, "dirty_dir") for name in QUERIES),
    *((name, "small_dir") for name in JOBS),
]

# Random grades contain no unusual jumps. Every other case must return a non-empty result.
EXPECTED_EMPTY_CASES = {("unusual_school_jumps", "dirty_dir")}


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit all selected queries up front, as running one at a time would leave most cores idle."""

    @inheritable_thread_target(spark)
    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    # Run streams serially: the first initializes Spark's Python callbacks, which is not thread-safe.
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        futures = {}
        for name, folder in ((case["name"], case["folder"]) for case in selected_cases):
            pool = stream_pool if name.startswith("stream_") else batch_pool
            futures[name, folder] = pool.submit(
                run_query, name, request.getfixturevalue(folder)
            )
        yield futures


@pytest.mark.parametrize("name, folder", CASES)
def test_query_matches_reference_sql(request, results, name, folder):
    expected = run_sql(plain_sql(name), request.getfixturevalue(folder))
    assert (expected.num_rows == 0) == ((name, folder) in EXPECTED_EMPTY_CASES)
    assert_same_rows(results[name, folder].result(), expected)
