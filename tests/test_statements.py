"""Test each catalog query against its reference DuckDB statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from vacancylake.plans.catalog import discover_queries
from vacancylake.plans.statements import has_statement

QUERIES = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, sample_dir), name, sample_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        query_names = (item.callspec.params["name"] for item in selected_tests)
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
