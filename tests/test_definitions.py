"""Test queries against their reference SQL on clean and messy data, and check that they handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_reference_sql
from wattweave.cli import QUERIES
from wattweave.queries.definitions import has_sql_definition

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates the runtime of small queries."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, data):
    result = results[name, data].result()
    assert result.num_rows > 0
    assert_matches_reference_sql(name, result, request.getfixturevalue(data))


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(results, name, data):
    assert results[name, data].result().num_rows == 0
