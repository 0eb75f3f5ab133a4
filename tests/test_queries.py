"""Tests that catalog queries match their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, run_sql
from wattledger.plans.catalog import QUERIES, get_reference_sql

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield query futures for the selected tests, run concurrently as each is mostly idle."""

    def run_query(name: str, data: str):
        return QUERIES[name](spark, folders[data]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, data):
    assert_tables_equal(
        results[name, data].result(), run_sql(folders[data], get_reference_sql(name))
    )


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_is_empty_iff_input_is_empty(results, name, data):
    assert (results[name, data].result().num_rows == 0) == (data == "empty")
