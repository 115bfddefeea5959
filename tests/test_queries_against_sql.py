"""Tests that every query with reference SQL returns exactly the same result as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from acuity.errors import DataError
from acuity.queries.catalog import all_queries, get_reference_sql
from tests.support import assert_tables_equal, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
QUERIES_REQUIRING_ROWS = {
    "fit_vocabulary",
    "tfidf_weights",
    "evaluate_model",
    "compare_model_versions",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case, run concurrently because scheduling overhead dominates small queries."""

    def run_query(name, data_dir):
        return QUERIES_WITH_SQL[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["tables", "awkward_tables", "empty_tables"])
def test_query_matches_reference_sql(request, results, data, name):
    if data == "empty_tables" and name in QUERIES_REQUIRING_ROWS:
        with pytest.raises(DataError):
            results[name, data].result()
    else:
        assert_tables_equal(
            results[name, data].result(),
            run_sql(
                request.getfixturevalue(data), get_reference_sql(QUERIES_WITH_SQL[name])
            ),
        )
