"""Check that every query with a SQL equivalent matches that SQL's output in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from chartlake.queries import catalog
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def results(request):
    """Run each snapshot's selected queries concurrently, since one query leaves cores idle."""
    tests = (test for test in request.session.items if test.module is request.module)
    query_names = sorted({test.callspec.params["name"] for test in tests})

    @cache
    def run_queries(snapshot):
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(snapshot.query, name) for name in query_names}

    return run_queries


@pytest.mark.parametrize("name", list(filter(catalog.has_sql, catalog.QUERIES)))
def test_query_matches_reference_sql(snapshot, results, name):
    assert_same_rows(results(snapshot)[name].result(), snapshot.expected(name))
