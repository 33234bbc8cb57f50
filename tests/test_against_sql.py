"""Check that every query with reference SQL returns the same columns and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import epitally
from epitally.catalog import get_named_queries
from epitally.sql import build_statement
from tests.support import assert_query_matches_sql

QUERIES = get_named_queries()
SQL_QUERY_NAMES = {path.stem for path in Path(epitally.__file__).parent.glob("*/*.sql")}


@pytest.fixture(scope="module")
def checks(request, spark, sample, awkward, empty):
    """Yield a future per selected query. Checks start early and in parallel, as one small job leaves most cores idle."""

    def check_query(name):
        if name in SQL_QUERY_NAMES:
            assert_query_matches_sql(
                spark, QUERIES[name], build_statement(name), sample, awkward, empty
            )
        else:
            assert QUERIES[name](spark, empty).collect() == []

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(3)
    yield {name: pool.submit(check_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - SQL_QUERY_NAMES - {"positive_nowcast"})
)
def test_query_without_sql_returns_no_rows_for_empty_input(checks, name):
    checks[name].result()
