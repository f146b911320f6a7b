import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.sql_check import assert_matches_sql
from trusswork.queries.catalog import discover_queries

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    data_dir = str(data_root / "sf0.001")

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), SQL_BY_QUERY[name], data_dir)

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
