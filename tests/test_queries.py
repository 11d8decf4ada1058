"""Tests that each query matches its reference SQL, where one is defined."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from epitally.queries import all_queries, get_query_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare_with_sql(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dir),
            get_query_sql(QUERIES_WITH_SQL[name]),
            data_dir,
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, tables): pool.submit(
            compare_with_sql, name, request.getfixturevalue(tables)
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward_tables", "hollow_tables", "small_tables"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(all_queries().keys() - QUERIES_WITH_SQL.keys()))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, hollow_tables, name):
    assert all_queries()[name](spark, hollow_tables).collect() == []
