"""Tests that every built-in query expressible in SQL exactly matches its reference SQL result."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledger_marts.queries.catalogue import QUERIES
from ledger_marts.queries.specification import load_sql_statements
from tests.helpers import assert_matches_sql

STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected cases concurrently, since query planning dominates on small tables."""

    def compare_with_sql(name: str, extract_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, extract_dir), extract_dir, STATEMENTS[name]
        )

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["extract"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, extract): pool.submit(
            compare_with_sql, name, request.getfixturevalue(extract)
        )
        for name, extract in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", ["bank_extract", "awkward_extract"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, extract):
    comparisons[name, extract].result()
