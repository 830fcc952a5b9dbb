"""Check each query that has a SQL equivalent against its reference SQL."""

import pytest

from ledger_marts.llm import queries
from ledger_marts.llm.specification import get_query_sql
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.text_without_boilerplate,
        queries.near_duplicate_documents,
        queries.near_duplicate_vectors,
    ],
)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_matches_sql(query(spark, corpus), corpus, get_query_sql(query.__name__))
