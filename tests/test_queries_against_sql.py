"""Test that each query with reference SQL returns the same columns, types and rows as DuckDB."""

import pytest

from lotwatch.queries.catalog import discover_queries
from tests.compare import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [
    query for query in discover_queries().values() if get_reference_sql(query)
]


def test_most_queries_have_reference_sql():
    assert len(QUERIES_WITH_SQL) >= 79


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, query, data_dir):
    assert_matches_sql(result, get_reference_sql(query), data_dir)
