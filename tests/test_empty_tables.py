"""Tests that every query handles empty tables, since a market has no rows on its first day."""

import pytest

from lotwatch.queries.catalog import discover_queries
from tests import odd_market
from tests.compare import assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return odd_market.write(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("query", discover_queries().values())
def test_query_runs_on_empty_tables(result, query, data_dir):
    if get_reference_sql(query):
        assert_matches_sql(result, get_reference_sql(query), data_dir)
    else:
        assert result.columns and not result.rows
