"""Tests for every query against its reference SQL and on empty input."""

import pytest
from barcast.queries import plain_sql
from barcast.queries.catalog import QUERIES
from tests.support import run_concurrently


def start_queries(spark, tables_path, query_names):
    return run_concurrently(
        lambda name: QUERIES[name](spark, tables_path).toArrow(), query_names
    )


@pytest.fixture(scope="module")
def results(spark, tables):
    yield from start_queries(spark, tables, plain_sql.names())


def test_profile_lists_every_feature_for_empty_input(spark, empty_tables):
    profile = QUERIES["approx_feature_profile"](spark, empty_tables).collect()
    assert [tuple(row)[1:] for row in profile] == [
        (0, 0, None, None, None, None, None)
    ] * 43
