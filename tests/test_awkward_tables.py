"""Verify that every reference query returns rows on the edge-case tables."""

from tests.comparison import fetch_sql_rows
from tests.statements import STATEMENTS


def test_every_reference_query_returns_rows(odd_tables):
    empty_queries = [
        query.__name__
        for query, sql in STATEMENTS.items()
        if not fetch_sql_rows(odd_tables, sql)
    ]
    assert empty_queries == []
