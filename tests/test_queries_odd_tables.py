"""Check every query against its reference SQL on edge cases, using plans for large, skewed data."""

import pytest

from ordersieve.queries.catalog import QUERIES
from tests.statements import start_checks


@pytest.fixture(scope="module")
def checks(request, strained_spark, odd_tables):
    yield from start_checks(request, strained_spark, odd_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_case_rows(checks, name):
    checks[name].result()
