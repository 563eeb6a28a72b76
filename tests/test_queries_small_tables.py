"""Check every query against its reference SQL on the supplied sample tables."""

import pytest

from ordersieve.queries.catalog import QUERIES
from tests.statements import start_checks


@pytest.fixture(scope="module")
def checks(request, spark, small_tables):
    yield from start_checks(request, spark, small_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
