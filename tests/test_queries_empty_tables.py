"""Check every query against its reference SQL on empty tables."""

import pytest

from ordersieve.queries.catalog import QUERIES
from tests.statements import start_checks


@pytest.fixture(scope="module")
def checks(request, spark, empty_tables):
    yield from start_checks(request, spark, empty_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(checks, name):
    if name == "publish_orders_job":
        with pytest.raises(ValueError, match="holds no order rows"):
            checks[name].result()
    else:
        checks[name].result()
