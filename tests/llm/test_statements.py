"""Compare corpus queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from ordersieve.llm import queries
from ordersieve.sources.inputs import input_path

STATEMENTS = {
    queries.warc_round_trip: queries.ARCHIVED_PAGES_SQL,
    queries.substring_dedup: queries.WORDS_OUTSIDE_REPEATS_SQL,
    queries.backoff_scores: queries.LEFT_OUT_TRIGRAM_SCORES_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, small_tables, query):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            path = input_path(small_tables, name)
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        expected = sorted(conn.execute(STATEMENTS[query]).fetchall())
    actual = sorted(map(tuple, query(spark, small_tables).collect()))
    assert actual == [pytest.approx(row) for row in expected]
