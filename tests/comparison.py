"""Helpers to run DuckDB SQL on the input tables and compare results as multisets of rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordersieve.sources.inputs import TABLE_SCHEMAS, input_path

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = input_path(data_dir, name)
        pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_key(row: tuple) -> tuple:
    """Sort on floats last so that rounding differences do not change the row order."""
    non_floats = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_floats, tuple(value for value in row if isinstance(value, float))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual_rows) == len(expected), list(set(actual_rows) ^ set(expected))[:5]
    for row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert (
            result.dtypes == expected_dtypes
        ), f"{result.dtypes} instead of {expected_dtypes}"
        assert_same_rows(result, expected.fetchall())
