"""Data and schema reconciliation between order tables."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.errors import VerificationError
from ordersieve.functions.money import TOLERANCE, amounts_match, stable_sum
from ordersieve.operators.compare import checksum, row_diff, union_with_label
from ordersieve.session import run_concurrently
from ordersieve.sources.inputs import inline_rows

_READBACK_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, amount_before double, "
    "amount_after double, differing_rows bigint, matches boolean"
)


def compare_province_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `<name>_rows` and `<name>_amount` per province, null where it is absent."""
    totals = (
        union_with_label(
            {name: df.select("province", "amount") for name, df in tables.items()},
            "side",
        )
        .groupBy("province", "side")
        .agg(F.count("*").alias("rows"), stable_sum(F.col("amount")).alias("amount"))
    )
    return totals.groupBy("province").agg(
        *(
            F.max(F.when(F.col("side") == name, F.col(metric))).alias(
                f"{name}_{metric}"
            )
            for metric in ("rows", "amount")
            for name in tables
        )
    )


def province_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare row counts and total amounts of two typed tables, with a `verdict` per province."""
    totals_match = (F.col("source_rows") == F.col("copy_rows")) & amounts_match(
        F.col("source_amount"), F.col("copy_amount")
    )
    verdict = (
        F.when(F.isnull("copy_rows"), "SOURCE_ONLY")
        .when(F.isnull("source_rows"), "COPY_ONLY")
        .when(totals_match, "SAME")
        .otherwise("DIFFERENT")
    )
    return compare_province_totals({"source": source, "copy": target}).withColumn(
        "verdict", verdict
    )


def readback_report(
    source: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile each stored table with `source` on row count, total amount and differing rows.

    Each table is scanned once to compute a checksum over all its values. Only tables that
    mismatch are then shuffled to count their differing rows.
    """
    metrics = (
        F.count("*").alias("row_count"),
        stable_sum(F.col("amount")).alias("amount"),
        checksum(source.columns).alias("checksum"),
    )
    scans = (df.agg(*metrics).first for df in (source, *stored_tables.values()))
    expected, *stored_metrics = run_concurrently(source.sparkSession, *scans)

    def compare_table(name: str, actual: Row) -> tuple:
        diff_count = 0
        if (expected.row_count, expected.checksum) != (
            actual.row_count,
            actual.checksum,
        ):
            diff_count = (
                row_diff(source, stored_tables[name]).agg(F.sum("surplus")).first()[0]
            )
        matches = diff_count == 0 and math.isclose(
            expected.amount, actual.amount, rel_tol=0, abs_tol=TOLERANCE
        )
        counts = (expected.row_count, actual.row_count)
        amounts = (expected.amount, actual.amount)
        return name, *counts, *amounts, diff_count, matches

    return inline_rows(
        source.sparkSession,
        list(map(compare_table, stored_tables, stored_metrics)),
        _READBACK_SCHEMA,
    )


def schema_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each table's columns with their position, data type and non-null count."""

    def describe_columns(df: DataFrame) -> DataFrame:
        columns = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.lit(data_type).alias("data_type"),
                F.count(name).alias("filled_rows"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))

    return union_with_label(
        {name: describe_columns(df) for name, df in tables.items()}, "table_name"
    )


def schema_drift(expected_schema: StructType, actual_schema: StructType) -> list[str]:
    """Return a message per missing column, extra column or type mismatch, ignoring column order."""
    expected, actual = (
        {f.name: f.dataType.simpleString() for f in s}
        for s in (expected_schema, actual_schema)
    )
    type_mismatches = [
        name for name in expected if name in actual and actual[name] != expected[name]
    ]
    return [
        *(f"{name} is missing" for name in expected if name not in actual),
        *(f"{name} is extra" for name in actual if name not in expected),
        *(
            f"{name} is {actual[name]}, not {expected[name]}"
            for name in type_mismatches
        ),
    ]


def require_schemas(
    expected_ddls: Mapping[str, str], stored_tables: Mapping[str, DataFrame]
) -> None:
    """Raise `VerificationError` unless each named table has exactly its DDL's columns and types."""
    for name, ddl in expected_ddls.items():
        if drift := schema_drift(StructType.fromDDL(ddl), stored_tables[name].schema):
            raise VerificationError(f"{name}: {'; '.join(drift)}")


def require_matches(report: DataFrame, error_prefix: str) -> None:
    """Raise `VerificationError` with sample mismatches unless `matches` is true for every row."""
    if mismatches := report.filter("matches IS NOT TRUE").take(5):
        raise VerificationError(f"{error_prefix}: {mismatches}")
