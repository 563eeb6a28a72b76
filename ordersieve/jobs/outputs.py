"""Write the order tables shared by the quality job and the report job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.compare import union_with_label
from ordersieve.operators.validation import get_failed_rows, get_passed_rows
from ordersieve.session import run_concurrently
from ordersieve.sources.parquet_tables import (
    get_partition_stats,
    read_by_province,
    read_table,
    write_by_province,
    write_table,
)

VALID_TABLE = "valid_orders"
PARTITIONED_TABLE = "valid_orders_partitioned"
QUARANTINE_TABLE = "invalid_orders"
REPORT = "province_report"
REPORT_CSV = "province_report_csv"
TYPED_ORDERS_SCHEMA = (
    "order_id bigint, customer_id string, province string, amount double, status string, "
    "order_date string"
)


def _store(tables: dict[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Write the tables concurrently and read each back, inferring its schema from its files."""
    spark = tables[VALID_TABLE].sparkSession

    def make_write_task(table_name: str) -> Callable[[], DataFrame]:
        is_partitioned = table_name == PARTITIONED_TABLE
        write = write_by_province if is_partitioned else write_table
        read = read_by_province if is_partitioned else read_table

        def write_and_read_back() -> DataFrame:
            write(tables[table_name], f"{output}/{table_name}")
            return read(spark, f"{output}/{table_name}")

        return write_and_read_back

    return dict(
        zip(tables, run_concurrently(spark, *map(make_write_task, tables)), strict=True)
    )


def write_valid_orders(valid_df: DataFrame, output: str) -> dict[str, DataFrame]:
    """Overwrite the unpartitioned and partitioned tables. `valid_df` is read twice, so cache it."""
    return _store({VALID_TABLE: valid_df, PARTITIONED_TABLE: valid_df}, output)


def write_valid_and_quarantined(
    validated_df: DataFrame, output: str, quarantine_columns: tuple[str, ...] = ("*",)
) -> dict[str, DataFrame]:
    """Overwrite both valid order tables and the quarantine table.

    `validated_df` is read three times, so cache it.
    """
    valid_df = get_passed_rows(validated_df)
    invalid_df = get_failed_rows(validated_df).select(*quarantine_columns)
    return _store(
        {
            VALID_TABLE: valid_df,
            PARTITIONED_TABLE: valid_df,
            QUARANTINE_TABLE: invalid_df,
        },
        output,
    )


def get_storage_layout(stored_tables: dict[str, DataFrame]) -> DataFrame:
    """Return row, file and byte counts for the unpartitioned table and each province partition."""
    unpartitioned_stats_df = get_partition_stats(stored_tables[VALID_TABLE]).select(
        F.lit(None).cast("string").alias("province"), "*"
    )
    return union_with_label(
        {
            VALID_TABLE: unpartitioned_stats_df,
            PARTITIONED_TABLE: get_partition_stats(
                stored_tables[PARTITIONED_TABLE], "province"
            ),
        },
        "table_name",
    )
