"""Inspect the output of the quality and report jobs using only the stored files."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.functions.money import sum_where
from ordersieve.jobs.outputs import (
    PARTITIONED_TABLE,
    QUARANTINE_TABLE,
    REPORT_CSV,
    VALID_TABLE,
)
from ordersieve.jobs.quality import QUALITY_TABLES, run_quality_job
from ordersieve.jobs.report import REPORT_TABLES, run_report_job
from ordersieve.operators.compare import union_with_label
from ordersieve.plans.reconcile import schema_drift
from ordersieve.plans.reports import level_distribution
from ordersieve.session import run_concurrently
from ordersieve.sources.csv_files import read_report_csv
from ordersieve.sources.parquet_tables import read_by_province, read_table
from ordersieve.sources.scratch import materialize

log = logging.getLogger(__name__)

PREVIEW_ROWS = 15
Show = Callable[[str, DataFrame], None]


def log_rows(title: str, rows: DataFrame) -> None:
    """Log the first `PREVIEW_ROWS` rows."""
    log.info("%s: %s", title, [row.asDict() for row in rows.take(PREVIEW_ROWS)])


def _compute_table_stats(
    spark: SparkSession, output_dir: str, name: str, expected_schema: StructType
) -> DataFrame:
    path = f"{output_dir}/{name}"
    if name == REPORT_CSV:
        df = read_report_csv(spark, path, expected_schema)
    else:
        df = (read_by_province if name == PARTITIONED_TABLE else read_table)(
            spark, path
        )
    drift = schema_drift(expected_schema, df.schema)
    amount_columns = [
        F.col(column) for column in ("amount", "total_amount") if column in df.columns
    ]
    amount = F.coalesce(*amount_columns, F.lit(None)).try_cast("double")
    partition_count = (
        F.count_distinct(F.struct("province"))
        if name == PARTITIONED_TABLE
        else F.lit(0)
    )
    return df.withColumn("amount", amount).agg(
        F.count("*").alias("row_count"),
        sum_where(F.col("amount") > 0).alias("positive_amount"),
        partition_count.cast("bigint").alias("province_folders"),
        F.lit(len(df.inputFiles())).cast("bigint").alias("file_count"),
        F.lit(not drift).alias("schema_matches"),
        F.lit("; ".join(drift)).alias("schema_drift"),
    )


def inspect_outputs(
    spark: SparkSession,
    output_dir: str,
    expected_schemas: Mapping[str, str],
    show: Show = log_rows,
) -> DataFrame:
    """Show a job's rejected rows, its order levels if it has them, and its `declared` tables.

    Returns per table the rows, positive amount, province folders and files, and how its columns
    drift from those declared.
    """
    schemas = {name: StructType.fromDDL(ddl) for name, ddl in expected_schemas.items()}
    stats = {
        name: _compute_table_stats(spark, output_dir, name, schema)
        for name, schema in schemas.items()
    }
    summary = materialize(union_with_label(stats, "table_name"))
    show("stored tables", summary)
    rejected, valid = (
        read_table(spark, f"{output_dir}/{name}")
        for name in (QUARANTINE_TABLE, VALID_TABLE)
    )
    show(f"{rejected.count()} rejected rows, among them", rejected.limit(PREVIEW_ROWS))
    if "order_level" in valid.columns:
        show("orders per level", level_distribution(valid))
    return summary


def run_inspection_job(
    spark: SparkSession,
    orders_path: str,
    customers_path: str,
    quality_output_dir: str,
    report_output_dir: str,
    multi_line: bool = False,
) -> DataFrame:
    """Run the quality and report jobs on the same CSV files, then inspect their outputs."""
    if quality_output_dir.rstrip("/") == report_output_dir.rstrip("/"):
        raise ValueError(
            "the jobs write tables of the same names, so each needs its own output"
        )
    run_concurrently(
        spark,
        lambda: run_quality_job(
            spark, orders_path, quality_output_dir, multi_line=multi_line
        ),
        lambda: run_report_job(
            spark, orders_path, customers_path, report_output_dir, multi_line
        ),
    )
    summaries = {
        "QUALITY": inspect_outputs(spark, quality_output_dir, QUALITY_TABLES),
        "REPORT": inspect_outputs(spark, report_output_dir, REPORT_TABLES),
    }
    return union_with_label(summaries, "job_name")
