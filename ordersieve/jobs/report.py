"""Report job: build curated orders and the province report from order and customer files.

Overwrites `valid_orders`, `valid_orders_partitioned`, `invalid_orders`, `province_report` and
`province_report_csv` in the output directory.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.outputs import (
    PARTITIONED_TABLE,
    QUARANTINE_TABLE,
    REPORT,
    REPORT_CSV,
    TYPED_ORDERS_SCHEMA,
    VALID_TABLE,
    write_valid_and_quarantined,
)
from ordersieve.operators.validation import get_passed_rows
from ordersieve.plans.customers import build_customer_dimension
from ordersieve.plans.orders import (
    CURRENT_COLUMNS,
    ENRICHED_COLUMNS,
    accepted_orders,
    order_level,
)
from ordersieve.plans.reconcile import readback_report, require_matches, require_schemas
from ordersieve.plans.rejections import stage_counts, validate_orders_with_counts
from ordersieve.plans.reports import MEASURE_TYPES, order_report
from ordersieve.session import cached, run_concurrently
from ordersieve.sources.csv_files import (
    read_customers,
    read_orders,
    read_report_csv,
    write_report_csv,
)
from ordersieve.sources.parquet_tables import read_table, store_by_province, write_table

log = logging.getLogger(__name__)

_CURRENT_SCHEMA = (
    f"{TYPED_ORDERS_SCHEMA}, updated_at string, updated_at_ts timestamp_ntz"
)
_ENRICHED_SCHEMA = (
    f"{_CURRENT_SCHEMA}, customer_name string, customer_type string, order_level string"
)
REPORT_TABLES = {
    VALID_TABLE: _ENRICHED_SCHEMA,
    PARTITIONED_TABLE: _ENRICHED_SCHEMA,
    QUARANTINE_TABLE: f"{_CURRENT_SCHEMA}, error_reason string",
    REPORT: f"province string, {MEASURE_TYPES}",
    REPORT_CSV: f"province string, {MEASURE_TYPES}",
}


@dataclass(frozen=True)
class ReportRun:
    """Row counts per stage for one run, and the report as read back from storage."""

    stage_counts: dict[str, int]
    report: DataFrame


def _write_reports(accepted: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the report as Parquet and CSV, and read each back with the columns in its files."""
    spark = accepted.sparkSession
    report = write_table(
        order_report(accepted).orderBy("province"), f"{output_dir}/{REPORT}"
    )
    write_report_csv(report, f"{output_dir}/{REPORT_CSV}", sort_by="province")
    return {
        REPORT: read_table(spark, f"{output_dir}/{REPORT}"),
        REPORT_CSV: read_report_csv(spark, f"{output_dir}/{REPORT_CSV}", report.schema),
    }


def run_report_job(
    spark: SparkSession,
    orders_path: str,
    customers_path: str,
    output_dir: str,
    multi_line: bool = False,
) -> ReportRun:
    """Run the report job on CSV files. Raises `VerificationError` if a read-back check fails."""
    feed = read_orders(spark, orders_path, multi_line=multi_line)
    customers = read_customers(spark, customers_path, multi_line)
    with cached(validate_orders_with_counts(feed, customers)) as validated_with_counts:
        counts_by_stage = dict(stage_counts(validated_with_counts, customers).collect())
        log.info("rows per stage: %s", counts_by_stage)

        validated = validated_with_counts.select("*", order_level()).select(
            *ENRICHED_COLUMNS, "error_reason"
        )
        accepted = get_passed_rows(validated)
        stored, reports = run_concurrently(
            spark,
            lambda: write_valid_and_quarantined(
                validated, output_dir, (*CURRENT_COLUMNS, "error_reason")
            ),
            lambda: _write_reports(accepted, output_dir),
        )
        require_schemas(REPORT_TABLES, stored | reports)
        readback = readback_report(
            accepted, {name: stored[name] for name in (VALID_TABLE, PARTITIONED_TABLE)}
        )
    require_matches(readback, "the accepted orders changed in storage")
    log.info("stored and verified %d accepted orders", counts_by_stage["ACCEPTED"])
    return ReportRun(counts_by_stage, reports[REPORT])


def write_enriched_orders(
    feed: DataFrame, customers: DataFrame, path: str
) -> DataFrame:
    """Enrich accepted orders with customer details and order level.

    Overwrites the province-partitioned table at `path`.
    """
    enriched = accepted_orders(feed, customers, details=True).select(*ENRICHED_COLUMNS)
    stored = store_by_province(enriched, path)
    log.info(
        "%d orders have no customer name",
        stored.filter("customer_name IS NULL").count(),
    )
    return stored


def load_customers(
    spark: SparkSession, customers_path: str, table_path: str, multi_line: bool = False
) -> DataFrame:
    """Overwrite the deduplicated customer dimension from CSV files and return the stored table."""
    customers = read_customers(spark, customers_path, multi_line)
    stored, null_id_count = run_concurrently(
        spark,
        lambda: write_table(build_customer_dimension(customers), table_path),
        customers.filter("customer_id IS NULL").count,
    )
    duplicate_counts = stored.selectExpr(
        "count_if(source_rows > 1)", "count_if(conflicting)"
    ).first()
    log.info(
        "%d rows without an id; %d repeated ids, %d in conflict",
        null_id_count,
        *duplicate_counts,
    )
    return stored
