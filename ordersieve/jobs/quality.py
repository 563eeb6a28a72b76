"""Data quality job: validate order files, write valid and quarantined rows, and verify the output.

Overwrites `valid_orders`, `valid_orders_partitioned`, `invalid_orders` and `province_totals` in the
output directory, plus `write_mode_trial` if rows are supplied for the append check.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.errors import VerificationError
from ordersieve.functions.money import amounts_match, stable_sum
from ordersieve.jobs.outputs import (
    PARTITIONED_TABLE,
    QUARANTINE_TABLE,
    TYPED_ORDERS_SCHEMA,
    VALID_TABLE,
    write_valid_and_quarantined,
)
from ordersieve.operators.validation import get_passed_rows
from ordersieve.plans.orders import validate_quality
from ordersieve.plans.reconcile import (
    require_matches,
    require_schemas,
    compare_province_totals,
)
from ordersieve.schemas import LEGACY_ORDER_COLUMNS
from ordersieve.session import cached, run_concurrently
from ordersieve.sources.csv_files import read_orders
from ordersieve.sources.inputs import inline_rows
from ordersieve.sources.parquet_tables import append_rows, write_table

log = logging.getLogger(__name__)

QUALITY_TABLES = {
    VALID_TABLE: TYPED_ORDERS_SCHEMA,
    PARTITIONED_TABLE: TYPED_ORDERS_SCHEMA,
    QUARANTINE_TABLE: f"{TYPED_ORDERS_SCHEMA}, error_reason string",
}
_WRITE_MODE_CHECK_SCHEMA = (
    "write_no int, write_mode string, row_count bigint, total_amount double"
)


@dataclass(frozen=True)
class QualityRun:
    """Input and output statistics for one run of the quality job."""

    rows_read: int
    null_counts: dict[str, int]
    valid_rows: int
    quarantined_rows: int
    province_totals: DataFrame


def verify_write_modes(
    base_rows: DataFrame, extra_rows: DataFrame, path: str
) -> DataFrame:
    """Overwrite with `base_rows`, append `extra_rows` and overwrite again, reading back each time.

    Raises `VerificationError` unless the row counts show that the append preserved the existing
    rows and the overwrite replaced them.
    """

    def compute_totals(df: DataFrame) -> tuple[int, float]:
        return tuple(df.agg(F.count("*"), stable_sum(F.col("amount"))).first())

    initial = compute_totals(write_table(base_rows, path))
    after_append = compute_totals(append_rows(extra_rows, path))
    after_overwrite = compute_totals(write_table(base_rows, path))
    log.info(
        "rows after overwrite, append, overwrite: %s",
        (initial[0], after_append[0], after_overwrite[0]),
    )
    if (
        after_append[0] != initial[0] + extra_rows.count()
        or after_overwrite[0] != initial[0]
    ):
        raise VerificationError(
            f"{path}: the writes left {initial}, {after_append} and {after_overwrite}"
        )
    results = [
        (1, "overwrite", *initial),
        (2, "append", *after_append),
        (3, "overwrite", *after_overwrite),
    ]
    return inline_rows(base_rows.sparkSession, results, _WRITE_MODE_CHECK_SCHEMA)


def _compute_province_totals(
    valid: DataFrame, stored: dict[str, DataFrame]
) -> DataFrame:
    tables = {
        "written": valid,
        "plain": stored[VALID_TABLE],
        "folder": stored[PARTITIONED_TABLE],
    }
    totals_match = F.lit(True)
    for name in ("plain", "folder"):
        totals_match &= F.col(f"{name}_rows") == F.col("written_rows")
        totals_match &= amounts_match(F.col(f"{name}_amount"), F.col("written_amount"))
    return compare_province_totals(tables).select(
        "province",
        F.col("plain_rows").alias("order_count"),
        F.col("plain_amount").alias("total_amount"),
        "folder_rows",
        F.coalesce(totals_match, F.lit(False)).alias("matches"),
    )


def run_quality_job(
    spark: SparkSession,
    orders_path: str,
    output_dir: str,
    append_check_rows: DataFrame | None = None,
    multi_line: bool = False,
) -> QualityRun:
    """Run the quality job on the first six columns of the CSV files at `orders_path`.

    If given, `append_check_rows` are appended to a separate copy of the valid rows to verify the
    storage's write modes. Raises `VerificationError` if the data read back differs from what was
    written.
    """
    raw_orders = read_orders(spark, orders_path, LEGACY_ORDER_COLUMNS, multi_line)
    with cached(validate_quality(raw_orders)) as validated:
        null_count_exprs = (
            F.count_if(F.isnull(column)) for column in raw_orders.columns
        )
        rows_read, *null_counts = validated.agg(F.count("*"), *null_count_exprs).first()
        null_counts = dict(zip(raw_orders.columns, null_counts, strict=True))
        log.info("read %d rows; nulls per column: %s", rows_read, null_counts)

        valid = get_passed_rows(validated)
        actions = [lambda: write_valid_and_quarantined(validated, output_dir)]
        if append_check_rows is not None:
            check_path = f"{output_dir}/write_mode_trial"
            actions.append(
                lambda: verify_write_modes(valid, append_check_rows, check_path)
            )
        stored = run_concurrently(spark, *actions)[0]
        require_schemas(QUALITY_TABLES, stored)

        totals, valid_count, quarantined_count = run_concurrently(
            spark,
            lambda: write_table(
                _compute_province_totals(valid, stored), f"{output_dir}/province_totals"
            ),
            stored[VALID_TABLE].count,
            stored[QUARANTINE_TABLE].count,
        )
    require_matches(totals, "province totals changed in storage")
    if valid_count + quarantined_count != rows_read:
        raise VerificationError(
            f"read {rows_read} rows, stored {valid_count} + {quarantined_count}"
        )
    log.info(
        "stored and verified %d valid and %d quarantined rows",
        valid_count,
        quarantined_count,
    )
    return QualityRun(rows_read, null_counts, valid_count, quarantined_count, totals)
