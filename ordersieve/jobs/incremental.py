"""Incremental tables that apply a new batch without rereading the full feed.

Each table stores the raw order values, which are needed to break ties with later batches. Every
update is idempotent and can safely be interrupted at any point.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.cells import number, real_date
from ordersieve.functions.times import month_of
from ordersieve.operators.lookup import join_null_safe
from ordersieve.operators.validation import get_failed_rows, get_passed_rows
from ordersieve.plans.merges import filter_changed, merge_outcomes
from ordersieve.plans.orders import (
    CURRENT_COLUMNS,
    filter_accepted,
    validate_report_rows,
    get_latest_rows,
    cast_order_columns,
)
from ordersieve.plans.reports import MEASURE_TYPES, MEASURES, order_report
from ordersieve.schemas import ORDER_COLUMNS
from ordersieve.session import cached, run_concurrently
from ordersieve.sources import files
from ordersieve.sources.layered import LayeredTable, id_range_start
from ordersieve.sources.scratch import materialize

log = logging.getLogger(__name__)

_KEY_COLUMNS = ["order_id"]
# Compact the change layers after this many batches to keep reads cheap.
_FOLD_AFTER = 10
_RAW_ORDERS_SCHEMA = (
    "order_id bigint, customer_id string, province string, amount string, status string, "
    "order_date string, updated_at string, updated_at_ts timestamp_ntz"
)
_TYPED_ORDERS_SCHEMA = _RAW_ORDERS_SCHEMA.replace("amount string", "amount double")


def _open_order_table(
    spark: SparkSession, path: str, schema: str, *partition_by: str
) -> LayeredTable:
    """Open a table keyed by order, stored by ID range so a batch reads only the affected ranges."""
    return LayeredTable(
        spark, path, schema, _KEY_COLUMNS, id_range_start("order_id"), partition_by
    )


def _compact_layers(table: LayeredTable) -> None:
    table.fold(after=_FOLD_AFTER)
    if obsolete_dirs := table.superseded():
        log.info("%s no longer needs the folders %s", table.path, sorted(obsolete_dirs))


class CurrentOrders:
    """Table holding the latest record for each order, whether valid or not."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = _open_order_table(
            spark, path, f"{_RAW_ORDERS_SCHEMA}, outcome string"
        )

    def read(self) -> DataFrame:
        """Return the stored orders with their raw values and parsed update timestamp."""
        return self._table.read().drop("outcome")

    def build(self, feed: DataFrame) -> None:
        """Rebuild the table from the full feed."""
        self._table.replace(
            get_latest_rows(feed).withColumn("outcome", F.lit("INSERTED"))
        )

    def merge(self, delivery: DataFrame) -> DataFrame:
        """Upsert a batch, keeping the latest records, and return all orders with their `outcome`."""
        _compact_layers(self._table)
        new_layer = self._table.add(
            merge_outcomes(self._table.read_keys(delivery), delivery)
        )
        outcome = F.when(F.col("layer") == new_layer, F.col("outcome")).otherwise(
            "UNTOUCHED"
        )
        return self._table.read_with_layer().select(
            *ORDER_COLUMNS, outcome.alias("outcome")
        )


class Quarantine:
    """Tables of accepted orders and of quarantined orders awaiting correction."""

    def __init__(self, spark: SparkSession, path: str):
        quarantine_schema = f"{_RAW_ORDERS_SCHEMA}, error_reason string"
        self._accepted = _open_order_table(
            spark, f"{path}/accepted", _TYPED_ORDERS_SCHEMA
        )
        self._held = _open_order_table(spark, f"{path}/quarantine", quarantine_schema)

    def accepted(self) -> DataFrame:
        """Return the typed orders that passed validation, initially or after a correction."""
        return self._accepted.read()

    def held(self) -> DataFrame:
        """Return the raw values and error reasons of the orders still in quarantine."""
        return get_failed_rows(self._held.read())

    def build(self, feed: DataFrame, customers: DataFrame) -> None:
        """Rebuild both tables from the full feed."""
        with cached(
            _with_error_reasons(get_latest_rows(feed), customers, feed)
        ) as validated:
            run_concurrently(
                feed.sparkSession,
                lambda: self._accepted.replace(
                    cast_order_columns(get_passed_rows(validated))
                ),
                lambda: self._held.replace(get_failed_rows(validated)),
            )

    def reload(self, corrections: DataFrame, customers: DataFrame) -> DataFrame:
        """Accept quarantined orders whose latest record is now valid; return outcomes for all."""
        for table in (self._accepted, self._held):
            _compact_layers(table)
        quarantined = self.held()
        matched = get_failed_rows(self._held.read_keys(corrections))
        resubmitted = merge_outcomes(matched, corrections).filter(
            "outcome <> 'INSERTED'"
        )
        revalidated = materialize(
            _with_error_reasons(resubmitted, customers, corrections)
        )
        # Write accepted orders first, so a failure between the writes leaves an order in both
        # tables instead of losing it.
        self._accepted.add(cast_order_columns(get_passed_rows(revalidated)))
        self._held.add(revalidated)

        updates = revalidated.select(
            *_KEY_COLUMNS, F.struct("error_reason", "amount").alias("resent")
        )
        latest_values = F.coalesce("resent", F.struct("error_reason", "amount"))
        outcome = (
            F.when(F.isnull("resent"), "NOT_RESENT")
            .when(F.col("now.error_reason") == "", "REPAIRED")
            .otherwise("STILL_INVALID")
        )
        return (
            join_null_safe(quarantined, updates, _KEY_COLUMNS, "left")
            .withColumn("now", latest_values)
            .select(
                "order_id",
                F.col("error_reason").alias("old_reason"),
                F.col("now.error_reason").alias("new_reason"),
                number("now.amount").alias("new_amount"),
                outcome.alias("outcome"),
            )
        )


def _with_error_reasons(
    orders: DataFrame, customers: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add `error_reason` using the report validation rules, preserving the raw values."""
    with_raw = orders.select(*CURRENT_COLUMNS, F.struct(*CURRENT_COLUMNS).alias("raw"))
    return validate_report_rows(with_raw, customers, feed=feed).select(
        "raw.*", "error_reason"
    )


class MonthlyReport:
    """Report by province and month and its underlying orders, both partitioned by month."""

    _GROUP = ["province", "order_month"]

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._report_path = f"{path}/report"
        orders_schema = f"{_RAW_ORDERS_SCHEMA}, order_month string"
        self._orders = _open_order_table(
            spark, f"{path}/orders", orders_schema, "order_month"
        )

    def read(self) -> DataFrame:
        """Return the stored report."""
        schema = f"province string, {MEASURE_TYPES}, order_month string"
        report = self._spark.read.schema(schema).parquet(self._report_path)
        return report.select(*self._GROUP, *MEASURES)

    def build(self, feed: DataFrame, customers: DataFrame) -> None:
        """Rebuild both tables from the full feed."""
        self._orders.replace(_with_month(get_latest_rows(feed)))
        self._write_months(self._report_on(self._orders.read(), customers), "STATIC")

    def refresh(self, delivery: DataFrame, customers: DataFrame) -> DataFrame:
        """Recompute the old and new months of changed orders, reading only those partitions.

        Returns the full report with each group's `order_change`. Changes to the customer data can
        affect any month, so they require a full `build`.
        """
        _compact_layers(self._orders)
        outcomes = merge_outcomes(self._orders.read_keys(delivery), delivery)
        changes, previous_counts = run_concurrently(
            self._spark,
            lambda: materialize(_with_month(filter_changed(outcomes))),
            lambda: materialize(
                self.read().selectExpr(*self._GROUP, "total_orders AS earlier_orders")
            ),
        )
        affected_month = F.explode(
            F.array("order_month", _parse_month("stored.order_date"))
        ).alias("month")
        months = {
            row.month
            for row in changes.select(affected_month).dropna().distinct().collect()
        }
        log.info("the delivery affects the months %s", sorted(months))

        unchanged = join_null_safe(
            self._orders.read(), changes, _KEY_COLUMNS, "left_anti"
        )
        merged = unchanged.unionByName(changes.select(*unchanged.columns))
        affected_orders = merged.filter(F.col("order_month").isin(months))
        self._replace_months(
            materialize(self._report_on(affected_orders, customers)), months
        )
        # Write the orders last, so a retry after a failure recomputes the same months.
        self._orders.add(changes)

        order_change = F.col("total_orders") - F.coalesce("earlier_orders", F.lit(0))
        joined = join_null_safe(self.read(), previous_counts, self._GROUP, "left")
        return joined.select(
            *self._GROUP, *MEASURES, order_change.alias("order_change")
        )

    def _report_on(self, orders: DataFrame, customers: DataFrame) -> DataFrame:
        return order_report(
            filter_accepted(orders, customers, feed=orders), self._GROUP
        )

    def _write_months(self, report: DataFrame, overwrite: str) -> None:
        writer = report.repartition("order_month").write.partitionBy("order_month")
        writer.option("partitionOverwriteMode", overwrite).parquet(
            self._report_path, "overwrite"
        )

    def _replace_months(self, report: DataFrame, months: set[str]) -> None:
        self._write_months(report, "DYNAMIC")
        # Dynamic partition overwrite skips months with no remaining rows, so truncate those here.
        written_months = {
            row.order_month for row in report.select("order_month").distinct().collect()
        }
        empty_writer = report.drop("order_month").limit(0).write.mode("overwrite")
        for month in months - written_months:
            partition_path = f"{self._report_path}/order_month={month}"
            if files.exists(self._spark, partition_path):
                empty_writer.parquet(partition_path)


def _parse_month(date_column: str) -> Column:
    return F.when(real_date(date_column).isNotNull(), month_of(date_column))


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_month", _parse_month("order_date"))
