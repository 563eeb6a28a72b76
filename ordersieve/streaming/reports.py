"""Streaming jobs that maintain running aggregates over all messages. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.money import sum_where
from ordersieve.plans import rules
from ordersieve.plans.estimates import customer_sketch
from ordersieve.plans.messages import validate_messages, valid_messages
from ordersieve.plans.reports import (
    ADDITIVE_MEASURES,
    MEASURE_TYPES,
    additive_measures,
    finalise_report,
)
from ordersieve.sources.layered import LayeredTable
from ordersieve.streaming.novelty import is_new_group, with_batch_time
from ordersieve.streaming.runner import TableStreamJob

REPORT_SCHEMA = f"province string, {MEASURE_TYPES}"


class ProvinceReportStream(TableStreamJob):
    """Base class for exact province reports that count every valid message as an order.

    Streaming does not support distinct counts, and collecting a customer set per province would
    put a large province in a single state row. Instead, state holds one row per province and one
    per customer-province pair, distributed across all tasks. Each batch emits only updated rows,
    and its first-seen customers are added to the previous count.
    """

    schema = REPORT_SCHEMA
    output_mode = "update"

    def orders(self, messages: DataFrame) -> DataFrame:
        """Return the rows that count as orders."""
        return valid_messages(messages)

    def rows(self, messages: DataFrame) -> DataFrame:
        grouping_sets = [["province"], ["province", "customer_id"]]
        return (
            with_batch_time(self.orders(messages))
            .groupingSets(grouping_sets, "province", "customer_id")
            .agg(
                (F.grouping("customer_id") == 1).alias("is_total"),
                (F.isnotnull("customer_id") & is_new_group()).alias("is_new_customer"),
                *additive_measures(),
            )
            .filter("is_total OR is_new_customer")
        )

    def advanced(self, table: LayeredTable, batch: DataFrame) -> DataFrame:
        """Return the stored report merged with `batch`, flagging updated provinces as `touched`."""
        updates = batch.select(
            "province",
            F.lit(True).alias("touched"),
            F.col("is_new_customer").cast("bigint").alias("total_customers"),
            F.when(F.col("is_total"), F.struct(*ADDITIVE_MEASURES)).alias("totals"),
        )
        stored = table.read().select(
            "province",
            F.lit(False).alias("touched"),
            "total_customers",
            F.struct(*ADDITIVE_MEASURES).alias("totals"),
        )
        # The order count is the first struct field and only grows, so max picks the latest totals.
        merged = (
            updates.unionByName(stored)
            .groupBy("province")
            .agg(
                F.bool_or("touched").alias("touched"),
                F.sum("total_customers").alias("total_customers"),
                F.max("totals").alias("totals"),
            )
        )
        return finalise_report(
            merged.select("*", "totals.*"), ["province", "touched"]
        ).coalesce(1)


class UpdateReportStream(ProvinceReportStream):
    """Emits only the updated rows of the province report after each batch."""

    mode = "update"
    keys = ("province",)
    kept_batches = 1_000

    def store(self, table: LayeredTable, batch: DataFrame, batch_id: int) -> None:
        table.add(self.advanced(table, batch).filter("touched"), batch_id)

    def change_log(self) -> DataFrame:
        """Return the rows emitted by at least the last `kept_batches` batches, with `batch_id`."""
        changes = self.table().changes()
        return changes.select(F.col("layer").alias("batch_id"), *changes.columns[:-1])


class CompleteReportStream(ProvinceReportStream):
    """Emits the full province report after each batch."""

    mode = "complete"

    def store(self, table: LayeredTable, batch: DataFrame, batch_id: int) -> None:
        table.replace(self.advanced(table, batch), batch_id)


class ApproximateReportStream(TableStreamJob):
    """Builds the report with HLL customer estimates and one fixed-size state row per province."""

    mode = "approximate"
    schema = REPORT_SCHEMA.replace("total_customers", "approx_customers")
    output_mode = "complete"

    def rows(self, messages: DataFrame) -> DataFrame:
        return (
            valid_messages(messages)
            .groupBy("province")
            .agg(
                F.hll_sketch_estimate(customer_sketch()).alias("approx_customers"),
                F.avg("amount").alias("avg_amount"),
                *additive_measures(),
            )
        )


class HourlyQualityStream(TableStreamJob):
    """Aggregates message counts, valid revenue and validation failures in hourly windows.

    Windows are based on the Kafka timestamp. Late messages update their original window.
    """

    mode = "hourly"
    schema = (
        "hour_start timestamp_ntz, messages bigint, valid_messages bigint, valid_amount double, "
        "bad_order_ids bigint, bad_amounts bigint, bad_dates bigint, missing_provinces bigint"
    )
    keys = ("hour_start",)
    output_mode = "update"

    def rows(self, messages: DataFrame) -> DataFrame:
        is_valid = F.col("error_reason") == ""
        return (
            validate_messages(messages)
            .groupBy(F.window("kafka_timestamp", "1 hour"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(is_valid).alias("valid_messages"),
                sum_where(is_valid).alias("valid_amount"),
                F.count_if(rules.ORDER_ID.broken).alias("bad_order_ids"),
                F.count_if(rules.AMOUNT.broken).alias("bad_amounts"),
                F.count_if(rules.DATE.broken).alias("bad_dates"),
                F.count_if(rules.PROVINCE.broken).alias("missing_provinces"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )
