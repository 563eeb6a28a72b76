"""Audit reports on the orders that the report job accepts and rejects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.money import sum_where
from ordersieve.operators.ranking import top_per_key, top_with_total
from ordersieve.operators.skew import aggregate_in_chunks
from ordersieve.operators.validation import get_failed_rows
from ordersieve.plans.orders import (
    RECENCY_COLUMNS,
    validate_report_rows,
    get_latest_rows,
    get_latest_rows_with_counts,
    with_update_timestamp,
)
from ordersieve.plans.reports import share_of_total


def validate_orders_with_counts(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Validate each order's latest row, adding customer details and its feed row counts."""
    return validate_report_rows(
        get_latest_rows_with_counts(feed), customers, details=True, feed=feed
    )


def stage_counts(orders_with_counts: DataFrame, customers: DataFrame) -> DataFrame:
    """Count rows at each report job stage in one pass over `validate_orders_with_counts` output."""
    is_accepted = F.col("error_reason") == ""
    stages = {
        "ORDERS_READ": F.sum("feed_rows"),
        "BAD_AMOUNT_OR_DATE": F.sum("faulty_rows"),
        "REPEATED_IDS": F.count_if(F.col("feed_rows") > 1),
        "LATEST": F.count("*"),
        "WITHOUT_CUSTOMER": F.count_if(~F.col("is_listed")),
        "ACCEPTED": F.count_if(is_accepted),
        "REJECTED": F.count_if(~is_accepted),
        "UNMAPPED": F.count_if(is_accepted & F.isnull("customer_name")),
    }
    totals = orders_with_counts.agg(
        *(F.coalesce(count, F.lit(0)).alias(stage) for stage, count in stages.items())
    )
    customers_read = customers.agg(F.lit("CUSTOMERS_READ"), F.count("*"))
    return totals.unpivot([], list(stages), "stage", "row_count").union(customers_read)


def reason_histogram(validated: DataFrame) -> DataFrame:
    """Return the order count, share and total positive amount per combination of error reasons."""
    per_reason = validated.groupBy("error_reason").agg(
        F.count("*").alias("order_count"),
        sum_where(F.col("amount") > 0).alias("positive_amount"),
    )
    share = share_of_total("order_count").alias("order_share")
    return per_reason.select("error_reason", "order_count", share, "positive_amount")


def quarantine_preview(
    feed: DataFrame, customers: DataFrame, limit: int = 15
) -> DataFrame:
    """Return raw values of the most recently updated rejected orders for each `error_reason`."""
    latest = get_latest_rows(feed).withColumn("raw_amount", F.col("amount"))
    newest_first = [F.desc_nulls_last("updated_at_ts"), F.asc_nulls_last("order_id")]
    rejected = get_failed_rows(validate_report_rows(latest, customers, feed=feed))
    return top_per_key(
        rejected, ["error_reason"], newest_first, limit, "preview_no"
    ).select(
        "error_reason",
        "preview_no",
        "order_id",
        "customer_id",
        F.col("raw_amount").alias("amount"),
        "order_date",
        "updated_at",
    )


def recoverable_orders(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return rejected orders that have an older valid version, along with the latest such version.

    An invalid update removes a previously valid order from the report, so these are quickest to fix.
    """
    versions = with_update_timestamp(feed).withColumn(
        "recency", F.struct(*RECENCY_COLUMNS)
    )
    validated = validate_report_rows(versions, customers, feed=feed).select(
        "order_id", "recency", "error_reason", "amount"
    )
    latest = F.max(F.struct("recency", "error_reason"))
    latest_valid = F.max(
        F.when(F.col("error_reason") == "", F.struct("recency", "amount"))
    )
    aggregates = [latest.alias("latest"), latest_valid.alias("sound")]
    return (
        aggregate_in_chunks(validated, ["order_id"], aggregates, feed)
        .filter("latest.error_reason <> '' AND sound IS NOT NULL")
        .selectExpr(
            "order_id",
            "latest.error_reason",
            "latest.recency.updated_at_ts AS rejected_at",
            "sound.recency.updated_at_ts AS sound_at",
            "sound.recency.customer_id AS sound_customer_id",
            "sound.amount AS sound_amount",
            "sound.recency.order_date AS sound_order_date",
        )
    )


def audit_sample(
    validated: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a sample stratified by `error_reason`, with weights for extrapolating to all orders.

    Orders are sampled uniformly by a hash of seed and ID, independent of row order and partitioning.
    """
    sample_order = [F.xxhash64(F.lit(seed), "order_id"), F.col("order_id")]
    strata = validated.select("order_id", "error_reason")
    stratum_size = F.col("total")
    return top_with_total(
        strata, ["error_reason"], sample_order, per_stratum, F.lit(1)
    ).select(
        "order_id",
        "error_reason",
        stratum_size.alias("stratum_orders"),
        (stratum_size / F.least(stratum_size, F.lit(per_stratum))).alias(
            "sample_weight"
        ),
    )
