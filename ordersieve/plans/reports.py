"""Business reports over typed orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.bands import bucket_by_upper_bound
from ordersieve.functions.cells import empty_as_null, is_blank
from ordersieve.functions.money import sum_where
from ordersieve.operators.ranking import most_frequent, top_with_total
from ordersieve.plans.customers import get_known_customer_ids
from ordersieve.plans.orders import CANCELLED, PAID, PENDING

MEASURES = (
    "total_orders",
    "total_customers",
    "total_amount",
    "avg_amount",
    "success_orders",
    "failed_orders",
)
MEASURE_TYPES = (
    "total_orders bigint, total_customers bigint, total_amount double, avg_amount double, "
    "success_orders bigint, failed_orders bigint"
)
ADDITIVE_MEASURES = ("total_orders", "total_amount", "success_orders", "failed_orders")
AGE_UPPER_BOUNDS = {"FUTURE": -1, "WEEK": 7, "MONTH": 30, "QUARTER": 90}


def additive_measures() -> list[Column]:
    """Return aggregate expressions for the report measures that can be summed across groups."""
    return [
        F.count("*").alias("total_orders"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("status") == PAID).alias("success_orders"),
        F.count_if(F.col("status") == CANCELLED).alias("failed_orders"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def finalise_report(
    totals: DataFrame, keys: Sequence[str | Column] = ("province",)
) -> DataFrame:
    """Add `avg_amount` and select the keys and measures in report column order."""
    avg_amount = F.col("total_amount") / F.col("total_orders")
    return totals.withColumn("avg_amount", avg_amount).select(*keys, *MEASURES)


def order_report(orders: DataFrame, keys: Sequence[str] = ("province",)) -> DataFrame:
    """Aggregate order, distinct customer, paid and cancelled counts, and total and average amount.

    Spark counts distinct customers by first shuffling on `keys` and customer together, so a large
    province is spread over all tasks.
    """
    customer_count = F.count_distinct("customer_id").alias("total_customers")
    return finalise_report(
        orders.groupBy(*keys).agg(customer_count, *additive_measures()), keys
    )


def share_of_total(column: str) -> Column:
    """Return each row's share of the column total. Uses a global window: small, bounded results only."""
    return F.col(column) / F.sum(column).over(Window.partitionBy())


def level_distribution(accepted: DataFrame) -> DataFrame:
    """Return the order count, revenue and share of orders for each order level."""
    per_level = accepted.groupBy("order_level").agg(
        F.count("*").alias("order_count"), F.sum("amount").alias("total_amount")
    )
    return per_level.withColumn("order_share", share_of_total("order_count"))


def subtotals(accepted: DataFrame) -> DataFrame:
    """Build the report as a cube over province, customer type and order level.

    Orders are pre-aggregated by customer and dimensions before the cube expands them. A customer has
    one type, so distinct customer counts are additive across types and type is rolled up last.
    """
    dimensions = ("province", "customer_type", "order_level")

    def name_if_grouped(dimension: str) -> Column:
        return F.when(F.grouping(dimension) == 0, dimension).alias(f"by_{dimension}")

    subsets = ([], ["province"], ["order_level"], ["province", "order_level"])
    per_type = (
        accepted.groupBy("customer_id", *dimensions)
        .agg(*additive_measures())
        .groupingSets([["customer_type", *subset] for subset in subsets], *dimensions)
        .agg(
            name_if_grouped("province"),
            name_if_grouped("order_level"),
            F.count_distinct("customer_id").alias("total_customers"),
            *sum_columns(*ADDITIVE_MEASURES),
        )
    )
    group_keys = ["by_province", "province", "by_order_level", "order_level"]
    totals = per_type.groupingSets(
        [group_keys, [*group_keys, "customer_type"]], *group_keys, "customer_type"
    ).agg(
        name_if_grouped("customer_type"),
        *sum_columns("total_customers", *ADDITIVE_MEASURES),
    )
    grouping_label = empty_as_null(
        F.concat_ws(",", *(f"by_{dimension}" for dimension in dimensions))
    )
    return finalise_report(
        totals,
        [F.coalesce(grouping_label, F.lit("ALL")).alias("grouped_by"), *dimensions],
    )


def customer_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise orders for each known customer, including customers with no orders.

    Orders are pre-aggregated per customer before the join to avoid skew from high-volume accounts.
    The left join implicitly drops orders from unknown customers.
    """
    total_columns = ("total_orders", "total_amount", "paid_amount", "failed_orders")
    per_province = orders.groupBy("customer_id", "province").agg(
        *additive_measures(),
        sum_where(F.col("status") == PAID).alias("paid_amount"),
        F.min("order_day").alias("first_day"),
        F.max("order_day").alias("last_day"),
    )
    non_blank_province = F.when(~is_blank("province"), F.col("province"))
    per_customer = per_province.groupBy("customer_id").agg(
        *sum_columns(*total_columns),
        F.min("first_day").alias("first_order_date"),
        F.max("last_day").alias("last_order_date"),
        most_frequent(non_blank_province, "total_orders").alias("main_province"),
    )
    return (
        get_known_customer_ids(customers)
        .join(per_customer, "customer_id", "left")
        .fillna(0, total_columns)
    )


def top_customers(
    orders: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each province's top known customers by paid revenue, with their share of that revenue."""
    paid_totals = (
        orders.filter(F.col("status") == PAID)
        .groupBy("province", "customer_id")
        .agg(F.count("*").alias("paid_orders"), F.sum("amount").alias("paid_amount"))
        .join(get_known_customer_ids(customers), "customer_id")
    )
    ranked = top_with_total(
        paid_totals,
        ["province"],
        [F.desc("paid_amount"), F.asc("customer_id")],
        limit,
        "paid_amount",
    )
    return ranked.select(
        "province",
        F.col("rank").alias("rank_no"),
        "customer_id",
        "paid_orders",
        "paid_amount",
        (F.col("paid_amount") / F.col("total")).alias("province_share"),
    )


def daily_trend(accepted: DataFrame) -> DataFrame:
    """Return daily order count and revenue per province, with rolling 7-day and cumulative revenue.

    The windows run over daily totals, so their size is bounded by the number of days.
    """
    daily_totals = accepted.groupBy("province", "order_day").agg(
        F.count("*").alias("order_count"), F.sum("amount").alias("total_amount")
    )
    province_window = Window.partitionBy("province").orderBy(F.unix_date("order_day"))
    revenue = F.sum("total_amount")
    return daily_totals.withColumns(
        {
            "week_amount": revenue.over(province_window.rangeBetween(-6, 0)),
            "running_amount": revenue.over(province_window),
        }
    )


def pending_aging(accepted: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate pending orders by province and age bucket, with age in days at `as_of_date`."""
    age_days = F.datediff(F.lit(as_of_date), "order_day")
    return (
        accepted.filter(F.col("status") == PENDING)
        .groupBy(
            "province",
            bucket_by_upper_bound(age_days, AGE_UPPER_BOUNDS, "OLDER").alias(
                "age_band"
            ),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").alias("total_amount"),
            F.max(age_days).alias("max_age_days"),
        )
    )
