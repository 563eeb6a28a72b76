"""Synthetic order generation and fault injection, for testing the jobs without real data.

Random values are hashes of the seed and the row, so a seed yields the same rows on any cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.bands import bucket_by_upper_bound
from ordersieve.functions.draws import uniform
from ordersieve.plans.customers import get_known_customer_ids
from ordersieve.schemas import ORDER_COLUMNS

PROVINCES = (
    "North",
    "North East",
    "East",
    "South East",
    "South",
    "West",
    "Highlands",
    "Delta",
)
# Cumulative shares: 70% paid, 15% pending and the rest cancelled.
_STATUS_CUMULATIVE_SHARES = {"paid": 0.70, "pending": 0.85}
_BUSINESS_SHARE = 0.22
_AMOUNT_RANGE = (50_000, 800_000)
_MAX_UPDATE_DELAY_SECONDS = 3 * 86_400

# Maps each fault type to its target column and the invalid values to choose from.
FAULTS = {
    "TEXT_AMOUNT": ("amount", ("1,200", "90k", "NaN")),
    "NON_POSITIVE_AMOUNT": ("amount", ("-1250.5", "0.00")),
    "MISSING_AMOUNT": ("amount", (None,)),
    "BAD_DATE": ("order_date", ("2023-02-29", "17.06.2024", "20240617", "yesterday")),
    "MISSING_PROVINCE": ("province", (None,)),
    "UNKNOWN_CUSTOMER": ("customer_id", ("UNLISTED-1", "UNLISTED-2", "UNLISTED-3")),
}


def _pick_choice(
    choices: Sequence[str | Column | None], random_value: Column
) -> Column:
    choice_array = F.array(*(F.lit(choice).cast("string") for choice in choices))
    return F.get(choice_array, (random_value * len(choices)).cast("int"))


def make_customers(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate a feed of `count` synthetic customers."""
    is_business = uniform(seed, "type", "id") < _BUSINESS_SHARE
    return spark.range(1, count + 1).select(
        F.format_string("C%09d", "id").alias("customer_id"),
        F.format_string("Customer %d", "id").alias("customer_name"),
        F.when(is_business, "Business").otherwise("Individual").alias("customer_type"),
    )


def make_orders(
    customers: DataFrame, orders_per_customer: int = 1, year: int = 2024, seed: int = 0
) -> DataFrame:
    """Generate `orders_per_customer` valid orders in `year` for each known customer."""

    def rand(salt: str) -> Column:
        return uniform(seed, salt, "order_id")

    order_id = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "customer_id", "nth"), 1)
    # Repartition explicitly: Spark would size partitions for the small id set, not the exploded rows.
    num_partitions = customers.sparkSession.sparkContext.defaultParallelism
    orders = (
        get_known_customer_ids(customers)
        .repartition(num_partitions)
        .withColumn(
            "nth", F.explode(F.sequence(F.lit(1), F.lit(orders_per_customer), F.lit(1)))
        )
        .withColumn("order_id", order_id)
    )
    low, high = _AMOUNT_RANGE
    status = bucket_by_upper_bound(
        rand("status"), _STATUS_CUMULATIVE_SHARES, "cancelled"
    )
    day = F.date_add(F.lit(f"{year:04d}-01-01"), (rand("day") * 365).cast("int"))
    delay = (rand("delay") * _MAX_UPDATE_DELAY_SECONDS).cast("int")
    column_exprs = {
        "province": _pick_choice(PROVINCES, rand("province")),
        "amount": F.round(low + rand("amount") * (high - low), -3).cast("string"),
        "status": _pick_choice(
            (status, F.upper(status), F.initcap(status)), rand("case")
        ),
        "order_date": day.cast("string"),
        "updated_at": F.timestamp_add("SECOND", delay, day.cast("timestamp_ntz")).cast(
            "string"
        ),
    }
    return orders.withColumns(column_exprs).select(*ORDER_COLUMNS)


def add_versions(feed: DataFrame, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """Add a second, paid version for about `fraction` of rows, up to two days earlier or later."""
    num_versions = F.when(
        uniform(seed, "versions", *ORDER_COLUMNS) < fraction, 2
    ).otherwise(1)
    shift_hours = F.floor(uniform(seed, "shift", *ORDER_COLUMNS) * 48) * 2 - 47
    shifted_ts = F.timestamp_add(
        "HOUR", shift_hours, F.col("updated_at").try_cast("timestamp_ntz")
    )
    is_second = F.col("version") == 2
    column_exprs = {
        "status": F.when(is_second, "paid").otherwise(F.col("status")),
        "updated_at": F.when(is_second, shifted_ts.cast("string")).otherwise(
            F.col("updated_at")
        ),
    }
    versions = feed.withColumn("version", F.explode(F.sequence(F.lit(1), num_versions)))
    return versions.withColumns(column_exprs).drop("version")


def inject_faults(feed: DataFrame, fraction: float = 0.125, seed: int = 0) -> DataFrame:
    """Corrupt one value in about `fraction` of rows and record the fault in `planted_fault`."""

    def rand(salt: str) -> Column:
        return uniform(seed, salt, *feed.columns)

    fault = F.when(rand("faulty") < fraction, _pick_choice(list(FAULTS), rand("kind")))
    labelled = feed.withColumns({"planted_fault": fault, "variant": rand("variant")})
    column_exprs = {}
    for kind, (column, choices) in FAULTS.items():
        corrupted = F.when(
            F.col("planted_fault") == kind, _pick_choice(choices, F.col("variant"))
        )
        column_exprs[column] = corrupted.otherwise(
            column_exprs.get(column, F.col(column))
        )
    return labelled.withColumns(column_exprs).drop("variant")


def make_dirty_feed(
    customers: DataFrame, orders_per_customer: int = 1, seed: int = 0
) -> DataFrame:
    """Generate orders for each known customer, with second versions and injected faults.

    The `planted_fault` column holds each row's fault type, if any.
    """
    valid_orders = make_orders(customers, orders_per_customer, seed=seed)
    return inject_faults(add_versions(valid_orders, seed=seed), seed=seed)
