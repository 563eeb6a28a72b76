"""The customer dimension, and joins to it that never drop or duplicate an order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.cells import normalize_upper
from ordersieve.operators.companions import count_companions
from ordersieve.operators.components import connected_components
from ordersieve.operators.lookup import lookup_join, measure_bytes
from ordersieve.schemas import CUSTOMER_COLUMNS
from ordersieve.session import run_concurrently
from ordersieve.sources.scratch import materialize, temporary_folder


def get_known_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null customer ids in the customer feed."""
    return customers.select("customer_id").filter("customer_id IS NOT NULL").distinct()


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Deduplicate customers by id, keeping the smallest (name, type) with nulls last.

    `source_rows` is the id's input row count, and `conflicting` flags ids whose rows disagree.
    """
    attributes = F.struct(
        F.isnull("customer_name"),
        "customer_name",
        F.isnull("customer_type"),
        "customer_type",
    )
    return (
        customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.min(attributes).alias("smallest"),
            F.max(attributes).alias("greatest"),
            F.count("*").alias("source_rows"),
        )
        .select(
            "customer_id",
            "smallest.customer_name",
            "smallest.customer_type",
            "source_rows",
            (F.col("smallest") != F.col("greatest")).alias("conflicting"),
        )
    )


def join_dimension(
    orders: DataFrame,
    dimension: DataFrame,
    size_bytes: int,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Left join a dimension with one row per customer and add a non-null `is_listed` match flag.

    If the orders' source `feed` is given, it is sampled to detect hot customer ids.
    """
    flagged = dimension.withColumn("is_listed", F.lit(True))
    joined = lookup_join(
        orders, flagged, ["customer_id"], table_bytes=size_bytes, sample_from=feed
    )
    return joined.withColumn("is_listed", F.col("is_listed").isNotNull())


def with_customers(
    orders: DataFrame,
    customers: DataFrame,
    details: bool = False,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Add `is_listed` from the customer feed, plus customer name and type if `details` is set."""
    if details:
        dimension = build_customer_dimension(customers).select(*CUSTOMER_COLUMNS)
    else:
        dimension = get_known_customer_ids(customers)
    size_bytes = measure_bytes(customers.select(*dimension.columns))
    return join_dimension(orders, dimension, size_bytes, feed)


def _normalise_id(id_col: str) -> Column:
    return F.regexp_replace(normalize_upper(id_col), r"\A(\D*+)0+", "$1").alias(
        "plain_form"
    )


def unknown_customer_matches(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Match unknown ids in the feed to known ids, ignoring case, padding and leading zeros.

    `suggested_id` is set only when there is exactly one match.
    """
    known_ids = get_known_customer_ids(customers)
    unknown_ids = (
        feed.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.count("*").alias("row_count"))
        .join(known_ids, "customer_id", "left_anti")
    )
    candidates = known_ids.groupBy(_normalise_id("customer_id")).agg(
        F.count("*").alias("matches"), F.min("customer_id").alias("listed_id")
    )
    return (
        unknown_ids.select("*", _normalise_id("customer_id"))
        .join(candidates, "plain_form", "left")
        .select(
            "customer_id",
            "row_count",
            F.coalesce("matches", F.lit(0)).alias("match_count"),
            F.when(F.col("matches") == 1, F.col("listed_id")).alias("suggested_id"),
        )
    )


def _get_shared_orders(
    feed: DataFrame, customers: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return distinct (order as `group`, known customer as `member`) for multi-customer orders."""
    order_customers = feed.select("order_id", "customer_id").dropna()
    shared_order_ids = (
        order_customers.groupBy("order_id")
        .agg((F.min("customer_id") != F.max("customer_id")).alias("moved"))
        .filter("moved")
        .select("order_id")
    )
    pairs = lookup_join(
        order_customers,
        materialize(shared_order_ids, scratch_dir),
        ["order_id"],
        "left_semi",
    ).distinct()
    known_pairs = with_customers(pairs, customers, feed=order_customers).filter(
        "is_listed"
    )
    return materialize(
        known_pairs.selectExpr("order_id AS group", "customer_id AS member"),
        scratch_dir,
    )


def linked_customer_groups(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Group known customers that share order ids into connected components.

    Each customer on an order is linked only to that order's smallest customer id. This gives the
    same components as linking all pairs, with one edge per customer.
    """
    spark = feed.sparkSession
    with temporary_folder(spark, "customer-links") as scratch_dir:
        memberships = _get_shared_orders(feed, customers, scratch_dir)
        # Upper bound: no table joined below has more rows than memberships, or rows twice as wide.
        size_bytes = 2 * measure_bytes(memberships)
        representatives = memberships.groupBy("group").agg(
            F.min("member").alias("other")
        )
        edges = lookup_join(
            memberships, representatives, ["group"], table_bytes=size_bytes
        )
        edges = edges.selectExpr("member AS node", "other")
        components, link_counts = run_concurrently(
            spark,
            lambda: materialize(connected_components(edges, scratch_dir), scratch_dir),
            lambda: materialize(
                count_companions(memberships, scratch_dir), scratch_dir
            ),
        )
        groups = components.groupBy("component").agg(
            F.min("node").alias("group_id"), F.count("*").alias("group_size")
        )
        with_groups = lookup_join(
            components, groups, ["component"], table_bytes=size_bytes
        )
        return materialize(
            with_groups.join(link_counts, F.col("node") == F.col("member")).selectExpr(
                "node AS customer_id",
                "group_id",
                "group_size",
                "companions AS direct_links",
            )
        )
