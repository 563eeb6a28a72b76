"""Approximate queries that use sketches instead of exact aggregation."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.plans import estimates
from ordersieve.plans.orders import accepted_orders
from ordersieve.sources.inputs import read_feeds, read_input
from ordersieve.sources.parquet_tables import write_table
from ordersieve.sources.scratch import create_scratch_folder


def approx_customer_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per province from stored sketches."""
    sketches = estimates.monthly_sketches(accepted_orders(*read_feeds(spark, sf_dir)))
    stored = write_table(
        sketches, f"{create_scratch_folder(spark, 'reach')}/customer_sketches"
    )
    return estimates.customer_reach(stored)


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order amounts per province."""
    return estimates.amount_quantiles(accepted_orders(*read_feeds(spark, sf_dir)))


def approx_heavy_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: customers with at least 1% of the feed rows that have a customer id."""
    return estimates.find_frequent_customers(read_input(spark, sf_dir, "order_feed"))


HEAVY_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM order_feed WHERE customer_id <> '' GROUP BY customer_id
QUALIFY 100 * approx_rows >= total_rows"""
