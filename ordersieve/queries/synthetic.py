"""Queries that generate synthetic feeds for testing the jobs."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.plans.synthetic import make_dirty_feed
from ordersieve.sources.inputs import read_input


def synthetic_order_feed(
    spark: SparkSession, sf_dir: str, per_customer: int = 10
) -> DataFrame:
    """Generate a seeded dirty feed for known customers, labelling each row's injected fault."""
    return make_dirty_feed(read_input(spark, sf_dir, "customer_feed"), per_customer)
