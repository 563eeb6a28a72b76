"""Generate synthetic customers and dirty orders for testing the other jobs.

In its output directory, the job overwrites `customers` and `orders`, both as CSV with a header.
"""

from pyspark.sql import SparkSession

from ordersieve.plans.synthetic import make_customers, make_dirty_feed
from ordersieve.schemas import ORDER_COLUMNS
from ordersieve.sources.csv_files import write_csv


def run_generate_job(
    spark: SparkSession,
    output_path: str,
    customer_count: int,
    orders_per_customer: int = 1,
    seed: int = 0,
) -> None:
    """Write synthetic customers and orders, giving some orders a second version or a data error."""
    customers_df = make_customers(spark, customer_count, seed)
    orders_df = make_dirty_feed(customers_df, orders_per_customer, seed)
    write_csv(customers_df, f"{output_path}/customers")
    write_csv(orders_df.select(*ORDER_COLUMNS), f"{output_path}/orders")
