"""Queries on the customer feed and on the customer ids in the orders."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.report import load_customers
from ordersieve.plans import customers
from ordersieve.queries import sql
from ordersieve.queries.staging import as_csv_files
from ordersieve.sources.inputs import read_feeds
from ordersieve.sources.scratch import create_scratch_folder


def customer_dimension_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the customer dimension from CSV, deduplicated by id, with counts and conflict flags."""
    table_path = f"{create_scratch_folder(spark, 'customers')}/customers"
    with as_csv_files(spark, sf_dir, "customer_feed") as [feed_path]:
        return load_customers(spark, feed_path, table_path, multi_line=True)


CUSTOMER_DIMENSION_SQL = f"""
SELECT customer_id, customer_name, customer_type, source_rows, conflicting
FROM {sql.CUSTOMERS} JOIN (
    SELECT customer_id, count(*) AS source_rows,
           count(DISTINCT [customer_name, customer_type]) > 1 AS conflicting
    FROM {sql.CUSTOMER_ROWS} GROUP BY customer_id) USING (customer_id)"""


def unknown_customer_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest known ids for unknown customer ids in the orders by matching on normalised ids."""
    return customers.unknown_customer_matches(*read_feeds(spark, sf_dir))


_NORMALISED_ID = (
    r"regexp_replace(upper(trim(customer_id, ' ')), '^([^0-9]*)0+', '\1') AS plain"
)
UNKNOWN_CUSTOMER_MATCHES_SQL = f"""
WITH unlisted AS (
    SELECT customer_id, {_NORMALISED_ID}, count(*) AS row_count
    FROM {sql.validate_report_rows(sql.FEED)} WHERE NOT ({sql.CUSTOMER_OK}) GROUP BY ALL)
SELECT customer_id, row_count, count(listed_id) AS match_count,
       CASE WHEN count(listed_id) = 1 THEN min(listed_id) END AS suggested_id
FROM unlisted
LEFT JOIN (SELECT customer_id AS listed_id, {_NORMALISED_ID} FROM {sql.CUSTOMERS}) USING (plain)
GROUP BY customer_id, row_count"""


def linked_customer_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of customers linked by orders reassigned between them."""
    return customers.linked_customer_groups(*read_feeds(spark, sf_dir))


LINKED_CUSTOMER_GROUPS_SQL = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT order_id, customer_id FROM order_feed JOIN {sql.CUSTOMERS} USING (customer_id)),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM named a JOIN named b USING (order_id) WHERE a.customer_id <> b.customer_id),
reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM links GROUP BY customer_id HAVING customer_id < min(other)
    UNION SELECT origin, other FROM reached JOIN links USING (customer_id))
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, direct_links
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
JOIN (SELECT customer_id, count(*) AS direct_links FROM links GROUP BY customer_id)
USING (customer_id)"""
