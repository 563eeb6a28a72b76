"""Queries on the latest version of each order: accepted orders, rejections and their reasons."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.outputs import PARTITIONED_TABLE, QUARANTINE_TABLE
from ordersieve.jobs.report import write_enriched_orders
from ordersieve.operators.validation import get_failed_rows
from ordersieve.plans import anomalies, orders, rejections
from ordersieve.queries import sql
from ordersieve.sources.inputs import read_feeds, read_input
from ordersieve.sources.parquet_tables import write_table
from ordersieve.sources.scratch import create_scratch_folder


def latest_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each order with typed columns, regardless of arrival order."""
    latest = orders.get_latest_rows(read_input(spark, sf_dir, "order_feed"))
    return orders.cast_order_columns(latest).select(*orders.CURRENT_COLUMNS)


LATEST_ORDERS_SQL = f"SELECT {sql.CURRENT}, updated_at_ts FROM {sql.LATEST}"


def orders_without_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return current orders whose customer is missing from the customer feed."""
    return orders.orders_without_customer(*read_feeds(spark, sf_dir))


ORDERS_WITHOUT_CUSTOMER_SQL = f"""
SELECT order_id, customer_id FROM {sql.VALIDATED} WHERE listed IS NULL"""


def unmapped_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return accepted orders that have no customer name after the lookup, with the cause."""
    return orders.unmapped_orders(*read_feeds(spark, sf_dir))


UNMAPPED_ORDERS_SQL = f"""
SELECT order_id, customer_id, province, amount,
       if(listed, 'CUSTOMER_WITHOUT_NAME', 'ORDER_WITHOUT_ID') AS cause
FROM {sql.ACCEPTED} WHERE customer_name IS NULL"""


def report_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return orders whose latest version has an invalid amount, date or customer."""
    rejected = get_failed_rows(
        orders.validate_latest_orders(*read_feeds(spark, sf_dir))
    )
    path = f"{create_scratch_folder(spark, 'report')}/{QUARANTINE_TABLE}"
    return write_table(rejected.select(*orders.CURRENT_COLUMNS, "error_reason"), path)


REPORT_QUARANTINE_SQL = f"""
SELECT {sql.CURRENT}, updated_at_ts, error_reason FROM {sql.VALIDATED} WHERE error_reason <> ''"""


def enriched_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return accepted orders with customer details and level, partitioned by province."""
    path = f"{create_scratch_folder(spark, 'report')}/{PARTITIONED_TABLE}"
    return write_enriched_orders(*read_feeds(spark, sf_dir), path)


ENRICHED_ORDERS_SQL = f"""
SELECT {sql.CURRENT}, updated_at_ts, customer_name, customer_type, order_level
FROM {sql.ACCEPTED}"""


def stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows at each stage of the report job, from ingestion to customer mapping."""
    feed, customers = read_feeds(spark, sf_dir)
    return rejections.stage_counts(
        rejections.validate_orders_with_counts(feed, customers), customers
    )


STAGE_COUNTS_SQL = f"""
WITH checked AS {sql.VALIDATED}
SELECT 'ORDERS_READ' AS stage, count(*) AS row_count FROM order_feed
UNION ALL SELECT 'CUSTOMERS_READ', count(*) FROM customer_feed
UNION ALL SELECT 'BAD_AMOUNT_OR_DATE', count(*) FROM {sql.FEED} WHERE NOT (amount_ok AND date_ok)
UNION ALL SELECT 'REPEATED_IDS', count(*)
          FROM (SELECT order_id FROM order_feed GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'LATEST', count(*) FROM checked
UNION ALL SELECT 'WITHOUT_CUSTOMER', count(*) FROM checked WHERE listed IS NULL
UNION ALL SELECT 'ACCEPTED', count(*) FROM checked WHERE error_reason = ''
UNION ALL SELECT 'REJECTED', count(*) FROM checked WHERE error_reason <> ''
UNION ALL SELECT 'UNMAPPED', count(*) FROM checked
          WHERE error_reason = '' AND customer_name IS NULL"""


def reason_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count current orders and sum their positive amounts per combination of rejection reasons."""
    return rejections.reason_histogram(
        orders.validate_latest_orders(*read_feeds(spark, sf_dir))
    )


REASON_HISTOGRAM_SQL = f"""
SELECT error_reason, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS order_share,
       coalesce(sum(amount) FILTER (amount_ok), 0) AS positive_amount
FROM {sql.VALIDATED} GROUP BY error_reason"""


def quarantine_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 most recently updated rejected orders per combination of reasons."""
    return rejections.quarantine_preview(*read_feeds(spark, sf_dir))


QUARANTINE_PREVIEW_SQL = f"""
SELECT error_reason,
       row_number() OVER (
           PARTITION BY error_reason ORDER BY updated_at_ts DESC, order_id)::INT AS preview_no,
       order_id, customer_id, raw_amount AS amount, order_date, updated_at
FROM {sql.VALIDATED} WHERE error_reason <> '' QUALIFY preview_no <= 15"""


def recoverable_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders rejected only because of an invalid update, with their last valid version."""
    return rejections.recoverable_orders(*read_feeds(spark, sf_dir))


_VALID_VERSIONS = (
    f"(SELECT * FROM {sql.validate_report_rows(sql.FEED)} WHERE error_reason = '')"
)
RECOVERABLE_ORDERS_SQL = f"""
SELECT latest.order_id, latest.error_reason, latest.updated_at_ts AS rejected_at,
       sound.updated_at_ts AS sound_at, sound.customer_id AS sound_customer_id,
       sound.amount AS sound_amount, sound.order_date AS sound_order_date
FROM {sql.VALIDATED} AS latest
JOIN {sql.latest_per_key(_VALID_VERSIONS)} AS sound ON latest.order_id IS NOT DISTINCT FROM sound.order_id
WHERE latest.error_reason <> ''"""


def audit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 50 orders per reason combination, with weights."""
    return rejections.audit_sample(
        orders.validate_latest_orders(*read_feeds(spark, sf_dir))
    )


def suspected_double_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely duplicate purchases entered under a different order id within ten minutes."""
    return anomalies.find_suspected_duplicates(*read_feeds(spark, sf_dir))


SUSPECTED_DOUBLE_ORDERS_SQL = f"""
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, amount,
       date_diff('second', lag(updated_at_ts) OVER alike, updated_at_ts) AS gap_seconds
FROM {sql.ACCEPTED}
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND updated_at_ts IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, province, order_date, amount
                 ORDER BY updated_at_ts, order_id)
QUALIFY gap_seconds <= 600"""


def amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accepted orders whose amount exceeds Q3 + 3 * IQR for their province."""
    return anomalies.find_amount_outliers(
        orders.accepted_orders(*read_feeds(spark, sf_dir))
    )


AMOUNT_OUTLIERS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY province ORDER BY amount) AS place,
           count(*) OVER (PARTITION BY province) AS n
    FROM {sql.ACCEPTED})
SELECT order_id, province, amount,
       max(amount) FILTER (place = (n + 3) // 4) OVER (PARTITION BY province) AS lower_quartile,
       max(amount) FILTER (place = (3 * n + 3) // 4) OVER (PARTITION BY province) AS upper_quartile
FROM ranked QUALIFY amount > upper_quartile + 3 * (upper_quartile - lower_quartile)"""
