"""Business report queries on accepted orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.report import run_report_job
from ordersieve.plans import reports
from ordersieve.plans.orders import (
    accepted_orders,
    get_latest_rows,
    filter_valid_values,
)
from ordersieve.queries import sql
from ordersieve.queries.staging import as_csv_files
from ordersieve.sources.inputs import read_feeds
from ordersieve.sources.scratch import create_scratch_folder


def province_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the report job on CSV exports of both feeds and return the stored report."""
    output_dir = create_scratch_folder(spark, "report-job")
    with as_csv_files(spark, sf_dir, "order_feed", "customer_feed") as [
        feed_csv,
        customers_csv,
    ]:
        return run_report_job(
            spark, feed_csv, customers_csv, output_dir, multi_line=True
        ).report


def province_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the six report metrics per province from the input tables, without writing output."""
    return reports.order_report(accepted_orders(*read_feeds(spark, sf_dir))).orderBy(
        "province"
    )


PROVINCE_REPORT_SQL = (
    f"SELECT province, {sql.MEASURES} FROM {sql.ACCEPTED} GROUP BY province"
)


def order_level_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of orders and revenue by order level (high, medium, low)."""
    return reports.level_distribution(accepted_orders(*read_feeds(spark, sf_dir)))


ORDER_LEVEL_DISTRIBUTION_SQL = f"""
SELECT order_level, count(*) AS order_count, sum(amount) AS total_amount,
       count(*) / sum(count(*)) OVER () AS order_share
FROM {sql.ACCEPTED} GROUP BY order_level"""


def report_subtotals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the six report metrics over a cube of province, customer type and order level."""
    return reports.subtotals(accepted_orders(*read_feeds(spark, sf_dir), details=True))


REPORT_SUBTOTALS_SQL = f"""
SELECT coalesce(nullif(concat_ws(',',
           CASE WHEN grouping(province) = 0 THEN 'province' END,
           CASE WHEN grouping(customer_type) = 0 THEN 'customer_type' END,
           CASE WHEN grouping(order_level) = 0 THEN 'order_level' END), ''), 'ALL') AS grouped_by,
       province, customer_type, order_level, {sql.MEASURES}
FROM {sql.ACCEPTED} GROUP BY CUBE (province, customer_type, order_level) HAVING count(*) > 0"""


def customer_order_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate accepted orders per known customer, including customers with no accepted orders."""
    feed_df, customers_df = read_feeds(spark, sf_dir)
    return reports.customer_summary(
        filter_valid_values(get_latest_rows(feed_df)), customers_df
    )


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH accepted AS {sql.ACCEPTED}, main AS (
    SELECT customer_id, province AS main_province FROM accepted WHERE province_ok
    GROUP BY customer_id, province
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, province) = 1)
SELECT customer_id, count(amount) AS total_orders, coalesce(sum(amount), 0) AS total_amount,
       coalesce(sum(amount) FILTER (status = 'PAID'), 0) AS paid_amount,
       count(*) FILTER (status = 'CANCELLED') AS failed_orders,
       min(order_day) AS first_order_date, max(order_day) AS last_order_date, main_province
FROM {sql.CUSTOMERS} LEFT JOIN accepted USING (customer_id) LEFT JOIN main USING (customer_id)
GROUP BY customer_id, main_province"""


def top_customers_by_province(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each province's top ten customers by paid revenue, with their revenue share."""
    feed_df, customers_df = read_feeds(spark, sf_dir)
    return reports.top_customers(
        filter_valid_values(get_latest_rows(feed_df)), customers_df
    )


TOP_CUSTOMERS_BY_PROVINCE_SQL = f"""
SELECT province,
       row_number() OVER (
           PARTITION BY province ORDER BY sum(amount) DESC, customer_id)::INT AS rank_no,
       customer_id, count(*) AS paid_orders, sum(amount) AS paid_amount,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY province) AS province_share
FROM {sql.ACCEPTED} WHERE status = 'PAID' AND customer_id IS NOT NULL
GROUP BY province, customer_id QUALIFY rank_no <= 10"""


def daily_revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily orders and revenue per province, with 7-day rolling and cumulative revenue."""
    return reports.daily_trend(accepted_orders(*read_feeds(spark, sf_dir)))


DAILY_REVENUE_TREND_SQL = f"""
SELECT province, order_day, count(*) AS order_count, sum(amount) AS total_amount,
       sum(sum(amount)) OVER (PARTITION BY province ORDER BY order_day - DATE '1970-01-01'
                              RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS week_amount,
       sum(sum(amount)) OVER (PARTITION BY province ORDER BY order_day) AS running_amount
FROM {sql.ACCEPTED} GROUP BY province, order_day"""


def pending_order_aging(
    spark: SparkSession, sf_dir: str, today: date = date(2025, 1, 1)
) -> DataFrame:
    """Aggregate pending orders by province and age band as of `today`."""
    return reports.pending_aging(accepted_orders(*read_feeds(spark, sf_dir)), today)


PENDING_ORDER_AGING_SQL = f"""
SELECT province,
       CASE WHEN age < 0 THEN 'FUTURE' WHEN age <= 7 THEN 'WEEK' WHEN age <= 30 THEN 'MONTH'
            WHEN age <= 90 THEN 'QUARTER' ELSE 'OLDER' END AS age_band,
       count(*) AS order_count, sum(amount) AS total_amount, max(age)::INT AS max_age_days
FROM (SELECT *, DATE '2025-01-01' - order_day AS age FROM {sql.ACCEPTED} WHERE status = 'PENDING')
GROUP BY ALL"""
