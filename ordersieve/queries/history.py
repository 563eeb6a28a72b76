"""Queries on order version history and incremental updates."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.incremental import CurrentOrders, MonthlyReport, Quarantine
from ordersieve.plans import history
from ordersieve.queries import sql
from ordersieve.sources.inputs import read_feeds, read_input
from ordersieve.sources.parquet_tables import write_table
from ordersieve.sources.scratch import create_scratch_folder

_VERSIONS = sql.latest_per_key(
    f"(SELECT * FROM {sql.FEED} WHERE order_id IS NOT NULL AND updated_at_ts IS NOT NULL)",
    per="order_id, updated_at_ts",
)
_DELIVERED = (
    "EXISTS (FROM order_delta d WHERE d.order_id IS NOT DISTINCT FROM new.order_id)"
)


def upsert_order_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the delta into the current orders table and return each row with its merge outcome."""
    table = CurrentOrders(spark, create_scratch_folder(spark, "current-orders"))
    table.build(read_input(spark, sf_dir, "order_feed"))
    return table.merge(read_input(spark, sf_dir, "order_delta"))


MERGED_ORDERS_SQL = f"""
WITH new AS (SELECT *, [customer_id, province, raw_amount, raw_status, order_date, updated_at] raw
             FROM {sql.MERGED}),
     old AS (SELECT order_id,
                    [customer_id, province, raw_amount, raw_status, order_date, updated_at] raw
             FROM {sql.LATEST})
SELECT new.order_id, customer_id, province, raw_amount AS amount, raw_status AS status, order_date,
       updated_at,
       CASE WHEN old.raw IS NULL THEN 'INSERTED'
            WHEN old.raw IS DISTINCT FROM new.raw THEN 'UPDATED'
            WHEN {_DELIVERED} THEN 'IGNORED' ELSE 'UNTOUCHED' END AS outcome
FROM new LEFT JOIN old ON old.order_id IS NOT DISTINCT FROM new.order_id"""


def quarantine_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reprocess quarantined orders with upstream corrections and return each order's outcome."""
    feed, customers = read_feeds(spark, sf_dir)
    quarantine = Quarantine(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.build(feed, customers)
    return quarantine.reload(read_input(spark, sf_dir, "order_delta"), customers)


QUARANTINE_RELOAD_SQL = f"""
SELECT old.order_id, old.error_reason AS old_reason, new.error_reason AS new_reason,
       new.amount AS new_amount,
       CASE WHEN new.error_reason = '' THEN 'REPAIRED' WHEN {_DELIVERED} THEN 'STILL_INVALID'
            ELSE 'NOT_RESENT' END AS outcome
FROM {sql.VALIDATED} AS old
JOIN {sql.validate_report_rows(sql.MERGED)} AS new ON old.order_id IS NOT DISTINCT FROM new.order_id
WHERE old.error_reason <> ''"""


def incremental_report_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh and return the stored monthly report, rewriting only what the delta affects."""
    feed, customers = read_feeds(spark, sf_dir)
    report = MonthlyReport(spark, create_scratch_folder(spark, "monthly-report"))
    report.build(feed, customers)
    return report.refresh(read_input(spark, sf_dir, "order_delta"), customers)


REFRESHED_MONTHLY_REPORT_SQL = f"""
WITH new AS (SELECT province, order_date[1:7] AS order_month, {sql.MEASURES}
             FROM {sql.validate_report_rows(sql.MERGED)} WHERE error_reason = '' GROUP BY ALL),
     old AS (SELECT province, order_date[1:7] AS order_month, count(*) AS orders
             FROM {sql.ACCEPTED} GROUP BY ALL)
SELECT new.*, total_orders - coalesce(old.orders, 0) AS order_change
FROM new LEFT JOIN old
ON old.province IS NOT DISTINCT FROM new.province AND old.order_month = new.order_month"""


def order_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 order history, with each version's validity period."""
    versions = history.version_history(read_input(spark, sf_dir, "order_feed"))
    return write_table(
        versions, f"{create_scratch_folder(spark, 'history')}/order_history"
    )


ORDER_VERSION_HISTORY_SQL = f"""
SELECT order_id, row_number() OVER versions::INT AS version_no, updated_at_ts AS valid_from,
       lead(updated_at_ts) OVER versions AS valid_to, customer_id, province, amount, status
FROM {_VERSIONS} WINDOW versions AS (PARTITION BY order_id ORDER BY updated_at_ts)"""


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and durations of status transitions between pending, paid and cancelled."""
    return history.status_transitions(read_input(spark, sf_dir, "order_feed"))


STATUS_TRANSITIONS_SQL = f"""
WITH states AS (SELECT *, {sql.STATE} AS state FROM {_VERSIONS}),
moves AS (
    SELECT order_id, lag(state) OVER versions AS from_status, state AS to_status,
           date_diff('second', lag(updated_at_ts) OVER versions, updated_at_ts) AS waited
    FROM states WINDOW versions AS (PARTITION BY order_id ORDER BY updated_at_ts))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(waited) AS avg_seconds, max(waited) AS max_seconds
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL"""


def month_end_report_snapshots(
    spark: SparkSession, sf_dir: str, year: int = 2024
) -> DataFrame:
    """Return a snapshot of the province report as of each month end in `year`."""
    return history.month_end_snapshots(*read_feeds(spark, sf_dir), year)


_KNOWN_AT_MONTH_END = f"""(
    SELECT *, strftime(make_date(2024, month_no, 1), '%Y-%m') AS snapshot_month
    FROM (SELECT *, unnest(range(1, 13)) AS month_no FROM {sql.FEED})
    WHERE updated_at_ts < make_date(2024, month_no, 1) + INTERVAL 1 MONTH)"""
MONTH_END_REPORT_SNAPSHOTS_SQL = f"""
SELECT snapshot_month, province, {sql.MEASURES}
FROM {sql.validate_report_rows(sql.latest_per_key(_KNOWN_AT_MONTH_END, per="snapshot_month, order_id"))}
WHERE error_reason = '' GROUP BY ALL"""
