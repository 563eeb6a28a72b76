"""Data quality queries on the raw order feed."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.outputs import QUARANTINE_TABLE
from ordersieve.jobs.quality import run_quality_job
from ordersieve.operators.validation import get_failed_rows
from ordersieve.plans import orders, profiles
from ordersieve.queries import sql
from ordersieve.queries.staging import as_csv_files
from ordersieve.schemas import ORDER_COLUMNS
from ordersieve.sources.inputs import read_feeds, read_input
from ordersieve.sources.parquet_tables import write_table
from ordersieve.sources.scratch import create_scratch_folder


def order_quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full quality job on the feed staged as CSV and return verified province totals."""
    output_dir = create_scratch_folder(spark, "quality-job")
    new_orders = read_input(spark, sf_dir, "new_orders")
    with as_csv_files(spark, sf_dir, "order_feed") as [feed_path]:
        return run_quality_job(
            spark, feed_path, output_dir, new_orders, multi_line=True
        ).province_totals


VERIFIED_PROVINCE_TOTALS_SQL = f"""
SELECT province, count(*) AS order_count, sum(amount) AS total_amount, count(*) AS folder_rows,
       true AS matches
FROM {sql.FEED} WHERE {sql.VALID} GROUP BY province"""


def clean_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast and normalise every feed row, adding validity flags for its amount and date."""
    return orders.clean_orders(read_input(spark, sf_dir, "order_feed"))


CLEAN_ORDERS_SQL = f"""
SELECT {sql.CURRENT}, updated_at_ts, amount_ok AS is_amount_valid, date_ok AS is_date_valid
FROM {sql.FEED}"""


def quality_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return rows with an invalid amount, date or province, listing all reasons."""
    invalid = get_failed_rows(
        orders.validate_quality(read_input(spark, sf_dir, "order_feed"))
    )
    return write_table(
        invalid, f"{create_scratch_folder(spark, 'quality')}/{QUARANTINE_TABLE}"
    )


_QUALITY_REASONS = sql.error_reasons(
    INVALID_AMOUNT="amount_ok", INVALID_DATE="date_ok", MISSING_PROVINCE="province_ok"
)
QUALITY_QUARANTINE_SQL = f"""
SELECT {sql.LEGACY}, {_QUALITY_REASONS} AS error_reason FROM {sql.FEED} WHERE NOT ({sql.VALID})"""


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the null and unparseable values in each feed column."""
    return profiles.null_profile(read_input(spark, sf_dir, "order_feed"))


NULL_PROFILE_SQL = f"WITH feed AS {sql.FEED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows,
        count(*) - count({name}) AS null_rows,
        count({"raw_amount" if name == "amount" else name}) - count({name}) AS unreadable_rows
        FROM feed""" for name in ORDER_COLUMNS
)


def bad_value_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group unparseable amounts, dates and timestamps by format pattern."""
    return profiles.profile_invalid_formats(read_input(spark, sf_dir, "order_feed"))


BAD_VALUE_SHAPES_SQL = f"""
WITH feed AS {sql.FEED}, bad AS (
    SELECT 'amount' AS column_name, raw_amount AS cell FROM feed WHERE amount IS NULL
    UNION ALL SELECT 'order_date', order_date FROM feed WHERE NOT date_ok
    UNION ALL SELECT 'updated_at', updated_at FROM feed WHERE updated_at_ts IS NULL)
SELECT column_name,
       regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS row_count, count(DISTINCT cell) AS distinct_values, min(cell) AS example
FROM bad WHERE cell IS NOT NULL GROUP BY ALL"""


def duplicate_order_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile duplicate order ids, separating exact duplicates, versions and timestamp ties."""
    return profiles.duplicate_order_ids(read_input(spark, sf_dir, "order_feed"))


DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, count(*) AS row_count, count(DISTINCT raw) AS distinct_rows,
       min(updated_at_ts) AS first_updated_at, max(updated_at_ts) AS last_updated_at,
       count(DISTINCT raw) FILTER (updated_at_ts IS NOT DISTINCT FROM last_time) > 1 AS latest_tied
FROM (SELECT *, [customer_id, province, raw_amount, raw_status, order_date, updated_at] AS raw,
             max(updated_at_ts) OVER (PARTITION BY order_id) AS last_time
      FROM {sql.FEED})
GROUP BY order_id HAVING count(*) > 1"""


def rule_set_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the results of the quality, report and stream validation rules on the same rows."""
    return profiles.rule_set_comparison(*read_feeds(spark, sf_dir))


RULE_SET_COMPARISON_SQL = f"""
SELECT {sql.VALID} AS quality_ok, error_reason = '' AS report_ok,
       {sql.VALID} AND order_id IS NOT NULL AS stream_ok,
       count(*) AS row_count, coalesce(sum(amount) FILTER (amount_ok), 0) AS positive_amount
FROM {sql.validate_report_rows(sql.FEED)} GROUP BY ALL"""


def daily_quality_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily invalid row rate and flag days above twice the trailing 28-day baseline."""
    return profiles.daily_quality_alerts(read_input(spark, sf_dir, "order_feed"))


DAILY_QUALITY_ALERTS_SQL = f"""
WITH days AS (
    SELECT updated_at_ts::DATE AS update_day, count(*) AS row_count,
           count(*) FILTER (NOT amount_ok) AS bad_amounts,
           count(*) FILTER (NOT date_ok) AS bad_dates,
           count(*) FILTER (NOT province_ok) AS missing_provinces,
           count(*) FILTER (NOT ({sql.VALID})) AS invalid_rows
    FROM {sql.FEED} WHERE updated_at_ts IS NOT NULL GROUP BY ALL)
SELECT *, invalid_rows / row_count AS invalid_rate,
       sum(invalid_rows) OVER earlier / sum(row_count) OVER earlier AS baseline_rate,
       coalesce(invalid_rows * sum(row_count) OVER earlier
                > 2 * row_count * sum(invalid_rows) OVER earlier, false) AS alert
FROM days
WINDOW earlier AS (ORDER BY update_day - DATE '1970-01-01'
                   RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)"""


def delivery_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect distribution drift between the feed and the incoming delta before it is merged."""
    feed, delta = (
        read_input(spark, sf_dir, name) for name in ("order_feed", "order_delta")
    )
    return profiles.delivery_drift(feed, delta)


DELIVERY_DRIFT_SQL = f"""
WITH counts AS (
    SELECT trait, value, count(*) FILTER (old) AS feed_rows,
           count(*) FILTER (NOT old) AS delivery_rows,
           nullif((SELECT count(*) FROM order_feed), 0) AS m,
           nullif((SELECT count(*) FROM order_delta), 0) AS n
    FROM (SELECT old, unnest(['province', 'state', 'order_level', 'error_reason']) AS trait,
                 unnest([province, {sql.STATE}, if(amount_ok, {sql.LEVEL}, NULL),
                         {_QUALITY_REASONS}]) AS value
          FROM (SELECT *, true AS old FROM {sql.FEED} UNION ALL SELECT *, false FROM {sql.DELTA}))
    GROUP BY trait, value)
SELECT trait, value, feed_rows, delivery_rows, feed_rows / m AS feed_share,
       delivery_rows / n AS delivery_share,
       (delivery_share - feed_share) / nullif(sqrt(pooled * (1 - pooled) * (1 / m + 1 / n)), 0)
           AS score,
       coalesce(abs(score) > 4
                AND (feed_share > 1.25 * delivery_share OR delivery_share > 1.25 * feed_share),
                false) AS drifted
FROM (SELECT *, (feed_rows + delivery_rows) / (m + n) AS pooled FROM counts)"""


def province_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spelling variants that split a province across report rows, and the most common one."""
    return profiles.province_spelling_variants(read_input(spark, sf_dir, "order_feed"))


PROVINCE_SPELLING_VARIANTS_SQL = """
SELECT *, first_value(province) OVER (
           PARTITION BY folded_name ORDER BY row_count DESC, province) AS usual_spelling
FROM (SELECT province, lower(regexp_replace(trim(province, ' '), ' +', ' ', 'g')) AS folded_name,
             count(*) AS row_count
      FROM order_feed WHERE trim(province, ' ') <> '' GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1"""
