"""Reference SQL for each query, and helpers to verify queries concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from ordersieve.queries import (
    current_orders,
    customers,
    deliveries,
    estimates,
    history,
    quality,
    reports,
    storage,
    streams,
    topics,
)
from ordersieve.queries.catalog import QUERIES
from tests.comparison import assert_matches_sql, collect_rows

STATEMENTS = {
    quality.order_quality_job: quality.VERIFIED_PROVINCE_TOTALS_SQL,
    quality.clean_orders: quality.CLEAN_ORDERS_SQL,
    quality.quality_quarantine: quality.QUALITY_QUARANTINE_SQL,
    quality.null_profile: quality.NULL_PROFILE_SQL,
    quality.bad_value_shapes: quality.BAD_VALUE_SHAPES_SQL,
    quality.duplicate_order_ids: quality.DUPLICATE_ORDER_IDS_SQL,
    quality.rule_set_comparison: quality.RULE_SET_COMPARISON_SQL,
    quality.daily_quality_alerts: quality.DAILY_QUALITY_ALERTS_SQL,
    quality.delivery_drift: quality.DELIVERY_DRIFT_SQL,
    quality.province_spelling_variants: quality.PROVINCE_SPELLING_VARIANTS_SQL,
    current_orders.latest_orders: current_orders.LATEST_ORDERS_SQL,
    current_orders.orders_without_customer: current_orders.ORDERS_WITHOUT_CUSTOMER_SQL,
    current_orders.unmapped_orders: current_orders.UNMAPPED_ORDERS_SQL,
    current_orders.report_quarantine: current_orders.REPORT_QUARANTINE_SQL,
    current_orders.enriched_orders: current_orders.ENRICHED_ORDERS_SQL,
    current_orders.stage_counts: current_orders.STAGE_COUNTS_SQL,
    current_orders.reason_histogram: current_orders.REASON_HISTOGRAM_SQL,
    current_orders.quarantine_preview: current_orders.QUARANTINE_PREVIEW_SQL,
    current_orders.recoverable_orders: current_orders.RECOVERABLE_ORDERS_SQL,
    current_orders.suspected_double_orders: current_orders.SUSPECTED_DOUBLE_ORDERS_SQL,
    current_orders.amount_outliers: current_orders.AMOUNT_OUTLIERS_SQL,
    reports.province_report_job: reports.PROVINCE_REPORT_SQL,
    reports.province_report: reports.PROVINCE_REPORT_SQL,
    reports.order_level_distribution: reports.ORDER_LEVEL_DISTRIBUTION_SQL,
    reports.report_subtotals: reports.REPORT_SUBTOTALS_SQL,
    reports.customer_order_summary: reports.CUSTOMER_ORDER_SUMMARY_SQL,
    reports.top_customers_by_province: reports.TOP_CUSTOMERS_BY_PROVINCE_SQL,
    reports.daily_revenue_trend: reports.DAILY_REVENUE_TREND_SQL,
    reports.pending_order_aging: reports.PENDING_ORDER_AGING_SQL,
    customers.customer_dimension_load: customers.CUSTOMER_DIMENSION_SQL,
    customers.unknown_customer_matches: customers.UNKNOWN_CUSTOMER_MATCHES_SQL,
    customers.linked_customer_groups: customers.LINKED_CUSTOMER_GROUPS_SQL,
    deliveries.csv_typed_scan: deliveries.CSV_TYPED_SCAN_SQL,
    deliveries.csv_scan_by_header: deliveries.CSV_SCAN_BY_HEADER_SQL,
    deliveries.csv_malformed_lines: deliveries.CSV_MALFORMED_LINES_SQL,
    deliveries.csv_delivery_manifest: deliveries.CSV_DELIVERY_MANIFEST_SQL,
    deliveries.append_delivery_once: deliveries.STORED_TOTALS_PER_FILE_SQL,
    deliveries.delivery_load_job: deliveries.LOADED_FILES_SQL,
    deliveries.raw_feed_csv_export: deliveries.RAW_FEED_SQL,
    storage.union_feed_layouts: storage.UNION_FEED_LAYOUTS_SQL,
    storage.write_mode_check: storage.WRITE_MODE_CHECK_SQL,
    storage.append_new_orders: storage.ARCHIVE_WITH_NEW_ORDERS_SQL,
    storage.province_folder_read: storage.LARGEST_PROVINCE_ROWS_SQL,
    storage.readback_check: storage.READBACK_CHECK_SQL,
    storage.copy_row_diff: storage.COPY_ROW_DIFF_SQL,
    storage.copy_province_diff: storage.COPY_PROVINCE_DIFF_SQL,
    storage.copy_repair_job: storage.REPAIRED_PROVINCES_SQL,
    storage.partition_column_profile: storage.PARTITION_COLUMN_PROFILE_SQL,
    history.upsert_order_delta: history.MERGED_ORDERS_SQL,
    history.quarantine_reload: history.QUARANTINE_RELOAD_SQL,
    history.incremental_report_refresh: history.REFRESHED_MONTHLY_REPORT_SQL,
    history.order_version_history: history.ORDER_VERSION_HISTORY_SQL,
    history.status_transitions: history.STATUS_TRANSITIONS_SQL,
    history.month_end_report_snapshots: history.MONTH_END_REPORT_SNAPSHOTS_SQL,
    streams.stream_inspect_job: streams.CHECKED_MESSAGES_SQL,
    streams.stream_append_job: streams.VALID_MESSAGES_SQL,
    streams.stream_report_update_job: streams.MESSAGE_REPORT_SQL,
    streams.stream_report_complete_job: streams.MESSAGE_REPORT_SQL,
    streams.stream_restart_recovery: streams.RECOVERED_TOTALS_SQL,
    streams.stream_start_position: streams.CONSUMED_FROM_START_SQL,
    streams.stream_backfill_job: streams.BACKFILLED_MESSAGES_SQL,
    streams.batch_stream_parity_job: streams.BATCH_STREAM_PARITY_SQL,
    streams.stream_dead_letters: streams.DEAD_LETTERS_SQL,
    streams.dead_letter_replay: streams.DEAD_LETTER_FATES_SQL,
    streams.stream_drop_replays: streams.DISTINCT_EVENTS_SQL,
    streams.stream_customer_check: streams.MESSAGE_CUSTOMER_CHECK_SQL,
    streams.stream_latest_upsert: streams.LATEST_MESSAGES_SQL,
    streams.stream_current_report: streams.CURRENT_REPORT_SQL,
    streams.stream_hourly_quality: streams.HOURLY_QUALITY_SQL,
    streams.stream_payment_wait: streams.PAYMENT_WAIT_SQL,
    topics.topic_offset_gaps: topics.TOPIC_OFFSET_GAPS_SQL,
    topics.topic_lateness_profile: topics.TOPIC_LATENESS_PROFILE_SQL,
    topics.topic_feed_reconcile: topics.TOPIC_FEED_RECONCILE_SQL,
    estimates.approx_heavy_customers: estimates.HEAVY_CUSTOMERS_SQL,
}
_MAX_CONCURRENT_CHECKS = 6


def _check(query: Callable, spark: SparkSession, tables: str) -> None:
    """Compare a query's result with its reference SQL.

    Queries without reference SQL are only smoke-tested here; their results are tested separately.
    """
    session = spark.newSession()
    for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    result = query(session, tables)
    if query in STATEMENTS:
        assert_matches_sql(result, tables, STATEMENTS[query])
    else:
        collect_rows(result)


def start_checks(
    request: pytest.FixtureRequest, spark: SparkSession, tables: str
) -> Iterator[dict[str, Future]]:
    """Check a test module's selected queries concurrently, since each leaves most cores idle."""
    items = (item for item in request.session.items if item.module is request.module)
    query_names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_CHECKS)
    yield {
        name: pool.submit(_check, QUERIES[name], spark, tables) for name in query_names
    }
    pool.shutdown(cancel_futures=True)
