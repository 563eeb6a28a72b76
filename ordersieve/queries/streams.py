"""Queries that run a streaming job on the retained messages and return its stored output."""

import json
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.queries import sql
from ordersieve.queries.staging import in_several_batches, retained_topic
from ordersieve.sources.inputs import read_input
from ordersieve.sources.scratch import create_scratch_folder
from ordersieve.sources.topics import FolderTopic, StartPosition, Topic, start_position
from ordersieve.streaming import drills, events, orders, reports
from ordersieve.streaming.backfill import BackfillStream
from ordersieve.streaming.mending import replay_dead_letters
from ordersieve.streaming.runner import StreamSettings, drain_concurrently

_POSITION_COLUMNS = "kafka_partition, kafka_offset"
_CURRENT_MESSAGES = f"""(
    SELECT * FROM {sql.VALID_MESSAGES} QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1)"""


def _build_settings(spark: SparkSession, topic: Topic) -> StreamSettings:
    return StreamSettings.under(create_scratch_folder(spark, "stream"), topic)


def _build_backlog_settings(spark: SparkSession, sf_dir: str) -> StreamSettings:
    return _build_settings(spark, retained_topic(sf_dir))


def stream_inspect_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode and validate every message in inspect mode, including error reasons and offsets."""
    return (
        events.InspectStream(spark, _build_backlog_settings(spark, sf_dir))
        .drain()
        .result()
    )


CHECKED_MESSAGES_SQL = f"""
SELECT {_POSITION_COLUMNS}, kafka_timestamp, {sql.LEGACY}, error_reason FROM {sql.MESSAGES}"""


def stream_append_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each valid message exactly once to a table partitioned by province."""
    return (
        events.AppendStream(spark, _build_backlog_settings(spark, sf_dir))
        .drain()
        .result()
    )


VALID_MESSAGES_SQL = f"""
SELECT {_POSITION_COLUMNS}, kafka_timestamp, raw_value, {sql.CURRENT}, event_sent_at,
       order_day AS order_date_ts, updated_at_ts, error_reason
FROM {sql.VALID_MESSAGES}"""


def stream_report_update_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest metrics per province after several micro-batches in update mode."""
    with in_several_batches(spark, sf_dir) as topic:
        return (
            reports.UpdateReportStream(spark, _build_settings(spark, topic))
            .drain()
            .result()
        )


def stream_report_complete_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final report after several micro-batches in complete mode."""
    with in_several_batches(spark, sf_dir) as topic:
        return (
            reports.CompleteReportStream(spark, _build_settings(spark, topic))
            .drain()
            .result()
        )


MESSAGE_REPORT_SQL = (
    f"SELECT province, {sql.MEASURES} FROM {sql.VALID_MESSAGES} GROUP BY province"
)


def stream_report_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report with approximate distinct customer counts, which bound the state size."""
    return (
        reports.ApproximateReportStream(spark, _build_backlog_settings(spark, sf_dir))
        .drain()
        .result()
    )


def stream_live_report_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report rows updated by each five-second micro-batch while a publisher runs."""
    return drills.run_live_check(
        read_input(spark, sf_dir, "order_topic"), create_scratch_folder(spark, "live")
    )


def stream_restart_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-province totals from the append and report streams after two restarts."""
    messages_df = read_input(spark, sf_dir, "order_topic")
    return drills.run_restart_check(
        messages_df, create_scratch_folder(spark, "restart")
    )


RECOVERED_TOTALS_SQL = f"""
SELECT province, count(*) AS stored_rows, count(*) AS stored_positions,
       sum(amount) AS stored_amount, count(*) AS report_orders, sum(amount) AS report_amount
FROM {sql.VALID_MESSAGES} GROUP BY province"""


def stream_start_position(
    spark: SparkSession, sf_dir: str, start: StartPosition = datetime(2024, 12, 1)
) -> DataFrame:
    """Summarise the messages read per partition by a new consumer starting at `start`."""
    return drills.run_late_start_check(
        spark, retained_topic(sf_dir), start, create_scratch_folder(spark, "late")
    )


CONSUMED_FROM_START_SQL = f"""
SELECT kafka_partition, min(kafka_offset) AS start_offset, max(kafka_offset) AS last_offset,
       count(*) AS messages, count(*) FILTER (error_reason = '') AS valid_messages,
       coalesce(sum(amount) FILTER (error_reason = ''), 0) AS valid_amount
FROM (SELECT * FROM {sql.MESSAGES}
      QUALIFY bool_or(kafka_timestamp >= TIMESTAMP '2024-12-01')
              OVER (PARTITION BY kafka_partition ORDER BY kafka_offset))
GROUP BY kafka_partition"""


def stream_backfill_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream from each partition's midpoint, backfill twice and return the valid messages."""
    topic = retained_topic(sf_dir)
    scratch_dir = create_scratch_folder(spark, "backfill")
    midpoint_expr = F.expr(
        "min(kafka_offset) + (max(kafka_offset) - min(kafka_offset)) DIV 2"
    )
    midpoints = dict(
        topic.read(spark).groupBy("kafka_partition").agg(midpoint_expr).collect()
    )
    for run_no, start in enumerate(
        (json.dumps({topic.name: midpoints}), "earliest", "earliest"), 1
    ):
        checkpoint = f"{scratch_dir}/checkpoint-{run_no}"
        settings = StreamSettings(
            topic, checkpoint, scratch_dir, start_position(start, topic.name)
        )
        stream = BackfillStream(spark, settings, run_no).drain()
    return stream.result().drop("is_replay")


BACKFILLED_MESSAGES_SQL = f"""
SELECT {_POSITION_COLUMNS}, {sql.CURRENT},
       if(kafka_offset >= (min(kafka_offset) OVER own + max(kafka_offset) OVER own) // 2, 1, 2)
           AS run_no
FROM {sql.MESSAGES} WINDOW own AS (PARTITION BY kafka_partition) QUALIFY error_reason = ''"""


def batch_stream_parity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the feed and compare its streaming report with the batch report of the same rows."""
    return drills.run_parity_check(
        read_input(spark, sf_dir, "order_feed"), create_scratch_folder(spark, "parity")
    )


BATCH_STREAM_PARITY_SQL = f"""
SELECT province, {sql.MEASURES}, count(*) AS batch_orders, sum(amount) AS batch_amount,
       true AS matches
FROM {sql.FEED} WHERE {sql.VALID} AND order_id IS NOT NULL GROUP BY province"""


def stream_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rejected messages with their error reasons and original payloads."""
    return (
        events.DeadLetterStream(spark, _build_backlog_settings(spark, sf_dir))
        .drain()
        .result()
    )


DEAD_LETTERS_SQL = f"""
SELECT {_POSITION_COLUMNS}, kafka_timestamp, decode(msg_key) AS msg_key, raw_value, error_reason, no_fields
FROM {sql.MESSAGES} WHERE error_reason <> ''"""


def dead_letter_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay dead letters twice with delta corrections and return each outcome and stored row."""
    settings = _build_backlog_settings(spark, sf_dir)
    dead_letter_stream = events.DeadLetterStream(spark, settings)
    drain_concurrently(BackfillStream(spark, settings), dead_letter_stream)
    replay_settings = replace(
        settings, topic=FolderTopic(create_scratch_folder(spark, "replays"))
    )
    corrections_df = read_input(spark, sf_dir, "order_delta")
    replay_dead_letters(dead_letter_stream.result(), corrections_df, replay_settings)
    return replay_dead_letters(
        dead_letter_stream.result(), corrections_df, replay_settings
    )


DEAD_LETTER_FATES_SQL = f"""
WITH fates AS (
    SELECT {_POSITION_COLUMNS}, fix.*
    FROM (SELECT {_POSITION_COLUMNS}, updated_at_ts AS own_time,
                 coalesce(order_id, {sql.parse_bigint("decode(msg_key)")}) AS own_order
          FROM {sql.MESSAGES} WHERE error_reason <> '')
    LEFT JOIN (SELECT *, {sql.VALID} AS mends FROM {sql.latest_per_key(sql.DELTA)}) AS fix
    ON own_order = order_id AND updated_at_ts > coalesce(own_time, '-infinity'::TIMESTAMP))
SELECT {_POSITION_COLUMNS}, 'REPLAYED' AS outcome, 1::BIGINT AS stored_rows, order_id,
       coalesce(customer_id, '') AS customer_id, province, amount, coalesce(status, '') AS status,
       order_date, updated_at
FROM fates WHERE mends
UNION ALL BY NAME
SELECT {_POSITION_COLUMNS}, if(mends IS NULL, 'NO_CORRECTION', 'STILL_INVALID') AS outcome, 0 AS stored_rows
FROM fates WHERE mends IS NOT TRUE"""


def stream_drop_replays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate order events across publisher retries and replays."""
    return (
        events.DistinctEventStream(spark, _build_backlog_settings(spark, sf_dir))
        .drain()
        .result()
    )


DISTINCT_EVENTS_SQL = f"SELECT DISTINCT {sql.CURRENT} FROM {sql.VALID_MESSAGES}"


def stream_customer_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the batch job's customer check, customer details and order level to valid messages."""
    customers_df = read_input(spark, sf_dir, "customer_feed")
    return (
        events.CustomerCheckStream(
            spark, _build_backlog_settings(spark, sf_dir), customers_df
        )
        .drain()
        .result()
    )


MESSAGE_CUSTOMER_CHECK_SQL = f"""
SELECT {_POSITION_COLUMNS}, order_id, customer_id, province, amount,
       CASE WHEN coalesce(customer_id, '') = '' THEN 'NONE' WHEN listed THEN 'FOUND'
            ELSE 'CUSTOMER_NOT_FOUND' END AS customer_state,
       customer_name, customer_type, {sql.LEVEL} AS order_level
FROM {sql.VALID_MESSAGES} LEFT JOIN {sql.CUSTOMERS} USING (customer_id)"""


def stream_latest_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest valid message for each order and return the stored table."""
    return (
        orders.LatestOrderStream(spark, _build_backlog_settings(spark, sf_dir))
        .drain()
        .result()
    )


LATEST_MESSAGES_SQL = (
    f"SELECT {sql.LEGACY}, updated_at_ts, {_POSITION_COLUMNS} FROM {_CURRENT_MESSAGES}"
)


def stream_current_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the streaming province report, counting only each order's latest valid message."""
    return (
        orders.CurrentReportStream(spark, _build_backlog_settings(spark, sf_dir))
        .drain()
        .result()
    )


CURRENT_REPORT_SQL = (
    f"SELECT province, {sql.MEASURES} FROM {_CURRENT_MESSAGES} GROUP BY province"
)


def stream_hourly_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly message counts, valid revenue and failure counts per validation rule."""
    return (
        reports.HourlyQualityStream(spark, _build_backlog_settings(spark, sf_dir))
        .drain()
        .result()
    )


HOURLY_QUALITY_SQL = f"""
SELECT date_trunc('hour', kafka_timestamp) AS hour_start, count(*) AS messages,
       count(*) FILTER (error_reason = '') AS valid_messages,
       coalesce(sum(amount) FILTER (error_reason = ''), 0) AS valid_amount,
       count(*) FILTER (order_id IS NULL) AS bad_order_ids,
       count(*) FILTER (NOT amount_ok) AS bad_amounts, count(*) FILTER (NOT date_ok) AS bad_dates,
       count(*) FILTER (NOT province_ok) AS missing_provinces
FROM {sql.MESSAGES} GROUP BY ALL"""


def stream_payment_wait(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pending order's time to payment and outcome: on time, late, cancelled or open."""
    return (
        orders.PaymentWaitStream(spark, _build_backlog_settings(spark, sf_dir))
        .drain()
        .result()
    )


PAYMENT_WAIT_SQL = f"""
SELECT order_id, pending_at, paid_at, date_diff('second', pending_at, paid_at) AS wait_seconds,
       CASE WHEN wait_seconds <= 86400 THEN 'ON_TIME' WHEN wait_seconds > 86400 THEN 'LATE'
            WHEN cancelled THEN 'CANCELLED' ELSE 'OPEN' END AS outcome
FROM (SELECT order_id, min(updated_at_ts) FILTER (status = 'PENDING') AS pending_at,
             min(updated_at_ts) FILTER (status = 'PAID') AS paid_at,
             bool_or(status = 'CANCELLED') AS cancelled
      FROM {sql.VALID_MESSAGES} WHERE updated_at_ts IS NOT NULL GROUP BY order_id)
WHERE pending_at IS NOT NULL"""
