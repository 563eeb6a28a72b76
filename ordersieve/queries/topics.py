"""Queries that publish to a topic or audit its retained messages."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.publish import run_publish_job
from ordersieve.plans import topic_audit
from ordersieve.plans.messages import POSITION_COLUMNS, decode_messages
from ordersieve.queries import sql
from ordersieve.queries.staging import as_csv_files
from ordersieve.sources.inputs import read_input
from ordersieve.sources.scratch import create_scratch_folder
from ordersieve.sources.topics import FolderTopic


def publish_orders_job(spark: SparkSession, sf_dir: str, rounds: int = 2) -> DataFrame:
    """Publish the feed's CSV files to a new three-partition topic and return its messages."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    with as_csv_files(spark, sf_dir, "order_feed") as [feed_csv]:
        run_publish_job(spark, feed_csv, topic, rounds, multi_line=True)
    return decode_messages(topic.read(spark)).select(
        *POSITION_COLUMNS, "msg_key", "payload.*"
    )


def topic_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offset gaps in the topic, which a streaming consumer silently skips."""
    return topic_audit.offset_gaps(read_input(spark, sf_dir, "order_topic"))


TOPIC_OFFSET_GAPS_SQL = """
SELECT kafka_partition, kafka_offset + 1 AS first_missing,
       lead(kafka_offset) OVER arrival - 1 AS last_missing,
       lead(kafka_offset) OVER arrival - kafka_offset - 1 AS missing_messages,
       kafka_timestamp AS time_before, lead(kafka_timestamp) OVER arrival AS time_after
FROM order_topic WINDOW arrival AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_messages > 0"""


def topic_lateness_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile message lateness relative to the latest timestamp seen so far in each partition."""
    return topic_audit.lateness_profile(read_input(spark, sf_dir, "order_topic"))


TOPIC_LATENESS_PROFILE_SQL = """
SELECT kafka_partition,
       CASE WHEN late = 0 THEN 'NONE' WHEN late <= 60000 THEN 'MINUTE'
            WHEN late <= 3600000 THEN 'HOUR' WHEN late <= 86400000 THEN 'DAY'
            ELSE 'LONGER' END AS lateness_band,
       count(*) AS messages, max(late) AS max_lateness_ms
FROM (SELECT kafka_partition,
             (epoch_us(max(kafka_timestamp) OVER arrival) - epoch_us(kafka_timestamp)) // 1000 late
      FROM order_topic WINDOW arrival AS (PARTITION BY kafka_partition ORDER BY kafka_offset))
GROUP BY ALL"""


def topic_feed_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order versions that are missing from the topic or feed, or whose amounts differ."""
    messages_df, feed_df = (
        read_input(spark, sf_dir, name) for name in ("order_topic", "order_feed")
    )
    return topic_audit.reconcile_with_feed(messages_df, feed_df)


TOPIC_FEED_RECONCILE_SQL = f"""
WITH fed AS (SELECT order_id, updated_at_ts, count(*) AS in_feed, max(amount) AS feed_amount
             FROM {sql.FEED} GROUP BY ALL),
     sent AS (SELECT order_id, updated_at_ts, count(*) AS in_topic, max(amount) AS topic_amount
              FROM {sql.MESSAGES} GROUP BY ALL)
SELECT order_id, updated_at_ts,
       CASE WHEN in_feed IS NULL THEN 'NOT_IN_FEED'
            WHEN in_topic IS NULL AND updated_at_ts
                 BETWEEN (SELECT min(kafka_timestamp) FROM order_topic)
                 AND (SELECT max(kafka_timestamp) FROM order_topic) THEN 'NOT_IN_TOPIC'
            WHEN in_topic > 0 AND feed_amount IS DISTINCT FROM topic_amount THEN 'AMOUNT_DIFFERS'
       END AS finding,
       coalesce(in_feed, 0) AS feed_rows, coalesce(in_topic, 0) AS topic_messages,
       feed_amount, topic_amount
FROM fed FULL JOIN sent USING (order_id, updated_at_ts)
WHERE order_id IS NOT NULL AND updated_at_ts IS NOT NULL AND finding IS NOT NULL"""
