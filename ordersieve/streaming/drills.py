"""End-to-end checks that run the streaming jobs through production scenarios on real messages.

Each check uses its own working directory for its topic, checkpoints and output.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersieve.functions.cells import empty_as_null
from ordersieve.functions.money import sum_where
from ordersieve.jobs.publish import publish_rows
from ordersieve.operators.validation import filter_by_rules
from ordersieve.plans import rules
from ordersieve.plans.messages import POSITION_COLUMNS
from ordersieve.plans.orders import cast_order_columns
from ordersieve.plans.reports import MEASURES, order_report
from ordersieve.sources.topics import StartPosition, Topic
from ordersieve.streaming.events import AppendStream, InspectStream
from ordersieve.streaming.replay import (
    limit_batch_size,
    create_topic_for_batches,
    split_by_offset_range,
)
from ordersieve.streaming.reports import CompleteReportStream, UpdateReportStream
from ordersieve.streaming.runner import StreamSettings, drain_concurrently

_RELATIVE_TOLERANCE = 1e-9
_POLL_SECONDS = 0.1


def run_restart_check(messages: DataFrame, work_dir: str) -> DataFrame:
    """Stop the append and report jobs halfway, resume them, then restart them with no new data.

    Returns both jobs' results per province, which must match those of an uninterrupted run.
    """
    spark = messages.sparkSession
    topic = create_topic_for_batches(spark, f"{work_dir}/topic", messages.count(), 2)
    settings = StreamSettings.under(work_dir, topic)
    append_job = AppendStream(spark, settings)
    report_job = CompleteReportStream(spark, settings)
    for chunk in split_by_offset_range(messages, 2):
        topic.append(chunk)
        drain_concurrently(append_job, report_job)
    drain_concurrently(append_job, report_job)

    stored = (
        append_job.result()
        .groupBy("province")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct(*POSITION_COLUMNS).alias("stored_positions"),
            F.sum("amount").alias("stored_amount"),
        )
    )
    reported = report_job.result().selectExpr(
        "province", "total_orders AS report_orders", "total_amount AS report_amount"
    )
    return stored.join(reported, "province", "full")


def run_late_start_check(
    spark: SparkSession, topic: Topic, start: StartPosition, work_dir: str
) -> DataFrame:
    """Start a new consumer at `start` and summarise the consumed messages per partition."""
    settings = StreamSettings.under(work_dir, topic, start=start)
    consumed = InspectStream(spark, settings).drain().result()
    is_valid = F.col("error_reason") == ""
    return consumed.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("start_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count("*").alias("messages"),
        F.count_if(is_valid).alias("valid_messages"),
        sum_where(is_valid).alias("valid_amount"),
    )


class _PublishedFeedReport(CompleteReportStream):
    """Restores null customer IDs, which the publisher serialises as empty strings."""

    def orders(self, messages: DataFrame) -> DataFrame:
        customer_id = empty_as_null(F.col("customer_id"))
        return super().orders(messages).withColumn("customer_id", customer_id)


def run_parity_check(feed: DataFrame, work_dir: str, num_batches: int = 3) -> DataFrame:
    """Publish a feed and reconcile its streaming and batch reports with a full outer join."""
    spark = feed.sparkSession
    topic = create_topic_for_batches(
        spark, f"{work_dir}/topic", feed.count(), num_batches
    )
    publish_rows(feed, topic)
    settings = StreamSettings.under(
        work_dir, limit_batch_size(spark, topic, num_batches)
    )
    stream_report = _PublishedFeedReport(spark, settings).drain().result()

    batch_report = order_report(
        filter_by_rules(cast_order_columns(feed), rules.STREAM_RULES)
    )
    batch_measures = batch_report.select("province", F.struct(*MEASURES).alias("batch"))
    matches = F.lit(True)
    for name, data_type in batch_report.drop("province").dtypes:
        actual = F.col(name)
        expected = F.col(f"batch.{name}")
        tolerance = F.abs(expected) * (
            _RELATIVE_TOLERANCE if data_type == "double" else 0
        )
        matches &= (actual == expected) | (F.abs(actual - expected) <= tolerance)
    return stream_report.join(batch_measures, "province", "full").select(
        "province",
        *MEASURES,
        F.col("batch.total_orders").alias("batch_orders"),
        F.col("batch.total_amount").alias("batch_amount"),
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


def _await_messages(query: StreamingQuery, expected_count: int) -> None:
    """Block until the query processes `expected_count` messages or stops; raise if it fails."""
    rows_by_batch = {}
    while query.isActive and sum(rows_by_batch.values()) < expected_count:
        time.sleep(_POLL_SECONDS)
        rows_by_batch |= {
            p.batchId: p.numInputRows for p in query.recentProgress if p.numInputRows
        }
    if error := query.exception():
        raise error


def run_live_check(
    messages: DataFrame, work_dir: str, num_chunks: int = 3, **options
) -> DataFrame:
    """Run the report on a processing-time trigger while publishing; return its change log."""
    spark = messages.sparkSession
    message_count = messages.count()
    topic = create_topic_for_batches(
        spark, f"{work_dir}/topic", message_count, num_chunks
    )
    first_chunk, *remaining_chunks = split_by_offset_range(messages, num_chunks)
    topic.append(first_chunk)
    job = UpdateReportStream(spark, StreamSettings.under(work_dir, topic, **options))
    query = job.start()
    try:
        _await_messages(query, first_chunk.count())
        for chunk in remaining_chunks:
            topic.append(chunk)
        _await_messages(query, message_count)
    finally:
        query.stop()
    # Progress metrics double-count rows from retried tasks, so some messages may be unprocessed.
    return job.drain().change_log()
