"""Batch audits of a Kafka topic's retained messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.bands import bucket_by_upper_bound
from ordersieve.functions.times import millis_between
from ordersieve.operators.barrier import filter_without_pushdown
from ordersieve.operators.compare import union_with_label
from ordersieve.operators.sequence import (
    WindowStep,
    apply_window_steps,
    lag_step,
    running_max,
)
from ordersieve.plans.messages import POSITION_COLUMNS, validate_messages
from ordersieve.plans.orders import cast_order_columns, with_update_timestamp

LATENESS_UPPER_BOUNDS_MS = {
    "NONE": 0,
    "MINUTE": 60_000,
    "HOUR": 3_600_000,
    "DAY": 86_400_000,
}
# A topic has few partitions, so split each into blocks of 2^18 offsets for parallelism.
OFFSET_BLOCK_BITS = 18


def _apply_offset_windows(messages: DataFrame, **steps: WindowStep) -> DataFrame:
    block_id = F.shiftright("kafka_offset", OFFSET_BLOCK_BITS)
    metadata = messages.select(*POSITION_COLUMNS, "kafka_timestamp")
    return apply_window_steps(
        metadata, ["kafka_partition"], ["kafka_offset"], block_id, **steps
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the timestamps before and after each gap."""
    lagged = _apply_offset_windows(
        messages,
        offset_before=lag_step("kafka_offset"),
        time_before=lag_step("kafka_timestamp"),
    )
    return lagged.filter("offset_before + 1 < kafka_offset").selectExpr(
        "kafka_partition",
        "offset_before + 1 AS first_missing",
        "kafka_offset - 1 AS last_missing",
        "kafka_offset - offset_before - 1 AS missing_messages",
        "time_before",
        "kafka_timestamp AS time_after",
    )


def lateness_profile(messages: DataFrame) -> DataFrame:
    """Count messages per partition, bucketed by how far they lag the running maximum timestamp."""
    lateness_ms = millis_between("kafka_timestamp", "newest")
    bucket = bucket_by_upper_bound(
        F.col("lateness"), LATENESS_UPPER_BOUNDS_MS, "LONGER"
    )
    return (
        _apply_offset_windows(messages, newest=running_max("kafka_timestamp"))
        .withColumn("lateness", lateness_ms)
        .groupBy("kafka_partition", bucket.alias("lateness_band"))
        .agg(F.count("*").alias("messages"), F.max("lateness").alias("max_lateness_ms"))
    )


def reconcile_with_feed(messages: DataFrame, feed: DataFrame) -> DataFrame:
    """Find order versions that are missing from the feed or the topic, or whose amounts differ.

    A version counts as missing from the topic only if its update timestamp falls within the time
    range of the retained messages.
    """
    version_key = ["order_id", "updated_at_ts"]
    sources = {
        "feed": cast_order_columns(with_update_timestamp(feed)),
        "topic": validate_messages(messages),
    }
    combined = union_with_label(
        {name: df.select(*version_key, "amount") for name, df in sources.items()},
        "side",
    )
    in_feed = F.col("side") == "feed"
    versions = (
        filter_without_pushdown(
            combined, F.isnotnull("order_id") & F.isnotnull("updated_at_ts")
        )
        .groupBy(*version_key)
        .agg(
            F.count_if(in_feed).alias("feed_rows"),
            F.count_if(~in_feed).alias("topic_messages"),
            F.max(F.when(in_feed, F.col("amount"))).alias("feed_amount"),
            F.max(F.when(~in_feed, F.col("amount"))).alias("topic_amount"),
        )
    )
    sent_at = F.col("kafka_timestamp")
    retained_period = F.struct(
        F.min(sent_at).alias("first"), F.max(sent_at).alias("last")
    )
    in_retained_period = F.col("updated_at_ts").between(
        F.col("period.first"), F.col("period.last")
    )
    finding = (
        F.when(F.col("feed_rows") == 0, "NOT_IN_FEED")
        .when(F.col("topic_messages") == 0, F.when(in_retained_period, "NOT_IN_TOPIC"))
        .when(~F.col("feed_amount").eqNullSafe(F.col("topic_amount")), "AMOUNT_DIFFERS")
    )
    return (
        versions.withColumn("period", messages.agg(retained_period).scalar())
        .select(
            *version_key,
            finding.alias("finding"),
            *versions.columns[len(version_key) :],
        )
        .filter("finding IS NOT NULL")
    )
