"""Encoding, decoding and validation of Kafka order messages, for both batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.cells import parse_integer
from ordersieve.functions.payloads import serialize_field, encode_payload, with_payload
from ordersieve.operators.barrier import add_pushdown_barrier
from ordersieve.operators.validation import filter_by_rules, validate
from ordersieve.plans import rules
from ordersieve.plans.orders import cast_order_columns, with_update_timestamp

POSITION_COLUMNS = ("kafka_partition", "kafka_offset")


def to_messages(raw_orders: DataFrame) -> DataFrame:
    """Serialize each row, without validation, as a JSON message keyed by order_id."""
    return raw_orders.select(
        serialize_field("order_id").cast("binary").alias("msg_key"),
        encode_payload(raw_orders.columns).cast("binary").alias("msg_value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each key and value to strings and parse the `payload` struct, keeping Kafka metadata."""
    value = F.col("msg_value").cast("string")
    return add_pushdown_barrier(with_payload(messages, value), "payload").select(
        *POSITION_COLUMNS,
        "kafka_timestamp",
        F.make_valid_utf8(F.col("msg_key").cast("string")).alias("msg_key"),
        F.make_valid_utf8(value).alias("raw_value"),
        "payload",
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages, cast their fields and add error reasons from the stream rules.

    Malformed payloads never raise: anything but a JSON object gets null fields and fails every rule.
    """
    flattened = decode_messages(messages).select("*", "payload.*")
    orders = flattened.withColumn("order_id", parse_integer("order_id"))
    return validate(
        cast_order_columns(with_update_timestamp(orders)), rules.STREAM_RULES
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return the decoded messages that pass the stream rules."""
    return filter_by_rules(validate_messages(messages), rules.STREAM_RULES)
