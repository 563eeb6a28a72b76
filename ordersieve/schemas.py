"""Explicit schemas for all of the library's inputs. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LEGACY_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "province",
    "amount",
    "status",
    "order_date",
)
ORDER_COLUMNS = (*LEGACY_ORDER_COLUMNS, "updated_at")
PAYLOAD_FIELDS = (*ORDER_COLUMNS, "event_sent_at")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "customer_type")


def text_schema(
    columns: tuple[str, ...], whole_numbers: tuple[str, ...] = ()
) -> StructType:
    """Build a schema of string columns, using `LongType` for those in `whole_numbers`."""
    return StructType(
        [
            StructField(name, LongType() if name in whole_numbers else StringType())
            for name in columns
        ]
    )


RAW_ORDER_SCHEMA = text_schema(ORDER_COLUMNS, whole_numbers=("order_id",))
RAW_LEGACY_ORDER_SCHEMA = text_schema(LEGACY_ORDER_COLUMNS, whole_numbers=("order_id",))
MANUAL_ORDER_SCHEMA = text_schema(
    LEGACY_ORDER_COLUMNS, whole_numbers=("order_id", "amount")
)
RAW_CUSTOMER_SCHEMA = text_schema(CUSTOMER_COLUMNS)
PAYLOAD_SCHEMA = text_schema(PAYLOAD_FIELDS)
FILE_LINE_SCHEMA = text_schema(
    ("file_name", "line_no", "line_text"), whole_numbers=("line_no",)
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("topic_name", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_timestamp", TimestampNTZType()),
        StructField("timestamp_type", IntegerType()),
    ]
)
