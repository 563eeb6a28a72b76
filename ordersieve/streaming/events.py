"""Streaming jobs that write message-level records."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ordersieve.functions.cells import empty_as_null
from ordersieve.functions.payloads import with_payload
from ordersieve.operators.lookup import can_broadcast, measure_bytes
from ordersieve.operators.validation import get_failed_rows
from ordersieve.plans import rules
from ordersieve.plans.customers import build_customer_dimension, join_dimension
from ordersieve.plans.messages import (
    POSITION_COLUMNS,
    validate_messages,
    valid_messages,
)
from ordersieve.plans.orders import order_level
from ordersieve.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, PAYLOAD_FIELDS
from ordersieve.session import cached
from ordersieve.sources.layered import LayeredTable
from ordersieve.sources.parquet_tables import (
    read_by_province,
    record_placeholder_mapping,
    encode_partition_values,
    find_unmapped_placeholders,
)
from ordersieve.sources.scratch import materialize
from ordersieve.streaming.novelty import is_new_group, with_batch_time
from ordersieve.streaming.runner import StreamJob, StreamSettings, TableStreamJob

_POSITION = "kafka_partition int, kafka_offset bigint"
_ORDER = (
    "order_id bigint, customer_id string, province string, amount double, status string, "
    "order_date string"
)


class InspectStream(TableStreamJob):
    """Writes every message, valid or not, with its partition, offset and validation errors."""

    mode = "inspect"
    schema = (
        f"{_POSITION}, kafka_timestamp timestamp_ntz, {_ORDER}, error_reason string"
    )

    def rows(self, messages: DataFrame) -> DataFrame:
        return validate_messages(messages).select(
            *StructType.fromDDL(self.schema).names
        )


class AppendStream(StreamJob):
    """Writes each valid message exactly once to Spark's file sink, partitioned by province."""

    mode = "append"
    schema = (
        f"{_POSITION}, kafka_timestamp timestamp_ntz, raw_value string, {_ORDER}, "
        "updated_at string, event_sent_at string, order_date_ts date, "
        "updated_at_ts timestamp_ntz, error_reason string"
    )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        valid = valid_messages(messages).withColumnRenamed("order_day", "order_date_ts")
        encoded = encode_partition_values(
            valid.select(*StructType.fromDDL(self.schema).names)
        )
        # Rebalance so small provinces get one file per batch and large ones are split as needed.
        sink = encoded.hint("rebalance", "province").writeStream.format("parquet")
        return (
            sink.option("path", self.output)
            .outputMode("append")
            .partitionBy("province")
        )

    def after_run(self) -> None:
        """Record the original province names for unmapped placeholder partitions.

        The file sink writes only one table, so the names are recovered from the stored payloads.
        """
        if placeholders := find_unmapped_placeholders(self.spark, self.output):
            unmapped_rows = self.result().filter(F.col("province").isin(placeholders))
            provinces = with_payload(unmapped_rows, F.col("raw_value")).select(
                "payload.province"
            )
            record_placeholder_mapping(provinces, self.output)

    def result(self) -> DataFrame:
        return read_by_province(
            self.spark, self.output, StructType.fromDDL(self.schema)
        )


class DeadLetterStream(TableStreamJob):
    """Writes rejected messages with their errors and raw payloads, for correction and replay."""

    mode = "dead-letters"
    schema = (
        f"{_POSITION}, kafka_timestamp timestamp_ntz, msg_key string, raw_value string, "
        "error_reason string, no_fields boolean"
    )

    def rows(self, messages: DataFrame) -> DataFrame:
        no_fields = F.coalesce(
            *(f"payload.{field}" for field in PAYLOAD_FIELDS)
        ).isNull()
        rejected = get_failed_rows(validate_messages(messages)).withColumn(
            "no_fields", no_fields
        )
        return rejected.select(*StructType.fromDDL(self.schema).names)


class DistinctEventStream(TableStreamJob):
    """Deduplicates valid events. Uses no watermark, since a replay can arrive at any time."""

    mode = "distinct"
    schema = f"{_ORDER}, updated_at string"
    output_mode = "update"

    def rows(self, messages: DataFrame) -> DataFrame:
        grouped = with_batch_time(valid_messages(messages)).groupBy(*ORDER_COLUMNS)
        return grouped.agg(is_new_group().alias("is_new")).filter("is_new")


class CustomerCheckStream(TableStreamJob):
    """Enriches valid messages with customer lookup status, customer details and order level."""

    mode = "customer-check"
    schema = (
        f"{_POSITION}, order_id bigint, customer_id string, province string, amount double, "
        "customer_state string, customer_name string, customer_type string, order_level string"
    )

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, customers: DataFrame
    ):
        super().__init__(spark, settings)
        self._dimension = materialize(
            build_customer_dimension(customers).select(*CUSTOMER_COLUMNS)
        )
        self._dimension_bytes = measure_bytes(self._dimension)

    def rows(self, messages: DataFrame) -> DataFrame:
        return valid_messages(messages).select(
            *POSITION_COLUMNS,
            "order_id",
            "customer_id",
            "province",
            "amount",
            order_level(),
        )

    def with_customers(self, batch: DataFrame) -> DataFrame:
        """Join the customer dimension, without shuffling it if the batch has few customers."""
        dimension = self._dimension
        size = self._dimension_bytes
        join_keys = batch.select("customer_id").distinct()
        if not can_broadcast(self.spark, size) and can_broadcast(
            self.spark, measure_bytes(join_keys)
        ):
            dimension = dimension.join(F.broadcast(join_keys), "customer_id", "semi")
            size = measure_bytes(dimension)
        customer_state = (
            F.when(empty_as_null(F.col("customer_id")).isNull(), "NONE")
            .when(F.col("is_listed"), "FOUND")
            .otherwise(rules.CUSTOMER.code)
        )
        return join_dimension(batch, dimension, size).withColumn(
            "customer_state", customer_state
        )

    def store(self, table: LayeredTable, batch: DataFrame, batch_id: int) -> None:
        is_single_pass = can_broadcast(self.spark, self._dimension_bytes)
        with nullcontext() if is_single_pass else cached(batch):
            table.add(self.with_customers(batch), batch_id)
