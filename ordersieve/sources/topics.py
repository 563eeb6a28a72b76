"""Message topics backed by Kafka, or by a shared directory when no broker is available.

Both implementations return rows matching `schemas.MESSAGE_SCHEMA`, so every job runs on either.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ordersieve.functions.times import to_utc_ntz
from ordersieve.operators.lookup import lookup_join
from ordersieve.schemas import MESSAGE_SCHEMA
from ordersieve.sources import files
from ordersieve.sources.scratch import materialize, temporary_folder

# Where a new consumer starts: earliest, latest, a timestamp (UTC if naive), or an offset per
# partition. It applies only to the first run; restarts resume from the checkpoint.
StartPosition = Literal["earliest", "latest"] | datetime | Mapping[int, int]
# Kafka's sentinel for a partition's latest offset; -2 means the earliest.
_LATEST_OFFSET = -1

ColumnTransform = Callable[[Column], Column]


def _identity(value: Column) -> Column:
    return value


class Topic(Protocol):
    """The interface that jobs use to consume and publish messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint_dir: str
    ) -> DataFrame:
        """Stream messages for the query checkpointed at `checkpoint_dir`, skipping lost data."""

    def send(
        self, messages: DataFrame, rounds: int = 1, stamp: ColumnTransform = _identity
    ) -> int:
        """Durably publish (msg_key, msg_value) rows `rounds` times and return the number sent.

        `stamp` transforms the value each time a message is sent.
        """


def start_position(text: str, topic_name: str = "orders") -> StartPosition:
    """Parse `earliest`, `latest`, an ISO timestamp, or JSON offsets: {"orders":{"0":5}} or {"0":5}."""
    if text in ("earliest", "latest"):
        return text
    if not text.startswith("{"):
        return datetime.fromisoformat(text)
    offsets = json.loads(text)
    if any(isinstance(entry, dict) for entry in offsets.values()):
        if topic_name not in offsets:
            raise ValueError(
                f"the start offsets name {list(offsets)}, not the topic {topic_name}"
            )
        offsets = offsets[topic_name]
    return {int(partition): int(offset) for partition, offset in offsets.items()}


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up each message's partition in `values`, returning null if it is missing."""
    map_entries = ", ".join(
        f"{int(partition)}, {int(value)}L" for partition, value in values.items()
    )
    return F.expr(
        f"try_element_at(cast(map({map_entries}) AS map<int, bigint>), kafka_partition)"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `schemas.MESSAGE_SCHEMA`."""
    sent_at = to_utc_ntz(F.col("timestamp"))
    kafka_columns = (
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        sent_at,
        "timestampType",
    )
    return records.select(*kafka_columns).toDF(*MESSAGE_SCHEMA.names)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the `spark-sql-kafka` package."""

    bootstrap_servers: str
    name: str = "orders"
    messages_per_batch: int = 100_000_000

    def consumer_options(self, start: StartPosition) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            # Without this limit, a single task reads a Kafka partition's entire offset range.
            "maxRecordsPerPartition": "500000",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(int(_to_utc(start).timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        elif isinstance(start, Mapping):
            options["startingOffsets"] = json.dumps({self.name: dict(start)})
        else:
            options["startingOffsets"] = start
        return options

    def producer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink. Writes need acks from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.consumer_options("earliest"))
        return from_kafka_records(reader.load())

    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint_dir: str
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.consumer_options(start)
        )
        return from_kafka_records(reader.load())

    def send(
        self, messages: DataFrame, rounds: int = 1, stamp: ColumnTransform = _identity
    ) -> int:
        records = messages.select("msg_key", stamp(F.col("msg_value"))).toDF(
            "key", "value"
        )
        sent_count = 0
        for _ in range(rounds):
            observation = Observation()
            observed_df = records.observe(observation, F.count("*").alias("messages"))
            observed_df.write.format("kafka").options(**self.producer_options()).save()
            sent_count += observation.get["messages"]
        return sent_count


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Concurrent producers are not supported."""

    path: str
    name: str = "orders"
    partitions: int = 3
    messages_per_file: int = 2_000_000
    files_per_batch: int = 500

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint_dir: str
    ) -> DataFrame:
        # By default, Spark skips files that are over a week older than the newest one seen.
        options = {"ignoreMissingFiles": True, "maxFileAge": "36500d"}
        options["maxFilesPerTrigger"] = self.files_per_batch
        messages = (
            spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(self._glob(spark))
        )
        start_offsets = self._remembered_start(spark, start, checkpoint_dir)
        if not start_offsets:
            return messages
        offset = F.col("kafka_offset")
        has_no_start_offset = ~F.col("kafka_partition").isin(*start_offsets)
        # The first filter is implied by the second, but is pushed down so Parquet skips the backlog.
        return messages.filter(
            has_no_start_offset | (offset >= min(start_offsets.values()))
        ).filter(has_no_start_offset | (offset >= lookup_by_partition(start_offsets)))

    def send(
        self, messages: DataFrame, rounds: int = 1, stamp: ColumnTransform = _identity
    ) -> int:
        """Assign each message a partition and offset, and append it to the topic.

        Numbering rows with a window would send each partition through a single task. Instead, each
        task stages its messages sorted by partition, and an offset is derived from the message's
        position in that group plus the partition's row counts in preceding files. Offsets are based
        on materialized files, so they are deterministic across task retries.
        """
        spark = messages.sparkSession
        partition = F.pmod(F.hash("msg_key"), F.lit(self.partitions)).alias(
            "kafka_partition"
        )
        routed_df = messages.select(
            "msg_key",
            "msg_value",
            partition,
            F.monotonically_increasing_id().alias("arrival"),
        )
        with temporary_folder(spark, "outbox") as scratch_dir:
            sorted_df = routed_df.sortWithinPartitions(
                "kafka_partition", "arrival"
            ).drop("arrival")
            staged_df = materialize(sorted_df, scratch_dir).select(
                "*", "_metadata.file_name", "_metadata.row_index"
            )
            offset_shifts = materialize(_compute_offset_shifts(staged_df), scratch_dir)
            joined_df = lookup_join(
                staged_df, offset_shifts, ["file_name", "kafka_partition"]
            )
            repeated_df = joined_df.withColumn(
                "repeat", F.explode(F.lit(list(range(rounds))))
            )
            end_offset = F.coalesce(
                lookup_by_partition(self._end_offsets(spark)), F.lit(0)
            )
            self.append(
                repeated_df.withColumns(
                    {
                        "msg_value": stamp(F.col("msg_value")),
                        "topic_name": F.lit(self.name),
                        "kafka_offset": end_offset
                        + F.expr("repeat * partition_size + shift + row_index"),
                        "kafka_timestamp": to_utc_ntz(F.current_timestamp()),
                        "timestamp_type": F.lit(0),
                    }
                )
            )
            return staged_df.count() * rounds

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition and offset, e.g. from another topic."""
        writer = messages.select(*MESSAGE_SCHEMA.names).write.mode("append")
        writer.option("maxRecordsPerFile", self.messages_per_file).parquet(self.path)

    def _glob(self, spark: SparkSession) -> str:
        """Return the path, as a glob if it is a file: file streams accept only directories and globs."""
        if files.is_file(spark, self.path):
            return f"{self.path[:-1]}[{self.path[-1]}]"
        return self.path

    def _per_partition(self, spark: SparkSession, offset_agg: Column) -> dict[int, int]:
        if not files.exists(spark, self.path):
            return {}
        return dict(
            self.read(spark).groupBy("kafka_partition").agg(offset_agg).collect()
        )

    def _end_offsets(self, spark: SparkSession) -> dict[int, int]:
        return self._per_partition(spark, F.max("kafka_offset") + 1)

    def _resolve(self, spark: SparkSession, start: StartPosition) -> Mapping[int, int]:
        if isinstance(start, Mapping):
            end_offsets = (
                self._end_offsets(spark) if _LATEST_OFFSET in start.values() else {}
            )
            return {
                p: end_offsets.get(p, 0) if offset == _LATEST_OFFSET else offset
                for p, offset in start.items()
            }
        if isinstance(start, datetime):
            start_time = F.lit(_to_utc(start).replace(tzinfo=None).isoformat()).cast(
                "timestamp_ntz"
            )
            first_offset = F.min(
                F.when(F.col("kafka_timestamp") >= start_time, F.col("kafka_offset"))
            )
            return self._per_partition(
                spark, F.coalesce(first_offset, F.max("kafka_offset") + 1)
            )
        if start == "latest":
            return self._end_offsets(spark)
        if start == "earliest":
            return {}
        raise ValueError(f"unknown start position {start!r}")

    def _remembered_start(
        self, spark: SparkSession, start: StartPosition, checkpoint_dir: str
    ) -> dict[int, int]:
        offsets_path = f"{checkpoint_dir}/start_offsets.json"
        if not files.exists(spark, offsets_path):
            files.write_text_atomic(
                spark, offsets_path, json.dumps(dict(self._resolve(spark, start)))
            )
        saved_offsets = json.loads(files.read_text(spark, offsets_path))
        return {int(partition): offset for partition, offset in saved_offsets.items()}


def _compute_offset_shifts(staged_df: DataFrame) -> DataFrame:
    """Compute, per file and partition, the `shift` from a row index to its position in the partition."""
    group_stats = staged_df.groupBy("file_name", "kafka_partition").agg(
        F.count("*").alias("length"), F.min("row_index").alias("first_index")
    )
    partition_window = Window.partitionBy("kafka_partition")
    preceding_count = F.sum("length").over(
        partition_window.orderBy("file_name")
    ) - F.col("length")
    return group_stats.select(
        "file_name",
        "kafka_partition",
        (preceding_count - F.col("first_index")).alias("shift"),
        F.sum("length").over(partition_window).alias("partition_size"),
    )
