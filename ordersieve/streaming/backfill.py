"""Idempotent backfill of a valid-message table shared by streams with separate checkpoints.

Messages are deduplicated against the table itself rather than tracked by a checkpoint, so a stream
can restart from any offset or retry a batch without writing duplicates.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ordersieve.plans.messages import POSITION_COLUMNS, valid_messages
from ordersieve.session import cached
from ordersieve.sources import files
from ordersieve.sources.inputs import inline_rows
from ordersieve.sources.parquet_tables import (
    read_by_province,
    record_placeholder_mapping,
    write_by_province,
)
from ordersieve.sources.scratch import materialize, temporary_folder
from ordersieve.sources.topics import lookup_by_partition
from ordersieve.streaming.runner import StreamJob, StreamSettings

log = logging.getLogger(__name__)

_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, order_id bigint, customer_id string, "
    "province string, amount double, status string, order_date string, updated_at string, "
    "run_no int, is_replay boolean"
)


class MessageTable:
    """Valid messages, partitioned by province and unique by Kafka partition and offset.

    Supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        self._schema = StructType.fromDDL(_SCHEMA)

    def read(self) -> DataFrame:
        """Return the stored messages, each with the `run_no` of the run that wrote it."""
        if not files.exists(self._spark, self.path):
            return inline_rows(self._spark, [], self._schema)
        return read_by_province(self._spark, self.path, self._schema)

    def lacking(self, messages: DataFrame) -> DataFrame:
        """Return the messages whose partition and offset are not in the table.

        The anti join uses only stored rows within the input's offset ranges.
        """
        offset = F.col("kafka_offset")
        ranges = (
            messages.groupBy("kafka_partition")
            .agg(F.min(offset), F.max(offset))
            .collect()
        )
        starts, ends = ({row[0]: row[index] for row in ranges} for index in (1, 2))
        min_offset = min(starts.values(), default=0)
        max_offset = max(ends.values(), default=0)
        # The first filter is implied by the second, but enables Parquet predicate pushdown.
        pruned = self.read().filter(offset.between(min_offset, max_offset))
        stored = pruned.filter(
            offset.between(lookup_by_partition(starts), lookup_by_partition(ends))
        )
        return messages.join(
            stored.select(*POSITION_COLUMNS), list(POSITION_COLUMNS), "anti"
        )

    def add_lacking(self, messages: DataFrame) -> int:
        """Append the messages that are not stored yet and return the number of rows added."""
        projected = messages.select(*self._schema.names)
        with cached(projected) as batch, temporary_folder(
            self._spark, "backfill"
        ) as temp_dir:
            new_rows = materialize(
                self.lacking(batch).dropDuplicates(list(POSITION_COLUMNS)), temp_dir
            )
            if rows_added := new_rows.count():
                write_by_province(new_rows, self.path, "append")
            # An interrupted run may have written rows of this batch but no placeholder mapping.
            record_placeholder_mapping(batch, self.path)
        return rows_added


class BackfillStream(StreamJob):
    """Appends valid messages missing from the table. Use a new checkpoint root to start over."""

    mode = "backfill"

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, run_no: int | None = None
    ):
        """Use the `messages` table under the output root. `run_no` defaults to the next number."""
        super().__init__(spark, settings)
        self.table = MessageTable(spark, f"{settings.output_root}/messages")
        self.run_no = run_no or 1 + (
            self.table.read().agg(F.max("run_no")).first()[0] or 0
        )
        self.rows_added = 0

    def rows(self, messages: DataFrame) -> DataFrame:
        """Return the messages to store."""
        return valid_messages(messages).withColumn("is_replay", F.lit(False))

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.rows_added += self.table.add_lacking(batch)

        with_run_no = self.rows(messages).withColumn("run_no", F.lit(self.run_no))
        return with_run_no.select(*self.result().columns).writeStream.foreachBatch(
            process_batch
        )

    def after_run(self) -> None:
        log.info(
            "run %d added %d rows to %s", self.run_no, self.rows_added, self.table.path
        )

    def result(self) -> DataFrame:
        return self.table.read()
