"""Base classes for streaming jobs: source, checkpoint, trigger and exactly-once writes."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordersieve.session import defaults, is_local
from ordersieve.sources import files
from ordersieve.sources.layered import LayeredTable
from ordersieve.sources.topics import StartPosition, Topic

log = logging.getLogger(__name__)

_ECHO_ROWS = 50
# State grows with orders and customers, so keep it on disk in RocksDB and upload only changelogs.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _query_defaults(spark: SparkSession) -> dict[str, str]:
    """Return default streaming query settings, used only where the session does not set them."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced at run time, and each costs a commit in every batch.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@dataclass(frozen=True)
class StreamSettings:
    """Streaming settings. Each job gets its own directory under the checkpoint and output roots.

    If `echo` is set, the first rows of each batch's output are also printed.
    """

    topic: Topic
    checkpoint_root: str
    output_root: str
    start: StartPosition = "earliest"
    interval: str = "5 seconds"
    echo: bool = False

    @classmethod
    def under(cls, folder: str, topic: Topic, **options) -> Self:
        """Create settings with both the checkpoint and output roots under `folder`."""
        return cls(topic, f"{folder}/checkpoints", f"{folder}/output", **options)


class StreamJob(ABC):
    """Base class for streaming queries that resume from their checkpoint on restart."""

    mode: ClassVar[str]

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self.spark = spark
        self.settings = settings
        self.checkpoint = f"{settings.checkpoint_root}/{self.mode}"
        self.output = f"{settings.output_root}/{self.mode}"

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the job's streaming plan and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, once: bool = False) -> StreamingQuery:
        """Start the query on a processing-time trigger or, with `once`, an available-now trigger."""
        self._require_own_output()
        settings = self.settings
        messages = settings.topic.stream(self.spark, settings.start, self.checkpoint)
        trigger = (
            {"availableNow": True} if once else {"processingTime": settings.interval}
        )
        writer = self.writer(messages).option("checkpointLocation", self.checkpoint)
        log.info("starting mode %s with checkpoint %s", self.mode, self.checkpoint)
        with defaults(self.spark, _query_defaults(self.spark)):
            return writer.trigger(**trigger).start()

    def drain(self) -> Self:
        """Consume the backlog and stop."""
        drain_concurrently(self)
        return self

    def after_run(self) -> None:
        """Finalise the output after the query terminates."""

    def _require_own_output(self) -> None:
        """Raise if the checkpoint is new but output already exists.

        A new checkpoint restarts batch IDs at 0, so new batches would be skipped as duplicates.
        """
        is_first_start = not files.exists(self.spark, f"{self.checkpoint}/metadata")
        if is_first_start and files.any_match(self.spark, f"{self.output}/*"):
            raise FileExistsError(
                f"{self.output} was not written under {self.checkpoint}"
            )


def drain_concurrently(*jobs: StreamJob) -> None:
    """Run jobs concurrently until their backlogs are consumed. If one fails, all are stopped."""
    queries = []
    try:
        for job in jobs:
            queries.append(job.start(once=True))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    for job in jobs:
        job.after_run()


class TableStreamJob(StreamJob):
    """Base class for jobs that write batch N as table layer N, making retries idempotent."""

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"
    # Compact the table after this many batches to keep reads cheap.
    fold_after: ClassVar[int] = 20
    # Retain compacted or replaced rows for this many more batches, for in-flight readers.
    kept_batches: ClassVar[int] = 100

    @abstractmethod
    def rows(self, messages: DataFrame) -> DataFrame:
        """Build the streaming plan."""

    def store(self, table: LayeredTable, batch: DataFrame, batch_id: int) -> None:
        """Write one batch's output. Writing to `table` must be the last step."""
        write = table.replace if self.output_mode == "complete" else table.add
        write(batch, batch_id)

    def key_range(self) -> Column | None:
        """Return the partitioning expression if the table grows with order volume, else None."""
        return None

    def table(self) -> LayeredTable:
        """Return the job's output table."""
        return LayeredTable(
            self.spark, self.output, self.schema, self.keys, self.key_range()
        )

    def tidy(self, table: LayeredTable) -> None:
        """Compact the table and expire old layers to keep its directory count bounded."""
        table.fold(after=self.fold_after)
        table.expire(keep=self.kept_batches)

    def result(self) -> DataFrame:
        return self.table().read()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        table = self.table()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= table.last_layer:
                # Already written before a restart. Spark must still run the batch to update state.
                batch.write.format("noop").mode("append").save()
                return
            self.store(table, batch, batch_id)
            if self.settings.echo:
                table.written_by(batch_id).show(_ECHO_ROWS, truncate=False)
            self.tidy(table)

        return (
            self.rows(messages)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
