"""Helpers that stage input tables as the CSV files and topics the jobs consume."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.session import run_concurrently
from ordersieve.sources.csv_files import ROWS_PER_FILE, write_csv
from ordersieve.sources.inputs import input_path, read_input
from ordersieve.sources.scratch import temporary_folder
from ordersieve.sources.topics import FolderTopic
from ordersieve.streaming.replay import prepare_batched_topic

_MIN_ROWS_PER_FILE = 30_000


def _export(rows: DataFrame, path: str) -> None:
    """Write `rows` as CSV, targeting at least one file per core while avoiding small files."""
    rows_per_core = (
        rows.count() // rows.sparkSession.sparkContext.defaultParallelism + 1
    )
    write_csv(rows, path, min(max(rows_per_core, _MIN_ROWS_PER_FILE), ROWS_PER_FILE))


@contextmanager
def as_csv_files(spark: SparkSession, sf_dir: str, *names: str) -> Iterator[list[str]]:
    """Export the named tables to temporary CSV directories and yield their paths."""
    with temporary_folder(spark, "csv-inputs") as temp_dir:
        paths = {name: f"{temp_dir}/{name}" for name in names}
        exports = (
            partial(_export, read_input(spark, sf_dir, n), paths[n]) for n in names
        )
        run_concurrently(spark, *exports)
        yield list(paths.values())


def inbox_folder(file_name: Column) -> Column:
    """Hash a file name into the path-safe partition value used by `as_delivered_files`."""
    return F.sha2(file_name, 256)


@contextmanager
def as_delivered_files(lines: DataFrame) -> Iterator[str]:
    """Yield a temporary directory with each file in `lines` written to a `file=...` partition."""
    with temporary_folder(lines.sparkSession, "inbox") as temp_dir:
        keyed_df = lines.withColumn("file", inbox_folder(F.col("file_name")))
        sorted_df = keyed_df.repartition("file").sortWithinPartitions("file", "line_no")
        sorted_df.select("file", "line_text").write.partitionBy("file").text(
            f"{temp_dir}/files"
        )
        yield f"{temp_dir}/files"


def retained_topic(sf_dir: str) -> FolderTopic:
    """Return a topic that reads the table of retained messages in place."""
    return FolderTopic(input_path(sf_dir, "order_topic"))


@contextmanager
def in_several_batches(
    spark: SparkSession, sf_dir: str, batches: int = 3
) -> Iterator[FolderTopic]:
    """Yield a temporary topic that replays the retained messages in micro-batches."""
    with temporary_folder(spark, "replay") as temp_dir:
        yield prepare_batched_topic(
            spark, retained_topic(sf_dir), batches, spare_path=temp_dir
        )
