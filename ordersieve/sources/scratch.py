"""Working folders that every executor can reach, under the session's `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordersieve.session import defaults, is_local
from ordersieve.sources import files

# Set for the duration of a `scratch_scope`, and inherited by the sessions of streaming queries.
_SCOPE_SETTING = "ordersieve.scratchFolder"


def _shared_root(spark: SparkSession) -> str:
    """Return the scratch root. Each application has its own, so leftovers are easy to clean up."""
    if scope_dir := spark.conf.get(_SCOPE_SETTING, None):
        return scope_dir
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordersieve-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ordersieve-{sc.applicationId}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that outlives the call, for results that are read lazily."""
    scratch_dir = f"{_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    files.make_folder(spark, scratch_dir)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create an empty shared directory and delete it on exit."""
    scratch_dir = create_scratch_folder(spark, purpose)
    try:
        yield scratch_dir
    finally:
        files.remove(spark, scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to one temporary directory. Consume them before exiting."""
    with temporary_folder(spark, "run") as scratch_dir, defaults(
        spark, {_SCOPE_SETTING: scratch_dir}
    ):
        yield


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back, to truncate lineage and survive executor loss."""
    spark = df.sparkSession
    path = f"{scratch_dir or _shared_root(spark)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
