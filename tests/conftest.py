"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ordersieve.operators import skew
from ordersieve.session import build_session
from tests import awkward_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "2",
        # Share the codegen cache across all sessions and streaming queries.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # The default checkpoint file manager spawns several processes per write to local disk.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    with build_session("local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="module")
def strained_spark(spark) -> Iterator[SparkSession]:
    """Yield a non-UTC session that forces shuffle joins and skew handling on small tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        patch.setattr(skew, "MIN_HOT_ROWS", 2)
        yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("odd"), awkward_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
