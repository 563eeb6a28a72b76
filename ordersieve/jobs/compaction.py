"""Small-file compaction for tables partitioned by province."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.operators.compare import checksum
from ordersieve.operators.lookup import join_null_safe, lookup_join_null_safe
from ordersieve.plans.reconcile import require_matches
from ordersieve.sources import files
from ordersieve.sources.parquet_tables import (
    get_partition_stats,
    read_by_province,
    write_folders,
)
from ordersieve.sources.scratch import materialize

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20
# Write one fewer file per partition if the average size would be below this fraction of the target.
_MIN_FILL_RATIO = 0.75


def _get_partition_stats(df: DataFrame, file_bytes: int) -> DataFrame:
    """Return each partition's file statistics, checksum and target file count (`wanted`)."""
    size_ratio = F.col("total_bytes") / file_bytes
    target_count = F.least(
        "file_count", F.ceil(size_ratio), F.floor(size_ratio / _MIN_FILL_RATIO)
    )
    stats_df = get_partition_stats(df, "province", checksum=checksum(df.columns))
    return materialize(
        stats_df.withColumn("wanted", F.greatest(target_count, F.lit(1)))
    )


def _repartition_for_compaction(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Distribute the rows of each province in `stats_df` across one task per target file."""
    num_partitions = stats_df.agg(F.sum("wanted")).first()[0] or 1
    salt = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_lot")
    file_counts_df = stats_df.select("province", "wanted")
    salted_df = lookup_join_null_safe(
        df.select("*", salt), file_counts_df, "province", "inner"
    )
    partition_id = F.pmod(
        F.hash("province") + F.pmod("_lot", "wanted"), F.lit(num_partitions)
    ).cast("int")
    return salted_df.repartitionById(num_partitions, partition_id).select(*df.columns)


def _write_compacted(
    df: DataFrame, stats_df: DataFrame, path: str, file_bytes: int
) -> DataFrame:
    """Write the compacted table to `path` and return its new partition statistics.

    Small files are mostly overhead, so their total size overestimates the number of output files
    needed. Partitions that still have too many files are compacted again.
    """
    write_folders(_repartition_for_compaction(df, stats_df), path)
    while True:
        df = read_by_province(df.sparkSession, path, df.schema)
        stats_df = _get_partition_stats(df, file_bytes)
        fragmented_df = stats_df.filter("wanted < file_count")
        if fragmented_df.isEmpty():
            return stats_df
        write_folders(_repartition_for_compaction(df, fragmented_df), path, "replace")


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    file_bytes: int = TARGET_FILE_BYTES,
    schema: StructType | None = None,
) -> DataFrame:
    """Compact the table at `source` into files of about `file_bytes` at the new path `target`.

    `target` is committed only after each partition's row count and all-column checksum are
    verified. `source` is never modified and is safe to delete once `target` exists. Returns
    `files_before` and `files_after` for each province.
    """
    if files.exists(spark, target):
        raise FileExistsError(target)
    source_df = read_by_province(spark, source, schema)
    before_df = _get_partition_stats(source_df, file_bytes)
    staging_path = f"{target}.pending-{uuid.uuid4().hex}"
    after_df = _write_compacted(source_df, before_df, staging_path, file_bytes)

    def label_stats(stats_df: DataFrame, label: str) -> DataFrame:
        fingerprint = F.struct("row_count", "checksum").alias(label)
        return stats_df.select(
            "province", F.col("file_count").alias(f"files_{label}"), fingerprint
        )

    comparison_df = join_null_safe(
        label_stats(before_df, "before"),
        label_stats(after_df, "after"),
        ["province"],
        "full",
    )
    require_matches(
        comparison_df.withColumn("matches", F.expr("before = after")),
        f"{staging_path} differs",
    )
    files.commit_path(spark, staging_path, target)
    log.info("%s holds the same rows as %s, which can be given up", target, source)
    return comparison_df.select("province", "files_before", "files_after")
