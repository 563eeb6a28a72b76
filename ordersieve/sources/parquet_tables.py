"""Read and write Parquet tables, either unpartitioned or partitioned by province.

A partitioned table contains only its declared columns and works with any Parquet reader. The rare
province that is unsafe as a directory name is stored under a placeholder, `sha256-<digest>`, and
its original value is recorded in the table's `_province_names` subdirectory.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordersieve.sources import files
from ordersieve.sources.inputs import inline_rows

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAND_IN, _NAMES = "sha256-", "_province_names"
# Characters that Spark escapes as %XX in directory names, and the file system's name length limit.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_MAX_NAME_BYTES = 255 - len("province=")
_WRITE_MODES = {
    "overwrite": ("overwrite", {"partitionOverwriteMode": "STATIC"}),
    "replace": ("overwrite", {"partitionOverwriteMode": "DYNAMIC"}),
    # With version 1, the next append would also commit the completed tasks of a killed append.
    "append": ("append", {"mapreduce.fileoutputcommitter.algorithm.version": "2"}),
}


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read an unpartitioned table, inferring the schema from its files unless one is given."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at `path` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def append_rows(rows: DataFrame, path: str) -> DataFrame:
    """Cast rows to an unpartitioned table's schema, append them and read the table back.

    Parquet accepts files with mismatched types and fails only on read, so the rows are cast first.
    Missing or extra columns raise `ValueError`. Existing files are left unchanged.
    """
    spark = rows.sparkSession
    schema = read_table(spark, path).schema
    missing = sorted(set(schema.names) - set(rows.columns))
    extra = sorted(set(rows.columns) - set(schema.names))
    if missing or extra:
        raise ValueError(
            f"rows don't fit {path}: missing columns {missing}, extra columns {extra}"
        )
    cast_df = rows.select(*(F.col(field.name).cast(field.dataType) for field in schema))
    cast_df.write.mode("append").parquet(path)
    return read_table(spark, path, schema)


def _is_unsafe_partition_value(province: Column) -> Column:
    """Flag values that Spark reads back as null or skips when listing, or that file systems reject."""
    is_reserved = province.isin("", _NULL_PARTITION) | province.endswith("._COPYING_")
    may_exceed_limit = 3 * F.octet_length(province) > _MAX_NAME_BYTES
    exceeds_limit = (
        F.octet_length(F.regexp_replace(province, _ESCAPED_CHARS_PATTERN, "%XX"))
        > _MAX_NAME_BYTES
    )
    return is_reserved | province.contains("\0") | (may_exceed_limit & exceeds_limit)


def _encode_partition_value(province: Column) -> Column:
    placeholder = F.concat(F.lit(_STAND_IN), F.sha2(province, 256))
    return F.when(_is_unsafe_partition_value(province), placeholder).otherwise(province)


def encode_partition_values(rows: DataFrame) -> DataFrame:
    """Replace provinces that are unsafe for `partitionBy("province")` with placeholders."""
    return rows.withColumn("province", _encode_partition_value(F.col("province")))


def _read_placeholder_mapping(spark: SparkSession, path: str) -> dict[str, str]:
    """Read the placeholder-to-province mapping, which has at most one entry per partition."""
    if not files.exists(spark, f"{path}/{_NAMES}"):
        return {}
    return dict(
        read_table(
            spark, f"{path}/{_NAMES}", "folder string, province string"
        ).collect()
    )


def find_unmapped_placeholders(spark: SparkSession, path: str) -> set[str]:
    """Return the table's placeholders whose original province has not been recorded yet."""
    partition_dirs = files.glob_paths(spark, f"{path}/province={_STAND_IN}*")
    return {directory.rpartition("=")[2] for directory in partition_dirs} - set(
        _read_placeholder_mapping(spark, path)
    )


def record_placeholder_mapping(rows: DataFrame, path: str) -> None:
    """Record the original province for each new placeholder. Call after writing `rows` to `path`."""
    if unmapped := find_unmapped_placeholders(rows.sparkSession, path):
        mapping_df = rows.select(
            _encode_partition_value(F.col("province")).alias("folder"), "province"
        )
        new_entries = mapping_df.filter(F.col("folder").isin(unmapped)).distinct()
        new_entries.write.mode("append").parquet(f"{path}/{_NAMES}")


def _read_partitioned_table(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    """Read the table with province as a string, so that `province=042` is not inferred as 42."""
    schema = schema or spark.read.parquet(path).schema
    data_fields = [field for field in schema if field.name != "province"]
    read_schema = StructType([*data_fields, StructField("province", StringType())])
    return spark.read.schema(read_schema).parquet(path).select(*schema.names)


def read_by_province(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table partitioned by province, restoring the exact original province values."""
    df = _read_partitioned_table(spark, path, schema)
    placeholder_mapping = _read_placeholder_mapping(spark, path)
    return (
        df.replace(placeholder_mapping, subset="province")
        if placeholder_mapping
        else df
    )


def read_province_partition(
    spark: SparkSession,
    path: str,
    province: str | None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the rows of one province, pruning all other partitions."""
    province_value = F.lit(province).cast("string")
    partition_filter = F.col("province").eqNullSafe(
        _encode_partition_value(province_value)
    )
    return (
        _read_partitioned_table(spark, path, schema)
        .filter(partition_filter)
        .withColumn("province", province_value)
    )


def write_folders(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows partitioned by province without a shuffle: one file per task and province.

    `mode` is `overwrite` for the whole table, `replace` for only the provinces in `rows`, or `append`.
    """
    save_mode, options = _WRITE_MODES[mode]
    writer = encode_partition_values(rows).write.partitionBy("province").mode(save_mode)
    writer.options(**options).parquet(path)
    record_placeholder_mapping(rows, path)
    if not files.any_match(rows.sparkSession, f"{path}/province=*"):
        # An empty partitioned write produces no files, so add one for readers to infer the schema.
        rows.drop("province").limit(0).write.parquet(
            f"{path}/province={_NULL_PARTITION}"
        )


def write_by_province(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Like `write_folders`, but rebalance first to produce well-sized files.

    Rebalancing groups the rows by province and splits a skewed partition across as many tasks
    as needed, whereas repartitioning would send a large province to a single task.
    """
    write_folders(rows.hint("rebalance", "province"), path, mode)


def truncate_province_partition(
    spark: SparkSession, path: str, province: str | None
) -> None:
    """Overwrite one province's partition with an empty table, which `replace` mode would skip."""
    partition_df = read_province_partition(spark, path, province)
    for row in partition_df.select("_metadata.file_path").take(1):
        partition_dir = unquote(row.file_path).rpartition("/")[0]
        write_table(
            inline_rows(spark, [], partition_df.drop("province").schema), partition_dir
        )


def store_by_province(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the province-partitioned table at `path` and read it back."""
    write_by_province(rows, path)
    return read_by_province(rows.sparkSession, path, rows.schema)


def get_partition_stats(
    df: DataFrame, *partition_columns: str, **extra_sums: Column
) -> DataFrame:
    """Return row count, file count, bytes and `extra_sums` per partition of a freshly read table."""
    file_stats = df.groupBy(
        *partition_columns, "_metadata.file_path", "_metadata.file_size"
    ).agg(
        F.count("*").alias("row_count"),
        *(expr.alias(name) for name, expr in extra_sums.items()),
    )
    partition_stats = file_stats.groupBy(*partition_columns).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
        *(F.sum(name).alias(name) for name in extra_sums),
    )
    return partition_stats.filter("file_count > 0")
