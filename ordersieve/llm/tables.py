"""Spark DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ordersieve.llm import words
from ordersieve.session import defaults, shuffle_partitions
from ordersieve.sources.scratch import materialize

_MAX_TASKS = 50_000
_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep row groups small: a row can be megabytes, and readers buffer a whole row group.
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    # Shuffle files are unused once a table is written, and the next step needs the disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize_table(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to shared storage to survive executor loss, and clean up their shuffle files."""
    with defaults(rows.sparkSession, _WRITE_SETTINGS):
        return materialize(rows, folder)


def compute_num_groups(
    spark: SparkSession, total_size: float, group_size: float
) -> int:
    """Return the number of groups needed for `total_size`, at least one per shuffle partition."""
    return max(math.ceil(total_size / group_size), shuffle_partitions(spark))


def grouped_evenly(rows: DataFrame, group_col: str, num_partitions: int) -> GroupedData:
    """Group by a column of consecutive integers, assigning groups to partitions round-robin.

    Hash partitioning so few keys would cause skew, with several groups in some partitions and none
    in others. The partition count is capped to keep the shuffle manageable. Above the cap, a task
    receives several groups but still holds only one in memory at a time.
    """
    max_partitions = max(_MAX_TASKS, shuffle_partitions(rows.sparkSession))
    return rows.repartitionById(min(num_partitions, max_partitions), group_col).groupBy(
        group_col
    )


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Identical rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias(
        "row_key"
    )


def nest_row(docs: DataFrame, *keys: Column | str) -> DataFrame:
    """Select `keys` and nest all columns in a `row` struct to avoid column name collisions."""
    return docs.select(*keys, F.struct("*").alias("row"))


def unnest_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `extra_columns`, replacing any fields of the same name."""
    field_names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    columns.update({name: column.alias(name) for name, column in extra_columns.items()})
    return rows.select(*columns.values())


def with_text_metrics(
    docs: DataFrame,
    compute_metrics: Callable[[pa.Array], list],
    schema: str,
    batch_bytes: int = words.TEXT_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_metrics` to one batch of texts at a time."""
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    @F.arrow_udf(fields)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        results = [
            compute_metrics(texts[batch])
            for batch in words.text_batch_slices(texts, batch_bytes)
        ]
        return pa.concat_arrays(
            pa.StructArray.from_arrays(r, fields=arrow_fields) for r in results
        )

    metrics = metrics_udf(F.make_valid_utf8("text"))
    return docs.drop(*fields.names).select("*", F.inline(F.array(metrics)))
