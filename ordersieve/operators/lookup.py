"""Skew-aware joins against lookup tables that grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from ordersieve.operators.skew import estimate_splits_per_key
from ordersieve.session import shuffle_partitions

# Maximum lookup data held in memory per task, for both broadcast and shuffled hash joins.
IN_MEMORY_LIMIT_BYTES = 64 << 20
_WORD_BYTES = 8


def _variable_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"ifnull(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return "0"
    return f"ifnull(octet_length(to_json(`{field.name}`)), 0) * {_WORD_BYTES}L"


def measure_bytes(table: DataFrame) -> int:
    """Scan `table` to estimate its uncompressed size in bytes; return 0 only if it is empty."""
    fixed_bytes = _WORD_BYTES * (len(table.columns) + 1)
    row_size_sql = " + ".join(
        [f"{fixed_bytes}L", *map(_variable_size_sql, table.schema)]
    )
    return table.selectExpr(f"sum({row_size_sql})").first()[0] or 0


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` fits the memory limit and the session allows broadcast joins."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return size_bytes <= IN_MEMORY_LIMIT_BYTES and not broadcast_disabled


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a left, inner, semi or anti join, salting hot keys to spread their `rows` across tasks.

    `sample_from` is a cheaper DataFrame with the same hot keys as `rows`.
    """
    num_splits = estimate_splits_per_key(
        rows if sample_from is None else sample_from, keys
    )
    if num_splits is None:
        return rows.join(table, list(keys), how)
    # The input partition id spreads even identical rows and is stable across task retries.
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_splits)
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    table_bytes: int | None = None,
    sample_from: DataFrame | None = None,
    repeated_keys: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row per key (left, inner, semi or anti).

    Broadcast `table` if its measured size allows, and otherwise fall back to `salted_join`.
    Rows are sorted only if a partition of the table may be too large to hash, which is always
    assumed if the table has `repeated_keys`.

    To avoid computing either side twice, pass `table_bytes`, an upper bound measured on a cheaper
    table, and `sample_from`, a cheaper DataFrame with the same hot keys as `rows`.
    """
    spark = rows.sparkSession
    size_bytes = measure_bytes(table) if table_bytes is None else table_bytes
    if can_broadcast(spark, size_bytes):
        return rows.join(F.broadcast(table), list(keys), how)
    if not repeated_keys and size_bytes <= IN_MEMORY_LIMIT_BYTES * shuffle_partitions(
        spark
    ):
        table = table.hint("shuffle_hash")
    return salted_join(rows, table, keys, how, sample_from=sample_from)


def lookup_join_null_safe(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a null-safe `lookup_join` by wrapping the join key in a struct."""
    struct_key = F.struct(key).alias("_key")
    joined = lookup_join(
        rows.select("*", struct_key),
        table.select("*", struct_key).drop(key),
        ["_key"],
        how,
    )
    return joined.drop("_key")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping one copy of each key column."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
