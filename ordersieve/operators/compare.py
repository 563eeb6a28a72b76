"""Multiset comparison of tables: nulls are equal, duplicates count and row order is ignored."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.lookup import lookup_join_null_safe
from ordersieve.sources.scratch import materialize


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union all tables, recording each row's source table name in `label_col`."""
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def checksum(columns: Sequence[str], sign: Column | int = 1) -> Column:
    """Return an aggregate that checksums `columns` over a group without shuffling its rows.

    Different multisets of rows collide with a probability of about one in 2^63. Rows with a
    `sign` of -1 cancel out equal rows.
    """
    # xxhash64 skips nulls, so flags are needed to detect a value moving to an adjacent null column.
    hash_inputs = (expr for name in columns for expr in (F.isnull(name), F.col(name)))
    return F.sum(
        (F.shiftright(F.xxhash64(*hash_inputs), 1) * sign).cast("decimal(28,0)")
    )


def row_diff(
    source: DataFrame, copy: DataFrame, screen_by: str | None = None
) -> DataFrame:
    """Return rows whose counts differ, with the `side` that has more and its `surplus`.

    Both directions share one partially aggregated shuffle. With `screen_by`, an initial scan
    compares checksums for each value of that column, and matching groups skip the shuffle.
    """
    signed = source.withColumn("_sign", F.lit(1)).unionByName(
        copy.withColumn("_sign", F.lit(-1))
    )
    if screen_by:
        signed = _filter_mismatched_groups(signed, source.columns, screen_by)
    count_diff = F.sum("_sign")
    compared = signed.groupBy(*source.columns).agg(
        F.when(count_diff > 0, "SOURCE_ONLY").otherwise("COPY_ONLY").alias("side"),
        F.abs(count_diff).alias("surplus"),
    )
    return compared.filter("surplus > 0")


def _filter_mismatched_groups(
    signed: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    checksum_diffs = signed.groupBy(group_col).agg(
        checksum(columns, F.col("_sign")).alias("_balance")
    )
    mismatched_groups = materialize(
        checksum_diffs.filter("_balance <> 0").select(group_col)
    )
    return lookup_join_null_safe(signed, mismatched_groups, group_col, "semi")
