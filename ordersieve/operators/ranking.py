"""Top-N rows per key, robust to skewed keys.

Filtering a rank against a small literal lets Spark limit every key to that many rows in each map
task, before the shuffle (`WindowGroupLimit ... Partial` in the plan). A key with a third of all
rows therefore sends its reducer a few rows per map task, not a third of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.operators.lookup import join_null_safe
from ordersieve.sources.scratch import materialize


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by `order`, treating null as a regular key value."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def top_with_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    value_col: Column | str,
) -> DataFrame:
    """Return each key's top `limit` rows with their `rank` and the key's `total` of `value_col`."""
    materialized = materialize(df)
    totals = materialized.groupBy(*keys).agg(F.sum(value_col).alias("total"))
    return join_null_safe(
        top_per_key(materialized, keys, order, limit, "rank"), totals, keys
    )


def most_frequent(value_col: Column, count_col: str) -> Column:
    """Return an aggregate for the non-null mode of pre-counted values; ties go to the smallest."""
    candidate = F.struct((-F.col(count_col)).alias("rarity"), value_col.alias("value"))
    return F.min(F.when(value_col.isNotNull(), candidate))["value"]
