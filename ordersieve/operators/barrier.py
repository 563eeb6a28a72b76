"""Predicate pushdown barriers that prevent repeated evaluation of expensive expressions.

Spark pushes a filter below a projection by inlining the projected expressions, once per reference.
This has no benefit for text-parsing expressions, which cannot be pushed down to any file format.
Spark does not inline generators, so both helpers pass each row through one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `where`, but reuse computed columns instead of re-evaluating them."""
    match_marker = F.when(condition, F.array(F.lit(True)))
    return df.withColumn("_met", F.explode(match_marker)).drop("_met")


def add_pushdown_barrier(df: DataFrame, col_name: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating `col_name`, leaving the rows unchanged."""
    return df.withColumn(col_name, F.explode_outer(F.array(col_name)))
