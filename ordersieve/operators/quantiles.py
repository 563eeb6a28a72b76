"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.lookup import lookup_join
from ordersieve.operators.sequence import apply_window_steps, running_sum
from ordersieve.sources.scratch import materialize

_BLOCKS_PER_DOUBLING = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute each named quantile q per key: the value at rank ceil(q * n) of n positive values.

    Spark's `percentile` holds all of a group's values in one task's memory. This instead counts
    each distinct value first, then accumulates the counts within narrow value buckets.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    value_bucket = F.floor(F.log2(value_col) * _BLOCKS_PER_DOUBLING)
    ranked = apply_window_steps(
        counts, keys, [value_col], value_bucket, _reached=running_sum("_rows")
    )
    # Struct equality treats null fields as equal, which makes the join null-safe.
    group_key = F.struct(*keys).alias("_group")
    group_sizes = counts.groupBy(group_key).agg(F.sum("_rows").alias("_size"))
    quantiles = (
        F.min(
            F.when(F.col("_reached") >= F.col("_size") * probability, F.col(value_col))
        ).alias(name)
        for name, probability in probabilities.items()
    )
    with_sizes = lookup_join(
        ranked.select("*", group_key), materialize(group_sizes), ["_group"], "inner"
    )
    return with_sizes.groupBy(*keys).agg(*quantiles)
