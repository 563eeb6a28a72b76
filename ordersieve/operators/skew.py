"""Detection and handling of hot keys that would overload a single task.

Sampling only affects how rows are distributed across tasks, never the results.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.session import shuffle_partitions
from ordersieve.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
# Keys with fewer rows than this fit in one task, regardless of their share of the data.
MIN_HOT_ROWS = 20_000
# Each split of a hot key is at most a quarter of an average shuffle partition.
_SPLITS_PER_PARTITION = 4
# Target number of rows sorted per task, about 300 MB of order data.
ROWS_PER_SORT = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


def estimate_splits_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of splits a row's key needs, or None if no key is hot.

    There cannot be more hot keys than total splits, which bounds the rows collected to the driver.
    """
    total_splits = shuffle_partitions(rows.sparkSession) * _SPLITS_PER_PARTITION
    hash_expr = F.xxhash64(*keys)
    sample = rows.sample(SAMPLE_FRACTION, seed=0).select(hash_expr.alias("digest"))
    top_counts = (
        sample.rollup("digest").count().orderBy(F.desc("count")).limit(total_splits + 1)
    )
    counts = dict(top_counts.collect())
    split_size = max(counts.pop(None, 0) / total_splits, MIN_HOT_ROWS * SAMPLE_FRACTION)

    # Round up to powers of two to keep the expression short, however many keys are hot.
    hashes_by_splits = defaultdict(list)
    for key_hash, count in counts.items():
        if count > split_size:
            hashes_by_splits[2 ** math.ceil(math.log2(count / split_size))].append(
                key_hash
            )
    if not hashes_by_splits:
        return None
    return F.coalesce(
        *(F.when(hash_expr.isin(hashes), n) for n, hashes in hashes_by_splits.items()),
        F.lit(1),
    )


def route_by_key_size(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    hot: Transform,
    sample_from: DataFrame | None = None,
    costly: bool = False,
) -> DataFrame:
    """Route each key's rows to one of two equivalent transforms, based on whether the key is hot.

    `ordinary` may process a whole key in one task, which usually takes a single shuffle; `hot` must
    not. `sample_from` is a cheaper DataFrame with the same hot keys, such as the raw input.
    Set `costly` to materialize `rows` before both transforms read them.
    """
    num_splits = estimate_splits_per_key(
        rows if sample_from is None else sample_from, keys
    )
    if num_splits is None:
        return ordinary(rows)
    if costly:
        rows = materialize(rows)
    return ordinary(rows.filter(num_splits == 1)).unionByName(
        hot(rows.filter(num_splits > 1))
    )


def aggregate_in_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    source: DataFrame,
) -> DataFrame:
    """Group by `keys` for string or struct aggregates, which use Spark's sort-based aggregation.

    By default Spark sorts whole input splits and then a fixed number of partitions, so task memory
    grows with the table. This scales the number of tasks instead and spreads hot keys across all
    of them. `source` is a cheaper DataFrame with the same row count and hot keys.
    """
    num_partitions = max(
        math.ceil(source.count() / ROWS_PER_SORT), shuffle_partitions(rows.sparkSession)
    )

    def make_aggregator(*partition_cols: Column | str) -> Transform:
        return (
            lambda df: df.repartition(num_partitions, *partition_cols)
            .groupBy(*keys)
            .agg(*aggregates)
        )

    # The input partition id spreads even identical rows and is stable across task retries.
    aggregate_hot_keys = make_aggregator(F.spark_partition_id(), *rows.columns)
    return route_by_key_size(
        rows, keys, make_aggregator(*keys), aggregate_hot_keys, source
    )
