"""Detect first-seen keys in a streaming aggregation.

`dropDuplicates` would also work, but it shuffles every duplicate of a key to a single task.
An aggregation combines duplicates map-side first, so hot keys do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add `batch_time`, which is constant within a micro-batch and stable across retries."""
    return stream.withColumn("batch_time", F.current_timestamp())


def is_new_group() -> Column:
    """Return an update-mode aggregate that is true for groups first seen in the current batch."""
    return F.min("batch_time") == F.max("batch_time")
