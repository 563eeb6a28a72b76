"""Bucket numeric values into labeled ranges."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_by_lower_bound(
    value: Column, bounds: Mapping[str, float], default: str
) -> Column:
    """Return the label of the highest lower bound at or below `value`, or `default` if none."""
    labels = sorted(bounds, key=bounds.get, reverse=True)
    return F.coalesce(
        *(F.when(value >= bounds[label], label) for label in labels), F.lit(default)
    )


def bucket_by_upper_bound(
    value: Column, bounds: Mapping[str, float], default: str
) -> Column:
    """Return the label of the lowest upper bound at or above `value`, or `default` if none."""
    labels = sorted(bounds, key=bounds.get)
    return F.coalesce(
        *(F.when(value <= bounds[label], label) for label in labels), F.lit(default)
    )
