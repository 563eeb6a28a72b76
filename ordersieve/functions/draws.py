"""Deterministic pseudorandom numbers that are stable across task retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, salt: str, *columns: str) -> Column:
    """Return a value in [0, 1) determined only by the seed, the salt and the given columns."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}/{salt}"), *columns), 11)
        / 2.0**53
    )
