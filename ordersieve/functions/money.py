"""Monetary sums that are independent of row order.

Floating-point rounding makes a sum of doubles vary with partitioning, which is enough to fail a
comparison of two large tables, and the error accumulates as amounts are added and retracted. Each
amount is therefore split into fixed-point units of 0.0001, which sum exactly, and a remainder that
is zero for typical amounts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-6
_AMOUNT_SCALE = 10_000.0


def split_amount(amount: Column) -> tuple[Column, Column]:
    """Split an amount into fixed-point units and a floating-point remainder."""
    units = F.coalesce(F.rint(amount * _AMOUNT_SCALE).try_cast("bigint"), F.lit(0))
    return units.cast("decimal(28,0)"), amount - units / _AMOUNT_SCALE


def combine_amount(units: Column, remainder: Column) -> Column:
    """Reconstruct an amount from summed fixed-point units and remainders."""
    return units.cast("double") / _AMOUNT_SCALE + remainder


def stable_sum(amount: Column) -> Column:
    """Sum `amount` independently of row order, returning 0 if there are no values."""
    units, remainder = split_amount(amount)
    return F.coalesce(combine_amount(F.sum(units), F.sum(remainder)), F.lit(0.0))


def sum_where(condition: Column, amount_col: str = "amount") -> Column:
    """Return the plain sum of `amount_col` over rows matching `condition`, defaulting to 0."""
    return F.coalesce(F.sum(F.when(condition, F.col(amount_col))), F.lit(0.0))


def amounts_match(left: Column, right: Column) -> Column:
    """Check whether two amounts are equal or differ by less than `TOLERANCE`."""
    return (left == right) | (F.abs(left - right) < TOLERANCE)
