"""Anomaly detection for accepted orders that pass every validation rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.times import seconds_between
from ordersieve.operators.lookup import lookup_join_null_safe
from ordersieve.operators.quantiles import exact_quantiles
from ordersieve.operators.sequence import (
    apply_window_steps,
    lag_step,
    with_range_blocks,
)
from ordersieve.operators.skew import route_by_key_size
from ordersieve.plans.orders import accepted_orders, cast_order_columns
from ordersieve.sources.scratch import materialize

_DUPLICATE_KEYS = ("customer_id", "province", "order_date", "amount")
_SORT_COLUMNS = ("updated_at_ts", "order_id")


def _with_predecessor(rows: DataFrame, block: Column | None = None) -> DataFrame:
    steps = {
        "previous_order_id": lag_step("order_id"),
        "previous_at": lag_step("updated_at_ts"),
    }
    return apply_window_steps(rows, _DUPLICATE_KEYS, _SORT_COLUMNS, block, **steps)


def _with_predecessor_in_blocks(rows: DataFrame) -> DataFrame:
    with_blocks = with_range_blocks(rows, _DUPLICATE_KEYS, _SORT_COLUMNS)
    return _with_predecessor(with_blocks, F.col("block")).drop("block")


def find_suspected_duplicates(
    feed: DataFrame, customers: DataFrame, max_gap_seconds: int = 600
) -> DataFrame:
    """Find orders that closely follow another with the same customer, province, date and amount.

    Each order is compared only with its predecessor, so the number of comparisons is linear.
    """
    orders = accepted_orders(feed, customers).select(*_SORT_COLUMNS, *_DUPLICATE_KEYS)
    with_previous = route_by_key_size(
        orders.dropna(subset=[*_SORT_COLUMNS, "customer_id"]),
        _DUPLICATE_KEYS,
        ordinary=_with_predecessor,
        hot=_with_predecessor_in_blocks,
        sample_from=cast_order_columns(feed),
        costly=True,
    )
    gap_seconds = seconds_between("previous_at", "updated_at_ts")
    return with_previous.filter(gap_seconds <= max_gap_seconds).select(
        "order_id",
        "previous_order_id",
        "customer_id",
        "amount",
        gap_seconds.alias("gap_seconds"),
    )


def find_amount_outliers(accepted: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find orders whose amount exceeds Q3 + `iqr_multiplier` * IQR for their province."""
    amounts = materialize(accepted.select("order_id", "province", "amount"))
    probabilities = {"lower_quartile": 0.25, "upper_quartile": 0.75}
    quartiles = materialize(
        exact_quantiles(amounts, ["province"], "amount", probabilities)
    )
    with_quartiles = lookup_join_null_safe(amounts, quartiles, "province")
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    return with_quartiles.filter(F.col("amount") > q3 + iqr_multiplier * (q3 - q1))
