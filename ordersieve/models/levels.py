"""Refit the order level thresholds using k-means on the log amount."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ordersieve.plans.orders import LEVEL_LOWER_BOUNDS, order_level
from ordersieve.sources.inputs import inline_rows
from ordersieve.sources.scratch import materialize, temporary_folder

_LEVELS = ("LOW", "MEDIUM", "HIGH")
_RESULT_SCHEMA = (
    "order_level string, from_amount double, order_count bigint, total_amount double"
)


def _aggregate_by_level(
    amount_counts: DataFrame, lower_bounds: dict[str, float]
) -> dict[str, Row]:
    """Return the aggregates for each non-empty level under the given lower bounds."""
    totals = amount_counts.groupBy(order_level(lower_bounds)).agg(
        F.expr("sum(count) AS orders"),
        F.expr("sum(count * amount) AS revenue"),
        F.expr("sum(count * ln(amount)) / sum(count) AS mean_log"),
    )
    return {row.order_level: row for row in totals.collect()}


def _get_order_counts(levels: dict[str, Row]) -> dict[str, int]:
    return {name: level.orders for name, level in levels.items()}


def refit_levels(accepted_orders: DataFrame, max_iterations: int = 50) -> DataFrame:
    """Move each threshold to the geometric mean of adjacent centroids until no order changes level.

    The orders are scanned once; each iteration aggregates the counts per distinct amount.
    Fitting also stops if a level is empty, since its centroid is undefined.
    """
    spark = accepted_orders.sparkSession
    with temporary_folder(spark, "level-refit") as scratch_dir:
        amount_counts = materialize(
            accepted_orders.groupBy("amount").count(), scratch_dir
        )
        lower_bounds = LEVEL_LOWER_BOUNDS
        levels = _aggregate_by_level(amount_counts, lower_bounds)
        for _ in range(max_iterations):
            if len(levels) < len(_LEVELS):
                break
            lower_bounds = {
                upper: math.exp((levels[lower].mean_log + levels[upper].mean_log) / 2)
                for lower, upper in pairwise(_LEVELS)
            }
            previous_levels, levels = levels, _aggregate_by_level(
                amount_counts, lower_bounds
            )
            if _get_order_counts(levels) == _get_order_counts(previous_levels):
                break
    empty_level = Row(orders=0, revenue=0.0)
    totals = {name: levels.get(name, empty_level) for name in _LEVELS}
    rows = [
        (name, lower_bounds.get(name, 0.0), t.orders, t.revenue)
        for name, t in totals.items()
    ]
    return inline_rows(spark, rows, _RESULT_SCHEMA)
