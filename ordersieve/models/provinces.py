"""Suggest a province for each order based on the customer's order history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.cells import is_blank
from ordersieve.operators.lookup import lookup_join
from ordersieve.operators.ranking import most_frequent
from ordersieve.sources.scratch import materialize


def _get_most_frequent_province(training: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's most frequent province and its share of the group's orders.

    Adding one to the denominator lowers the confidence for groups with few orders.
    """
    province_counts = training.groupBy(*group_cols, "province").count()
    return province_counts.groupBy(*group_cols).agg(
        most_frequent(F.col("province"), "count").alias("suggested_province"),
        (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
    )


def suggest_provinces(
    orders: DataFrame, training: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Add `suggested_province` and `confidence`, based only on each order's customer.

    Customers with no training orders fall back to the most frequent province overall. The
    per-customer lookup table is materialized in the shared `scratch_dir`.
    """
    customer_provinces = materialize(
        _get_most_frequent_province(
            training.filter("customer_id IS NOT NULL"), "customer_id"
        ),
        scratch_dir,
    )
    defaults = _get_most_frequent_province(training).first().asDict()
    fallbacks = {
        name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()
    }
    return lookup_join(orders, customer_provinces, ["customer_id"]).withColumns(
        fallbacks
    )


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the accuracy and mean confidence for orders with a known province."""
    metrics = predictions.filter(~is_blank("province")).selectExpr(
        "avg(int(province <=> suggested_province)) AS accuracy",
        "avg(confidence) AS mean_confidence",
    )
    return metrics.first().asDict()
