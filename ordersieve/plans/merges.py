"""Upsert outcomes for merging a delivery into the current orders table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.plans.orders import RECENCY_COLUMNS, with_update_timestamp


def merge_outcomes(matched_target: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the latest row, the existing `stored` row and the `outcome` for each delivered order.

    The outcome is INSERTED for a new order, UPDATED if the stored row is superseded, else IGNORED.
    `matched_target` must contain exactly the stored rows whose order IDs are in the delivery.
    """
    version = F.struct(*RECENCY_COLUMNS)
    target_rows = matched_target.select(
        "order_id", version.alias("row"), version.alias("stored")
    )
    source_rows = with_update_timestamp(delivery).select(
        "order_id", version.alias("row")
    )
    outcome = (
        F.when(F.isnull("stored"), "INSERTED")
        .when(F.col("winner") == F.col("stored"), "IGNORED")
        .otherwise("UPDATED")
    )
    return (
        target_rows.unionByName(source_rows, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.max("row").alias("winner"), F.max("stored").alias("stored"))
        .select("order_id", "winner.*", "stored", outcome.alias("outcome"))
    )


def filter_changed(outcomes: DataFrame) -> DataFrame:
    """Keep only the inserts and updates."""
    return outcomes.filter("outcome <> 'IGNORED'")
