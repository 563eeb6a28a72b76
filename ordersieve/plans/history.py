"""Order version history, status transitions and month-end snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.times import seconds_between
from ordersieve.operators.barrier import filter_without_pushdown
from ordersieve.operators.sequence import (
    WindowStep,
    lead_step,
    apply_window_steps,
    running_sum,
)
from ordersieve.operators.skew import route_by_key_size
from ordersieve.plans.orders import (
    filter_accepted,
    get_latest_per_key,
    normalised,
    order_state,
    with_update_timestamp,
)
from ordersieve.plans.reports import (
    ADDITIVE_MEASURES,
    additive_measures,
    finalise_report,
    sum_columns,
)

_MONTHS = 12


def _apply_version_windows(
    feed: DataFrame, columns: Sequence[Column | str], **steps: WindowStep
) -> DataFrame:
    """Return one typed row per order and timestamp, with `columns` and `steps` applied in time order.

    Hot order IDs are split by day to limit skew, so each block has at most 86,400 versions.
    """

    def apply_windows(rows: DataFrame, block_key: Column | None) -> DataFrame:
        versions = normalised(
            get_latest_per_key(rows, "order_id", "updated_at_ts", up_to="status")
        )
        projected = versions.select("order_id", "updated_at_ts", *columns)
        return apply_window_steps(
            projected, ["order_id"], ["updated_at_ts"], block_key, **steps
        )

    rows_with_id = feed.filter("order_id IS NOT NULL")
    return route_by_key_size(
        filter_without_pushdown(
            with_update_timestamp(rows_with_id), F.isnotnull("updated_at_ts")
        ),
        ["order_id"],
        ordinary=lambda rows: apply_windows(rows.repartition("order_id"), None),
        hot=lambda rows: apply_windows(rows, F.col("updated_at_ts").cast("date")),
        sample_from=rows_with_id,
    )


def version_history(feed: DataFrame) -> DataFrame:
    """Return each order version with its validity interval (SCD Type 2); `valid_to` is exclusive."""
    attribute_columns = ("customer_id", "province", "amount", "status")
    versions = _apply_version_windows(
        feed,
        attribute_columns,
        version_no=running_sum(F.lit(1)),
        valid_to=lead_step("updated_at_ts"),
    )
    return versions.select(
        "order_id",
        F.col("version_no").cast("int"),
        F.col("updated_at_ts").alias("valid_from"),
        "valid_to",
        *attribute_columns,
    )


def status_transitions(feed: DataFrame) -> DataFrame:
    """Aggregate the count and duration of status transitions between consecutive order versions."""
    versions = _apply_version_windows(
        feed,
        [order_state().alias("from_status")],
        to_status=lead_step("from_status"),
        next_at=lead_step("updated_at_ts"),
    )
    duration_seconds = seconds_between("updated_at_ts", "next_at")
    return (
        versions.filter("next_at IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("order_count"),
            F.avg(duration_seconds).alias("avg_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
    )


def _with_month_bitmask(rows: DataFrame) -> DataFrame:
    """Return the latest row per order and month, with a bitmask of the month-ends it is valid for."""
    order_window = Window.partitionBy("order_id").orderBy("month")
    next_update_month = F.lead("month", default=_MONTHS).over(order_window)
    spans = get_latest_per_key(rows, "order_id", "month").withColumn(
        "until", next_update_month
    )
    return spans.withColumn(
        "month_bits", F.expr("shiftleft(1, until) - shiftleft(1, month)")
    )


def month_end_snapshots(feed: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Build the province report as of the end of each month of `year`.

    To avoid duplicating orders for every snapshot, each carries a bitmask of its months, and only
    the totals per bitmask are exploded. A customer's bitmask is the bitwise OR of its orders' masks.
    """
    update_date = F.col("updated_at_ts").cast("date")
    month_offset = (F.year(update_date) - year) * _MONTHS + F.month(update_date) - 1
    month_index = F.when(update_date.isNotNull(), F.greatest(month_offset, F.lit(0)))
    spans = route_by_key_size(
        filter_without_pushdown(
            with_update_timestamp(feed).withColumn("month", month_index),
            F.col("month") < _MONTHS,
        ),
        ["order_id"],
        ordinary=lambda rows: _with_month_bitmask(rows.repartition("order_id")),
        hot=_with_month_bitmask,
        sample_from=feed,
    )
    accepted = filter_accepted(spans, customers, feed=feed).withColumn(
        "span", F.col("month_bits")
    )
    partial_totals = accepted.groupingSets(
        [["province", "span"], ["province", "customer_id"]],
        "province",
        "span",
        "customer_id",
    ).agg(F.bit_or("month_bits").alias("months"), *additive_measures())
    is_span_group = F.col("span").isNotNull()
    per_bitmask = partial_totals.groupBy("province", "months").agg(
        F.count("customer_id").alias("total_customers"),
        *(
            F.sum(F.when(is_span_group, F.col(name))).alias(name)
            for name in ADDITIVE_MEASURES
        ),
    )
    snapshot_month = F.format_string(f"{year:04d}-%02d", F.col("month") + 1).alias(
        "snapshot_month"
    )
    totals = (
        per_bitmask.withColumn("month", F.explode(F.lit(list(range(_MONTHS)))))
        .filter(F.bit_get("months", "month") == 1)
        .groupBy(snapshot_month, "province")
        .agg(*sum_columns("total_customers", *ADDITIVE_MEASURES))
    )
    return finalise_report(totals, ["snapshot_month", "province"])
