"""Data quality profiles of the raw feed, for identifying issues to fix upstream."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.cells import (
    normalize_lower,
    is_blank,
    number,
    readable_time,
    real_date,
    shape,
)
from ordersieve.functions.money import sum_where
from ordersieve.functions.times import month_of
from ordersieve.operators.compare import union_with_label
from ordersieve.operators.ranking import most_frequent
from ordersieve.operators.skew import route_by_key_size
from ordersieve.operators.validation import passes_rules
from ordersieve.plans import rules
from ordersieve.plans.customers import get_known_customer_ids
from ordersieve.plans.orders import (
    order_level,
    order_state,
    validate_quality,
    cast_order_columns,
    with_update_timestamp,
)
from ordersieve.plans.reports import sum_columns
from ordersieve.schemas import ORDER_COLUMNS


def _explode_entries(label_column: str, entries: Mapping[str, list[Column]]) -> Column:
    """Build a generator expression emitting one row per entry, with its key in `label_column`."""
    structs = (
        F.struct(F.lit(name).alias(label_column), *columns)
        for name, columns in entries.items()
    )
    return F.inline(F.array(*structs))


def null_profile(raw_orders: DataFrame) -> DataFrame:
    """Count each column's nulls after casting, and how many of them come from unparseable values."""
    total_count = F.count("*")
    metrics = {}
    for name in raw_orders.columns:
        non_null_count = F.count(name)
        parsed_count = F.count(number(name)) if name == "amount" else non_null_count
        metrics[name] = F.struct(
            total_count.alias("total_rows"),
            (total_count - parsed_count).alias("null_rows"),
            (non_null_count - parsed_count).alias("unreadable_rows"),
        ).alias(name)
    per_column = raw_orders.agg(*metrics.values()).unpivot(
        [], list(metrics), "column_name", "figures"
    )
    return per_column.select("column_name", "figures.*")


def profile_invalid_formats(feed: DataFrame) -> DataFrame:
    """Group unparseable amounts, dates and timestamps by format, with an example of each."""
    parsers = {"amount": number, "order_date": real_date, "updated_at": readable_time}
    unparseable = {
        name: [F.when(parse(name).isNull(), F.col(name)).alias("cell")]
        for name, parse in parsers.items()
    }
    value_counts = (
        feed.select(_explode_entries("column_name", unparseable))
        .filter("cell IS NOT NULL")
        .groupBy("column_name", "cell")
        .count()
    )
    return value_counts.groupBy("column_name", shape(F.col("cell")).alias("shape")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_values"),
        F.min("cell").alias("example"),
    )


def _count_versions(feed: DataFrame) -> DataFrame:
    distinct_rows = with_update_timestamp(
        feed.groupBy(*ORDER_COLUMNS).agg(F.count("*").alias("row_count"))
    )
    per_timestamp = distinct_rows.groupBy("order_id", "updated_at_ts").agg(
        *sum_columns("row_count"), F.count("*").alias("variants")
    )
    # If an order has no parseable timestamp, all of its rows tie for latest.
    latest_variant_count = F.coalesce(
        F.max_by("variants", "updated_at_ts"), F.sum("variants")
    )
    return per_timestamp.groupBy("order_id").agg(
        *sum_columns("row_count"),
        F.sum("variants").alias("distinct_rows"),
        F.min("updated_at_ts").alias("first_updated_at"),
        F.max("updated_at_ts").alias("last_updated_at"),
        (latest_variant_count > 1).alias("latest_tied"),
    )


def _count_duplicates(feed: DataFrame) -> DataFrame:
    """Count versions, using a window to drop the many single-row orders before comparing values."""
    is_duplicate = F.count("*").over(Window.partitionBy("order_id")) > 1
    return _count_versions(feed.withColumn("repeated", is_duplicate).filter("repeated"))


def duplicate_order_ids(feed: DataFrame) -> DataFrame:
    """Return duplicate order IDs, their distinct row counts and whether rows tie for latest."""
    version_counts = route_by_key_size(
        feed, ["order_id"], ordinary=_count_duplicates, hot=_count_versions
    )
    return version_counts.filter("row_count > 1")


def rule_set_comparison(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Total rows and amounts by the three jobs' validation results, to explain differing totals.

    Rows are pre-aggregated per customer before the join to avoid skew from high-volume accounts.
    """
    per_customer = (
        cast_order_columns(feed)
        .groupBy(
            "customer_id",
            passes_rules(rules.VALUE_RULES).alias("values_ok"),
            passes_rules(rules.QUALITY_RULES).alias("quality_ok"),
            passes_rules(rules.STREAM_RULES).alias("stream_ok"),
        )
        .agg(
            F.count("*").alias("row_count"),
            sum_where(F.col("amount") > 0).alias("positive_amount"),
        )
    )
    known_customers = get_known_customer_ids(customers).withColumn(
        "is_listed", F.lit(True)
    )
    report_ok = F.col("values_ok") & ~rules.CUSTOMER.broken
    return (
        per_customer.join(known_customers, "customer_id", "left")
        .groupBy("quality_ok", report_ok.alias("report_ok"), "stream_ok")
        .agg(*sum_columns("row_count", "positive_amount"))
    )


def daily_quality_alerts(
    feed: DataFrame, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Count failures per update date, alerting when the rate exceeds `factor` times the baseline.

    Each day's totals are exploded over the next `baseline_days` days to avoid an unpartitioned window.
    """
    counts = {
        "row_count": F.count("*"),
        "bad_amounts": F.count_if(rules.AMOUNT.broken),
        "bad_dates": F.count_if(rules.DATE.broken),
        "missing_provinces": F.count_if(rules.PROVINCE.broken),
        "invalid_rows": F.count_if(~passes_rules(rules.QUALITY_RULES)),
    }
    daily_counts = (
        cast_order_columns(with_update_timestamp(feed))
        .groupBy(F.col("updated_at_ts").cast("date").alias("day"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .filter("day IS NOT NULL")
    )
    is_same_day = F.col("days_later") == 0
    with_baseline = (
        daily_counts.withColumn(
            "days_later", F.explode(F.lit(list(range(baseline_days + 1))))
        )
        .groupBy(F.date_add("day", "days_later").alias("update_day"))
        .agg(
            *(F.sum(F.when(is_same_day, F.col(name))).alias(name) for name in counts),
            F.sum(F.when(~is_same_day, F.col("row_count"))).alias("earlier_rows"),
            F.sum(F.when(~is_same_day, F.col("invalid_rows"))).alias("earlier_invalid"),
        )
        .filter("row_count IS NOT NULL")
    )
    # Cross-multiply to compare the rates exactly, using decimals as the products can overflow 64 bits.
    scaled_current = F.col("invalid_rows").cast("decimal(19,0)") * F.col("earlier_rows")
    scaled_baseline = F.col("earlier_invalid").cast("decimal(19,0)") * F.col(
        "row_count"
    )
    return with_baseline.select(
        "update_day",
        *counts,
        (F.col("invalid_rows") / F.col("row_count")).alias("invalid_rate"),
        (F.col("earlier_invalid") / F.col("earlier_rows")).alias("baseline_rate"),
        F.coalesce(scaled_current > scaled_baseline * factor, F.lit(False)).alias(
            "alert"
        ),
    )


def delivery_drift(
    feed: DataFrame,
    delivery: DataFrame,
    min_score: float = 4.0,
    min_ratio: float = 1.25,
) -> DataFrame:
    """Compare province, state, level and error reason distributions between a delivery and the feed.

    `score` is a two-proportion z-score. Large tables make any difference significant,
    so `drifted` also requires one share to exceed `min_ratio` times the other.
    """
    datasets = {"feed": validate_quality(feed), "delivery": validate_quality(delivery)}
    dimensions = {
        "province": F.col("province"),
        "state": order_state(),
        "order_level": F.when(F.col("amount") > 0, order_level()),
        "error_reason": F.col("error_reason"),
    }
    counts = (
        union_with_label(datasets, "side")
        .groupBy(*(expr.alias(name) for name, expr in dimensions.items()))
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_rows")
                for side in datasets
            )
        )
        .unpivot(["feed_rows", "delivery_rows"], list(dimensions), "trait", "value")
        .groupBy("trait", "value")
        .agg(*sum_columns("feed_rows", "delivery_rows"))
    )
    feed_size, delivery_size = (
        F.nullifzero(F.lit(float(df.count()))) for df in (feed, delivery)
    )
    feed_share = F.col("feed_rows") / feed_size
    delivery_share = F.col("delivery_rows") / delivery_size
    pooled_share = (F.col("feed_rows") + F.col("delivery_rows")) / (
        feed_size + delivery_size
    )
    standard_error = F.sqrt(
        pooled_share * (1 - pooled_share) * (1 / feed_size + 1 / delivery_size)
    )
    z_score = F.try_divide(delivery_share - feed_share, standard_error)
    exceeds_min_ratio = F.greatest(feed_share, delivery_share) > min_ratio * F.least(
        feed_share, delivery_share
    )
    has_drifted = (F.abs(z_score) > min_score) & exceeds_min_ratio
    return counts.withColumns(
        {
            "feed_share": feed_share,
            "delivery_share": delivery_share,
            "score": z_score,
            "drifted": F.coalesce(has_drifted, F.lit(False)),
        }
    )


def province_spelling_variants(feed: DataFrame) -> DataFrame:
    """Find province spellings that differ only in case or spacing, and their most frequent variant."""
    spellings = (
        feed.filter(~is_blank("province"))
        .groupBy("province")
        .agg(F.count("*").alias("row_count"))
        .select(
            "province", normalize_lower("province").alias("folded_name"), "row_count"
        )
    )
    canonical_spellings = spellings.groupBy("folded_name").agg(
        F.count("*").alias("spellings"),
        most_frequent(F.col("province"), "row_count").alias("usual_spelling"),
    )
    return spellings.join(
        canonical_spellings.filter("spellings > 1"), "folded_name"
    ).select(*spellings.columns, "usual_spelling")


def partition_column_profile(
    valid_orders: DataFrame, small_partition_threshold: int = 100
) -> DataFrame:
    """Profile the number and size of the partitions each candidate partition column would create.

    The median is computed from a histogram of partition sizes. N rows allow fewer than sqrt(2N)
    distinct sizes, which bounds the window.
    """
    candidates = {
        "province": F.col("province"),
        "status": F.col("status"),
        "order_date": F.col("order_date"),
        "order_month": month_of("order_date"),
        "customer_id": F.col("customer_id"),
        "order_id": F.col("order_id").cast("string"),
    }
    partition_values = {
        name: [expr.alias("folder")] for name, expr in candidates.items()
    }
    size_histogram = (
        valid_orders.select(_explode_entries("candidate", partition_values))
        .groupBy("candidate", "folder")
        .agg(F.count("*").alias("size"))
        .groupBy("candidate", "size")
        .agg(F.count("*").alias("of_size"))
    )
    size, frequency = F.col("size"), F.col("of_size")
    window = Window.partitionBy("candidate")
    at_or_above_median = 2 * F.sum(frequency).over(window.orderBy(size)) >= F.sum(
        frequency
    ).over(window)
    return (
        size_histogram.withColumn("past_middle", at_or_above_median)
        .groupBy("candidate")
        .agg(
            F.sum(frequency).alias("folders"),
            F.min(size).alias("min_rows"),
            F.min(F.when(F.col("past_middle"), size)).alias("median_rows"),
            F.max(size).alias("max_rows"),
            F.sum(
                F.when(size < small_partition_threshold, frequency).otherwise(0)
            ).alias("small_folders"),
            (F.max(size) / F.sum(size * frequency)).alias("largest_share"),
        )
    )
