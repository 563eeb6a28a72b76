"""Parsing, deduplication and validation of raw orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.bands import bucket_by_lower_bound
from ordersieve.functions.cells import normalize_upper, number, readable_time, real_date
from ordersieve.operators.compare import union_with_label
from ordersieve.operators.lookup import lookup_join, measure_bytes
from ordersieve.operators.ranking import first_per_key
from ordersieve.operators.validation import filter_by_rules, passes_rules, validate
from ordersieve.plans import rules
from ordersieve.plans.customers import with_customers
from ordersieve.schemas import LEGACY_ORDER_COLUMNS, ORDER_COLUMNS

PAID = "PAID"
PENDING = "PENDING"
CANCELLED = "CANCELLED"
LEVEL_LOWER_BOUNDS = {"MEDIUM": 200_000.0, "HIGH": 500_000.0}

# Sort key for an order's versions: the greatest is the latest, with nulls lowest. Raw values
# break timestamp ties, so the result never depends on arrival order.
RECENCY_COLUMNS = ("updated_at_ts", *ORDER_COLUMNS[1:])
CURRENT_COLUMNS = (*ORDER_COLUMNS, "updated_at_ts")
ENRICHED_COLUMNS = (*CURRENT_COLUMNS, "customer_name", "customer_type", "order_level")


def normalised(cells: DataFrame) -> DataFrame:
    """Parse amount as a number, and trim and upper-case status."""
    return cells.withColumns(
        {"amount": number("amount"), "status": normalize_upper("status")}
    )


def cast_order_columns(cells: DataFrame) -> DataFrame:
    """Apply `normalised` and parse order_date into the date column `order_day`."""
    return normalised(cells).withColumn("order_day", real_date("order_date"))


def with_update_timestamp(cells: DataFrame) -> DataFrame:
    """Parse updated_at into the timestamp column `updated_at_ts`, null if unparseable."""
    return cells.withColumn("updated_at_ts", readable_time("updated_at"))


def order_level(lower_bounds: dict[str, float] = LEVEL_LOWER_BOUNDS) -> Column:
    """Bucket the parsed amount into HIGH, MEDIUM or LOW."""
    return bucket_by_lower_bound(F.col("amount"), lower_bounds, "LOW").alias(
        "order_level"
    )


def order_state() -> Column:
    """Return the normalised status if it is PAID, PENDING or CANCELLED, otherwise OTHER."""
    status = F.col("status")
    return F.when(status.isin(PAID, PENDING, CANCELLED), status).otherwise("OTHER")


def clean_orders(feed: DataFrame) -> DataFrame:
    """Cast columns and add amount and date validity flags, without dropping rows or imputing."""
    return cast_order_columns(with_update_timestamp(feed)).select(
        *CURRENT_COLUMNS,
        (~rules.AMOUNT.broken).alias("is_amount_valid"),
        (~rules.DATE.broken).alias("is_date_valid"),
    )


def validate_quality(cells: DataFrame) -> DataFrame:
    """Return every row's six legacy columns, typed, with error reasons from the quality rules."""
    validated = validate(cast_order_columns(cells), rules.QUALITY_RULES)
    return validated.select(*LEGACY_ORDER_COLUMNS, "error_reason")


def valid_rows(cells: DataFrame) -> DataFrame:
    """Return the six legacy columns, typed, for rows that pass the quality rules."""
    return filter_by_rules(cast_order_columns(cells), rules.QUALITY_RULES).select(
        *LEGACY_ORDER_COLUMNS
    )


def get_latest_per_key(
    df: DataFrame, *keys: str, up_to: str = "updated_at"
) -> DataFrame:
    """Return the latest row per key, given raw order columns and `updated_at_ts`.

    Columns break ties from left to right, so those after `up_to` cannot affect the earlier ones.
    They are pruned to avoid reading and shuffling them.
    """
    sort_columns = RECENCY_COLUMNS[: RECENCY_COLUMNS.index(up_to) + 1]
    # A parseable timestamp's raw string never breaks a tie, so it is shuffled only if used downstream.
    unparsed_timestamp = F.when(F.isnull("updated_at_ts"), F.col("updated_at"))
    newest_first = [
        F.desc_nulls_last(unparsed_timestamp if name == "updated_at" else name)
        for name in sort_columns
    ]
    return first_per_key(
        df.drop(*RECENCY_COLUMNS[len(sort_columns) :]), keys, newest_first
    )


def get_latest_rows(feed: DataFrame) -> DataFrame:
    """Return each order's latest raw row with its timestamp. Null IDs are treated as one order."""
    return get_latest_per_key(with_update_timestamp(feed), "order_id")


def get_latest_rows_with_counts(feed: DataFrame) -> DataFrame:
    """Like `get_latest_rows`, but also count `feed_rows` and `faulty_rows` in the same shuffle."""
    is_invalid = ~passes_rules(rules.VALUE_RULES)
    return (
        cast_order_columns(
            with_update_timestamp(feed).withColumn(
                "version", F.struct(*RECENCY_COLUMNS)
            )
        )
        .groupBy("order_id")
        .agg(
            F.max("version").alias("latest"),
            F.count("*").alias("feed_rows"),
            F.count_if(is_invalid).alias("faulty_rows"),
        )
        .select("order_id", "latest.*", "feed_rows", "faulty_rows")
    )


def validate_report_rows(
    raw_orders: DataFrame,
    customers: DataFrame,
    details: bool = False,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Cast raw orders, look up their customers and add error reasons from the report rules."""
    return validate(
        with_customers(cast_order_columns(raw_orders), customers, details, feed),
        rules.REPORT_RULES,
    )


def filter_valid_values(raw_orders: DataFrame) -> DataFrame:
    """Cast raw orders and keep those with a positive amount and a valid date."""
    return filter_by_rules(cast_order_columns(raw_orders), rules.VALUE_RULES)


def filter_accepted(
    raw_orders: DataFrame,
    customers: DataFrame,
    details: bool = False,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Cast raw orders, keep those that pass the report rules, and add `order_level`."""
    enriched = with_customers(filter_valid_values(raw_orders), customers, details, feed)
    return enriched.filter(~rules.CUSTOMER.broken).select("*", order_level())


def validate_latest_orders(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Validate each order's latest row, with no fallback to an older valid version."""
    return validate_report_rows(get_latest_rows(feed), customers, feed=feed)


def accepted_orders(
    feed: DataFrame, customers: DataFrame, details: bool = False
) -> DataFrame:
    """Return orders whose latest row passes the report rules; `details` adds customer name and type."""
    return filter_accepted(get_latest_rows(feed), customers, details, feed)


def orders_without_customer(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders whose latest customer_id is null or not found in `customers`."""
    latest = get_latest_per_key(
        with_update_timestamp(feed), "order_id", up_to="customer_id"
    )
    enriched = with_customers(latest, customers, feed=feed)
    return enriched.filter("NOT is_listed").select("order_id", "customer_id")


def unmapped_orders(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return accepted orders with no customer name; `cause` says which input lacks the data."""
    cause = F.when(F.isnull("customer_id"), "ORDER_WITHOUT_ID").otherwise(
        "CUSTOMER_WITHOUT_NAME"
    )
    unmapped = accepted_orders(feed, customers, details=True).filter(
        "customer_name IS NULL"
    )
    return unmapped.select(
        "order_id", "customer_id", "province", "amount", cause.alias("cause")
    )


def union_layouts(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Union and cast both layouts; `superseded` flags archive rows whose ID is also in the feed."""
    feed_ids = feed.select("order_id")
    superseded_lookup = feed_ids.distinct().withColumn("superseded", F.lit(True))
    flagged_archive = lookup_join(
        archive, superseded_lookup, ["order_id"], table_bytes=measure_bytes(feed_ids)
    )
    legacy = flagged_archive.withColumns(
        {
            "updated_at": F.lit(None).cast("string"),
            "superseded": F.col("superseded").isNotNull(),
        }
    )
    current = feed.withColumn("superseded", F.lit(False))
    combined = union_with_label({"LEGACY": legacy, "CURRENT": current}, "layout")
    return cast_order_columns(combined).select("layout", *ORDER_COLUMNS, "superseded")
