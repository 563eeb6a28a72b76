"""Metrics based on bounded-size sketches, where exact aggregation would shuffle every value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.times import month_of

# 2^14 registers: about 16 kB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14
# The rank error is at most 1/10,000 of the group size.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customer_sketch() -> Column:
    """Return an aggregate that builds a mergeable HyperLogLog sketch of non-null customer ids."""
    # Prefix the ids because the sketch skips empty strings, which are valid ids in a message.
    return F.hll_sketch_agg(F.concat(F.lit("#"), "customer_id"), _SKETCH_BITS)


def monthly_sketches(accepted: DataFrame) -> DataFrame:
    """Compute the exact order count and a customer sketch per province and month."""
    return accepted.groupBy(
        "province", month_of("order_date").alias("order_month")
    ).agg(F.count("*").alias("order_count"), customer_sketch().alias("customers"))


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers using only `monthly_sketches` output."""
    cumulative_window = Window.partitionBy("province").orderBy("order_month")
    cumulative_sketch = F.hll_union_agg("customers").over(cumulative_window)
    return sketches.select(
        "province",
        "order_month",
        "order_count",
        F.hll_sketch_estimate("customers").alias("month_customers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("customers_to_date"),
    )


def amount_quantiles(accepted: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per province, without interpolation."""
    quantiles = F.percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return accepted.groupBy("province").agg(
        F.count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_frequent_customers(feed: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Find customer ids that appear in at least 1 / `inverse_support` of the rows with an id.

    A frequent-items sketch yields at most 2 * `inverse_support` candidates with no false negatives.
    A second pass counts only those, so the other customers are never shuffled.
    """
    customer_ids = feed.select("customer_id").filter("customer_id IS NOT NULL")
    candidates = customer_ids.freqItems(
        ["customer_id"], support=1 / (2 * inverse_support)
    ).first()[0]
    candidate_id = F.when(F.col("customer_id").isin(candidates), F.col("customer_id"))
    return (
        customer_ids.groupBy(candidate_id.alias("customer_id"))
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", F.sum("approx_rows").over(Window.partitionBy()))
        .filter(
            F.isnotnull("customer_id")
            & (F.col("approx_rows") * inverse_support >= F.col("total_rows"))
        )
    )
