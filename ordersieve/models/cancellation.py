"""Predict order cancellation risk with logistic regression on amount and target-encoded features.

Customer, province and customer type are each encoded as their smoothed cancellation rate in the
training data. The category statistics are joined from lookup tables, so the regression has four
features regardless of cardinality. A saved model consists of those tables and one row of weights.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersieve.functions.draws import uniform
from ordersieve.operators.lookup import lookup_join, can_broadcast, measure_bytes
from ordersieve.plans.orders import CANCELLED, PAID
from ordersieve.session import cached
from ordersieve.sources.inputs import inline_rows
from ordersieve.sources.parquet_tables import write_table

CATEGORICAL_FEATURES = ("customer_id", "province", "customer_type")
# Smoothing prior: each category gets this many pseudo-observations at the overall rate.
_PRIOR_ORDERS = 8.0
# Log amounts are clipped to this many standard deviations from the mean.
_AMOUNT_DEVIATIONS = 3.0
_GRID_STEP = 0.05
_RISK_BINS = 10_000
_CATEGORY_STATS_SCHEMA = "value string, settled bigint, lost bigint, trait string"
_WEIGHTS_SCHEMA = "base_rate double, log_mean double, log_spread double, bias double, slopes array<double>"


def cancellation_label() -> Column:
    """Return true for cancelled orders, false for paid orders and null for unsettled orders."""
    return F.when(F.col("status").isin(PAID, CANCELLED), F.col("status") == CANCELLED)


def _category_value(feature: str) -> Column:
    """Replace nulls with an empty string so that missing values form their own category."""
    return F.coalesce(feature, F.lit("")).alias("value")


def _read_category_stats(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CATEGORY_STATS_SCHEMA).parquet(f"{path}/records")


def _with_category_stats(orders: DataFrame, category_stats: DataFrame) -> DataFrame:
    total_bytes = measure_bytes(category_stats)
    joined = orders
    for feature in CATEGORICAL_FEATURES:
        feature_stats = category_stats.filter(F.col("trait") == feature).selectExpr(
            "value", f"settled AS {feature}_settled", f"lost AS {feature}_lost"
        )
        size_hint = (
            total_bytes if can_broadcast(orders.sparkSession, total_bytes) else None
        )
        joined = lookup_join(
            joined.select("*", _category_value(feature)),
            feature_stats,
            ["value"],
            table_bytes=size_hint,
            sample_from=orders.select(_category_value(feature)),
        ).drop("value")
    return joined


def _build_features(
    base_rate: float, log_mean: float, log_stddev: float, training: bool
) -> list[Column]:
    """Build the feature columns. Training uses leave-one-out encoding to match unseen orders."""
    clip_limit = _AMOUNT_DEVIATIONS * log_stddev
    features = [
        F.greatest(
            F.least(F.log("amount") - log_mean, F.lit(clip_limit)), F.lit(-clip_limit)
        )
    ]
    for feature in CATEGORICAL_FEATURES:
        num_settled = F.coalesce(f"{feature}_settled", F.lit(0))
        num_cancelled = F.coalesce(f"{feature}_lost", F.lit(0))
        if training:
            num_settled = num_settled - 1
            num_cancelled = num_cancelled - F.col("cancelled").cast("int")
        rate = (num_cancelled + _PRIOR_ORDERS * base_rate) / (
            num_settled + _PRIOR_ORDERS
        )
        features.append(F.log(rate / (1 - rate)))
    return features


def _fit_logistic_regression(
    examples: DataFrame, features: list[Column]
) -> tuple[float, list[float]]:
    """Fit a logistic regression for `cancelled` and return its intercept and coefficients.

    The orders are scanned once and aggregated into counts on a quantized feature grid. The
    optimiser then iterates over the grid, whose size doesn't grow with the number of orders.
    Rounding is stochastic; otherwise the tiny leave-one-out shift in a large category could become
    a full grid step and leak the label.
    """
    bin_columns = {
        f"step_{n}": F.floor(feature / _GRID_STEP + uniform(n, "rounding", "order_id"))
        for n, feature in enumerate(features)
    }
    grid = examples.withColumns(bin_columns).groupBy("cancelled", *bin_columns).count()
    weighted = grid.select(
        F.col("cancelled").cast("double").alias("label"),
        array_to_vector(
            F.array(*(F.col(name) * _GRID_STEP for name in bin_columns))
        ).alias("features"),
        "count",
    )
    # With standardization off, regularization keeps a near-constant feature from leaking the label.
    regression = LogisticRegression(regParam=1e-3, standardization=False, tol=1e-4)
    with cached(grid):
        model = regression.setWeightCol("count").fit(weighted)
    return model.intercept, model.coefficients.toArray().tolist()


def fit(settled_orders: DataFrame, path: str) -> None:
    """Fit a model and save it to `path`.

    The input needs `order_id`, `amount`, the `CATEGORICAL_FEATURES` and the `cancelled` label.
    """
    spark = settled_orders.sparkSession
    log_amount = F.log("amount")
    num_orders, num_cancelled, log_mean, log_stddev = settled_orders.agg(
        F.count("*"),
        F.count_if("cancelled"),
        F.avg(log_amount),
        F.stddev_pop(log_amount),
    ).first()
    base_rate = (num_cancelled + 1) / (num_orders + 2)
    global_stats = (base_rate, log_mean or 0.0, log_stddev or 0.0)

    categories = F.array(
        *(
            F.struct(F.lit(feature).alias("trait"), _category_value(feature))
            for feature in CATEGORICAL_FEATURES
        )
    )
    category_stats = (
        settled_orders.select(F.inline(categories), "cancelled")
        .groupBy("trait", "value")
        .agg(F.count("*").alias("settled"), F.count_if("cancelled").alias("lost"))
    )
    write_table(category_stats, f"{path}/records")

    intercept = math.log(base_rate / (1 - base_rate))
    coefficients = [0.0] * (1 + len(CATEGORICAL_FEATURES))
    if 0 < num_cancelled < num_orders:
        examples = _with_category_stats(
            settled_orders, _read_category_stats(spark, path)
        )
        intercept, coefficients = _fit_logistic_regression(
            examples, _build_features(*global_stats, training=True)
        )
    write_table(
        inline_rows(spark, [(*global_stats, intercept, coefficients)], _WEIGHTS_SCHEMA),
        f"{path}/weights",
    )


def score(orders: DataFrame, path: str) -> DataFrame:
    """Add `risk`, predicted from amount and the categorical features by the model at `path`."""
    spark = orders.sparkSession
    *global_stats, intercept, coefficients = (
        spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{path}/weights").first()
    )
    terms = zip(
        coefficients, _build_features(*global_stats, training=False), strict=True
    )
    log_odds = sum(
        (coefficient * feature for coefficient, feature in terms), F.lit(intercept)
    )
    risk = (1 / (1 + F.exp(-log_odds))).alias("risk")
    return _with_category_stats(orders, _read_category_stats(spark, path)).select(
        *orders.columns, risk
    )


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Return the AUC, mean predicted risk and actual cancellation rate for settled orders."""
    bins = (
        scored.filter("cancelled IS NOT NULL")
        .groupBy(F.floor(F.col("risk") * _RISK_BINS).alias("bin"))
        .agg(
            F.count_if("cancelled").cast("double").alias("lost"),
            F.count_if(~F.col("cancelled")).cast("double").alias("paid"),
            F.sum("risk").alias("risk"),
        )
        .withColumn(
            "paid_below", F.sum("paid").over(Window.orderBy("bin")) - F.col("paid") / 2
        )
    )
    metrics = bins.selectExpr(
        "try_divide(sum(lost * paid_below), sum(lost) * sum(paid)) AS auc",
        "sum(risk) / sum(lost + paid) AS mean_risk",
        "sum(lost) / sum(lost + paid) AS cancelled_share",
    )
    return metrics.first().asDict()
