"""Forecast daily orders per province top-down, as the province's share of the forecast total.

Trend and weekly seasonality are fitted to the daily totals across all provinces, one value per
training day, since a small province has too few orders to estimate its own. Each province's share
of those totals is weighted towards recent days.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.cells import is_blank

_HALF_LIFE_DAYS = 120
# Daily totals are clipped to this many standard deviations from the fitted value.
_OUTLIER_THRESHOLD_STDDEVS = 2.0
_FIT_ITERATIONS = 25
# Each weekday must be observed twice to separate its seasonal factor from the trend.
MIN_TRAINING_DAYS = 14
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826


@dataclass(frozen=True)
class ForecastPeriod:
    """A training window (`first_day` to `last_day`, inclusive) and a forecast `horizon` in days."""

    first_day: date
    last_day: date
    horizon: int = 28

    def __post_init__(self):
        if self.training_days < MIN_TRAINING_DAYS:
            raise ValueError(
                f"a forecast needs at least {MIN_TRAINING_DAYS} days to train on"
            )

    @property
    def training_days(self) -> int:
        """The number of days in the training window, including days with no orders."""
        return (self.last_day - self.first_day).days + 1


def daily_counts(accepted_orders: DataFrame, period: ForecastPeriod) -> DataFrame:
    """Count orders per non-blank province and `day` offset, from `first_day` through the horizon."""
    day = F.datediff("order_day", F.lit(period.first_day))
    in_period = day.between(0, period.training_days + period.horizon - 1)
    filtered_orders = accepted_orders.filter(in_period & ~is_blank("province"))
    return filtered_orders.groupBy("province", day.alias("day")).agg(
        F.count("*").alias("orders")
    )


def _recency_weights(num_days: int) -> np.ndarray:
    return 0.5 ** (np.arange(num_days)[::-1] / _HALF_LIFE_DAYS)


def _forecast_daily_totals(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast daily totals as a linear trend times weekly seasonality, robust to outliers."""
    training_days = len(totals)
    days = np.arange(training_days + horizon)
    weekday = days % 7
    seasonality, clipped = np.ones(7), totals
    for _ in range(_FIT_ITERATIONS):
        design = np.column_stack([seasonality[weekday], seasonality[weekday] * days])[
            :training_days
        ]
        weight = np.sqrt(_recency_weights(training_days))
        intercept, slope = np.linalg.lstsq(
            design * weight[:, None], clipped * weight, rcond=None
        )[0]
        trend = np.maximum(intercept + slope * days, 0)
        observed, expected = (
            np.bincount(weekday[:training_days], x[:training_days])
            for x in (clipped, trend)
        )
        seasonality = (observed + 1) / (expected + 1)
        fitted = trend * seasonality[weekday]
        clip_limit = _OUTLIER_THRESHOLD_STDDEVS * _estimate_stddev(
            totals, fitted[:training_days]
        )
        clipped = np.clip(
            totals,
            fitted[:training_days] - clip_limit,
            fitted[:training_days] + clip_limit,
        )
    return fitted[training_days:]


def _estimate_stddev(totals: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    """Estimate each day's Poisson standard deviation, scaled up if the totals are overdispersed."""
    poisson_stddev = np.sqrt(fitted + 1)
    return poisson_stddev * max(
        1.0, _MAD_TO_STDDEV * np.median(np.abs(totals - fitted) / poisson_stddev)
    )


def forecast(daily_orders: DataFrame, period: ForecastPeriod) -> DataFrame:
    """Return actual, baseline and forecast orders per horizon day and province with training data."""
    training_days = period.training_days
    training = daily_orders.filter(F.col("day") < training_days)
    totals = np.zeros(training_days)
    for day, num_orders in training.groupBy("day").sum("orders").collect():
        totals[day] = num_orders
    daily_factors = _forecast_daily_totals(totals, period.horizon) / (
        totals @ _recency_weights(training_days) or 1.0
    )

    recency_weight = F.pow(0.5, (training_days - 1 - F.col("day")) / _HALF_LIFE_DAYS)
    levels = training.groupBy("province").agg(
        (F.sum("orders") / training_days).alias("baseline_orders"),
        F.sum(F.col("orders") * recency_weight).alias("level"),
    )
    grid = levels.select(
        "*", F.posexplode(F.lit(daily_factors.tolist())).alias("ahead", "rhythm")
    )
    return (
        grid.withColumn("day", F.col("ahead") + training_days)
        .join(daily_orders, ["province", "day"], "left")
        .select(
            "province",
            F.date_add(F.lit(period.first_day), "day").alias("forecast_day"),
            F.coalesce("orders", F.lit(0)).alias("actual_orders"),
            "baseline_orders",
            (F.col("level") * F.col("rhythm")).alias("forecast_orders"),
        )
    )


def quality(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the forecast and of the training-mean baseline."""
    errors = forecasts.selectExpr(
        "avg(abs(forecast_orders - actual_orders)) AS forecast_error",
        "avg(abs(baseline_orders - actual_orders)) AS baseline_error",
    )
    return errors.first().asDict()
