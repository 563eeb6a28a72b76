"""Queries that fit a model to the accepted orders and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordersieve.jobs.modelling import (
    run_cancellation_job,
    run_forecast_job,
    run_province_job,
)
from ordersieve.models.forecast import ForecastPeriod
from ordersieve.models.levels import refit_levels
from ordersieve.plans.orders import accepted_orders
from ordersieve.sources.inputs import read_feeds
from ordersieve.sources.scratch import create_scratch_folder

LAST_QUARTER = date(2024, 10, 1)
BEFORE_LAST_FOUR_WEEKS = ForecastPeriod(date(2024, 1, 1), date(2024, 12, 3))


def order_level_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the thresholds between low, medium and high order levels to the observed amounts."""
    return refit_levels(accepted_orders(*read_feeds(spark, sf_dir)))


def cancellation_risk_model(
    spark: SparkSession, sf_dir: str, score_from: date = LAST_QUARTER
) -> DataFrame:
    """Predict cancellation risk for orders from `score_from` on, training on earlier orders."""
    output_dir = create_scratch_folder(spark, "cancellation")
    return run_cancellation_job(
        *read_feeds(spark, sf_dir), output_dir, score_from
    ).predictions


def missing_province_model(
    spark: SparkSession, sf_dir: str, score_from: date = LAST_QUARTER
) -> DataFrame:
    """Predict missing provinces, and score all orders from `score_from` on as a test set."""
    output_dir = create_scratch_folder(spark, "provinces")
    return run_province_job(
        *read_feeds(spark, sf_dir), output_dir, score_from
    ).predictions


def province_order_forecast(
    spark: SparkSession, sf_dir: str, period: ForecastPeriod = BEFORE_LAST_FOUR_WEEKS
) -> DataFrame:
    """Return a four-week forecast of daily orders per province, alongside the actual counts."""
    output_dir = create_scratch_folder(spark, "forecast")
    return run_forecast_job(*read_feeds(spark, sf_dir), output_dir, period).predictions
