"""Jobs that train a model on historical orders, then score and evaluate it on later orders."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.cells import is_blank
from ordersieve.models import cancellation, forecast, provinces
from ordersieve.plans.orders import accepted_orders
from ordersieve.sources.parquet_tables import write_table
from ordersieve.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelRun:
    """Stored predictions and their evaluation metrics on held-out orders."""

    predictions: DataFrame
    quality: dict[str, float | None]


def _log_model_run(
    model_name: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> ModelRun:
    log.info("%s on later orders: %s", model_name, metrics)
    return ModelRun(predictions, metrics)


def run_cancellation_job(
    feed: DataFrame, customers: DataFrame, output_dir: str, score_from: date
) -> ModelRun:
    """Train `model` on labelled orders before `score_from`; write `scores` from that date on."""
    labelled = accepted_orders(feed, customers, details=True).select(
        "order_id",
        "order_day",
        "amount",
        *cancellation.CATEGORICAL_FEATURES,
        cancellation.cancellation_label().alias("cancelled"),
    )
    is_holdout = F.col("order_day") >= score_from
    with temporary_folder(feed.sparkSession, "cancellation") as temp_dir:
        orders = materialize(labelled, temp_dir)
        cancellation.fit(
            orders.filter(~is_holdout & F.isnotnull("cancelled")), f"{output_dir}/model"
        )
        scored = cancellation.score(orders.filter(is_holdout), f"{output_dir}/model")
        scores = write_table(
            scored.select("order_id", "cancelled", "risk"), f"{output_dir}/scores"
        )
    return _log_model_run("cancellation risk", scores, cancellation.evaluate(scores))


def run_province_job(
    feed: DataFrame, customers: DataFrame, output_dir: str, score_from: date
) -> ModelRun:
    """Write province suggestions to `province_review`.

    Covers orders that have a blank province or are dated on or after `score_from`.
    """
    columns = ("order_id", "order_day", "customer_id", "province")
    is_training = (F.col("order_day") < score_from) & ~is_blank("province")
    with temporary_folder(feed.sparkSession, "provinces") as temp_dir:
        orders = materialize(
            accepted_orders(feed, customers).select(*columns), temp_dir
        )
        suggestions = provinces.suggest_provinces(
            orders.filter(~is_training), orders.filter(is_training), temp_dir
        )
        review = write_table(
            suggestions.select(
                "order_id", "province", "suggested_province", "confidence"
            ),
            f"{output_dir}/province_review",
        )
    return _log_model_run("province suggestions", review, provinces.quality(review))


def run_forecast_job(
    feed: DataFrame,
    customers: DataFrame,
    output_dir: str,
    period: forecast.ForecastPeriod,
) -> ModelRun:
    """Write predicted and actual daily order counts per province after `period` to `forecast`."""
    with temporary_folder(feed.sparkSession, "forecast") as temp_dir:
        daily_counts = materialize(
            forecast.daily_counts(accepted_orders(feed, customers), period), temp_dir
        )
        forecasts = write_table(
            forecast.forecast(daily_counts, period), f"{output_dir}/forecast"
        )
    return _log_model_run("order forecast", forecasts, forecast.quality(forecasts))
