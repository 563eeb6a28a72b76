"""Test the models on holdout orders and against brute-force reference implementations."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from random import Random
from statistics import geometric_mean, mean

import pytest

from ordersieve.jobs import modelling
from ordersieve.models import cancellation, forecast
from ordersieve.models.levels import refit_levels
from ordersieve.queries import models, sql
from ordersieve.sources.inputs import inline_rows
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.samples import make_customers_df, make_feed_df, order

LATER_ORDERS_FILTER = "order_date >= '2024-10-01'"


def compute_reference_refit(amounts: list[float]) -> list[tuple]:
    def assign_clusters(thresholds: list[float]) -> list[list[float]]:
        return [
            [a for a in amounts if bisect_right(thresholds, a) == level]
            for level in range(3)
        ]

    thresholds = [200_000.0, 500_000.0]
    clusters = assign_clusters(thresholds)
    for _ in range(50):
        if not all(clusters):
            break
        centroids = [geometric_mean(cluster) for cluster in clusters]
        thresholds = [geometric_mean(centroids[:2]), geometric_mean(centroids[1:])]
        previous_clusters, clusters = clusters, assign_clusters(thresholds)
        if clusters == previous_clusters:
            break
    labeled_clusters = zip(("LOW", "MEDIUM", "HIGH"), [0.0, *thresholds], clusters)
    return [
        (name, threshold, len(cluster), math.fsum(cluster))
        for name, threshold, cluster in labeled_clusters
    ]


@pytest.mark.parametrize("count", [2, 300])
def test_level_refit_matches_reference_implementation(spark, count):
    rng = Random(9)
    amounts = [round(rng.lognormvariate(12.5, 0.8), -3) + 1000 for _ in range(count)]
    accepted_df = inline_rows(spark, [(amount,) for amount in amounts], "amount double")
    assert_same_rows(refit_levels(accepted_df), compute_reference_refit(amounts))


def test_cancellation_risk_ranks_holdout_orders_and_is_calibrated(spark, large_tables):
    scores_df = models.cancellation_risk_model(spark, large_tables)
    labels_sql = f"""SELECT order_id, CASE status WHEN 'CANCELLED' THEN true WHEN 'PAID' THEN false END
                 FROM {sql.ACCEPTED} WHERE {LATER_ORDERS_FILTER}"""
    rows = collect_rows(scores_df)
    assert_same_rows(
        [row[:2] for row in rows], fetch_sql_rows(large_tables, labels_sql)
    )
    assert all(0 < risk < 1 for *_, risk in rows)

    cancelled, paid = (
        sorted(row[2] for row in rows if row[1] is label) for label in (True, False)
    )
    u_statistic = (
        sum(bisect_left(paid, risk) + bisect_right(paid, risk) for risk in cancelled)
        / 2
    )
    auc = u_statistic / (len(cancelled) * len(paid))
    assert auc >= 0.6
    assert mean(cancelled + paid) == pytest.approx(
        len(cancelled) / len(cancelled + paid), abs=0.05
    )
    assert cancellation.evaluate(scores_df)["auc"] == pytest.approx(auc, abs=0.001)


def test_province_model_meets_minimum_accuracy_on_holdout_orders(spark, large_tables):
    rows = collect_rows(models.missing_province_model(spark, large_tables))
    expected_sql = f"SELECT order_id, province FROM {sql.ACCEPTED} WHERE {LATER_ORDERS_FILTER} OR NOT province_ok"
    assert_same_rows(
        [row[:2] for row in rows], fetch_sql_rows(large_tables, expected_sql)
    )
    assert all(suggested and 0 <= confidence <= 1 for *_, suggested, confidence in rows)
    assert (
        mean(
            actual == suggested
            for _, actual, suggested, _ in rows
            if actual and actual.strip()
        )
        >= 0.55
    )


def test_predictions_have_no_target_leakage(spark, folder):
    training_orders = [
        order(n, status="paid" if n % 3 else "cancelled") for n in range(9)
    ]
    holdout_fields = {"order_date": "2024-11-01"}
    feed_df = make_feed_df(
        spark,
        *training_orders,
        order(20, **holdout_fields),
        order(21, status="cancelled", **holdout_fields),
        order(22, province="South", customer_id="C2", **holdout_fields),
    )
    job_args = (
        feed_df,
        make_customers_df(spark, "C1", "C2"),
        folder,
        models.LAST_QUARTER,
    )
    risks = dict(
        modelling.run_cancellation_job(*job_args)
        .predictions["order_id", "risk"]
        .collect()
    )
    assert risks[20] == risks[21]
    predictions_df = modelling.run_province_job(*job_args).predictions
    assert {row.suggested_province for row in predictions_df.collect()} == {"North"}


def test_forecast_outperforms_training_mean_baseline(spark, large_tables):
    forecasts_df = models.province_order_forecast(spark, large_tables)
    expected_sql = f"""
        WITH dated AS (SELECT * FROM {sql.ACCEPTED} WHERE province_ok),
        trained AS (
            SELECT province, count(*) / 338 AS baseline,
                   DATE '2024-12-04' + unnest(range(28))::INT AS order_day
            FROM dated WHERE order_date BETWEEN '2024-01-01' AND '2024-12-03' GROUP BY province)
        SELECT province, order_day, count(amount), baseline
        FROM trained LEFT JOIN dated USING (province, order_day) GROUP BY ALL"""
    assert_same_rows(
        forecasts_df.drop("forecast_orders"), fetch_sql_rows(large_tables, expected_sql)
    )
    errors = forecast.quality(forecasts_df)
    assert errors["forecast_error"] <= 0.8 * errors["baseline_error"]


def test_forecast_extrapolates_trend_and_weekly_seasonality_without_lookahead(spark):
    period = forecast.ForecastPeriod(
        date(2024, 1, 1), date(2024, 1, 1) + timedelta(days=139), horizon=14
    )

    def get_expected_count(day: int) -> int:
        return (100 + day) * (2 if day % 7 == 5 else 1)

    counts = {day: get_expected_count(day) for day in range(140)} | {
        60: 5_000,
        145: 9_999,
    }
    rows = [("North", *day_and_count) for day_and_count in counts.items()]
    daily_df = inline_rows(spark, rows, "province string, day int, orders bigint")
    predicted = [
        row[-1] for row in sorted(collect_rows(forecast.forecast(daily_df, period)))
    ]
    assert predicted == pytest.approx(
        [get_expected_count(day) for day in range(140, 154)], rel=0.02
    )


def test_rejects_period_too_short_for_weekday_factors():
    assert (
        forecast.ForecastPeriod(date(2024, 1, 1), date(2024, 1, 14)).training_days == 14
    )
    with pytest.raises(ValueError, match="at least 14 days"):
        forecast.ForecastPeriod(date(2024, 1, 1), date(2024, 1, 13))
