"""Boundary tests comparing query results with hand-computed rows. All orders are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from ordersieve.queries.catalog import QUERIES
from ordersieve.sources.inputs import input_path
from tests.comparison import assert_same_rows
from tests.samples import (
    make_customers_df,
    make_feed_df,
    make_message,
    make_messages_df,
    order,
)

START = datetime(2024, 3, 1, 10)


def time_after_start(seconds: int) -> datetime:
    return START + timedelta(seconds=seconds)


def make_order_version(order_id, seconds: int, **overrides) -> tuple:
    return order(order_id, updated_at=str(time_after_start(seconds)), **overrides)


@pytest.fixture
def run(spark, folder):
    def run_query(name, feed=(), customers=("C1", "C2"), topic=()):
        make_feed_df(spark, *feed).write.parquet(input_path(folder, "order_feed"))
        make_customers_df(spark, *customers).write.parquet(
            input_path(folder, "customer_feed")
        )
        make_messages_df(spark, *topic).write.parquet(input_path(folder, "order_topic"))
        return QUERIES[name](spark, folder)

    return run_query


def test_alert_requires_more_than_twice_the_trailing_28_day_error_rate(run):
    def make_daily_orders(
        day: str, valid_count: int, invalid_count: int
    ) -> list[tuple]:
        timestamp = f"{day} 23:59:59"
        invalid_order = order(1, updated_at=timestamp, amount="0", province=" ")
        return [order(1, updated_at=timestamp)] * valid_count + [
            invalid_order
        ] * invalid_count

    feed = make_daily_orders("2024-01-01", 2, 1) + make_daily_orders("2024-01-29", 1, 2)
    feed += make_daily_orders("2024-02-27", 2, 1) + make_daily_orders(
        "2024-02-28", 1, 3
    )
    assert_same_rows(
        run("daily_quality_alerts", feed),
        [
            (date(2024, 1, 1), 3, 1, 0, 1, 1, 1 / 3, None, False),
            (date(2024, 1, 29), 3, 2, 0, 2, 2, 2 / 3, 1 / 3, False),
            (date(2024, 2, 27), 3, 1, 0, 1, 1, 1 / 3, None, False),
            (date(2024, 2, 28), 4, 3, 0, 3, 3, 3 / 4, 1 / 3, True),
        ],
    )


def test_snapshot_cutoff_is_the_last_second_of_the_month_inclusive(run):
    feed = [
        order(1, updated_at="2024-10-31 23:59:59"),
        order(1, updated_at="2024-11-01 00:00:00", amount="70", status="cancelled"),
        order(1, updated_at="2024-12-31 23:59:59", amount="x"),
        order(2, updated_at="2025-01-01 00:00:00"),
        order(3, updated_at="soon"),
    ]
    assert_same_rows(
        run("month_end_report_snapshots", feed),
        [
            ("2024-10", "North", 1, 1, 100.0, 100.0, 1, 0),
            ("2024-11", "North", 1, 1, 70.0, 70.0, 0, 1),
        ],
    )


def test_status_transitions_pair_consecutive_distinct_timestamps(run):
    feed = [
        make_order_version(1, 30),
        make_order_version(1, 30, status="cancelled"),
        make_order_version(1, 0, status=" Pending"),
    ]
    feed += [
        make_order_version(2, 0, status="pending"),
        make_order_version(2, 10),
        make_order_version(2, 11, status=None),
    ]
    feed += [
        make_order_version(3, 0),
        make_order_version(3, 0),
        make_order_version(None, 0),
        make_order_version(None, 5),
    ]
    assert_same_rows(
        run("status_transitions", feed),
        [("PENDING", "PAID", 2, 2, 20.0, 30), ("PAID", "OTHER", 1, 1, 1.0, 1)],
    )


def test_flags_suspected_duplicate_orders_within_600_seconds(run):
    feed = [
        make_order_version(1, 0),
        make_order_version(2, 600, amount="1e2"),
        make_order_version(3, 1201),
        make_order_version(4, 1201),
    ]
    feed += [
        make_order_version(5, 1, customer_id="C2"),
        make_order_version(6, 2, province="north"),
        make_order_version(None, 3),
    ]
    assert_same_rows(
        run("suspected_double_orders", feed),
        [(2, 1, "C1", 100.0, 600), (4, 3, "C1", 100.0, 0)],
    )


def test_subtotals_distinguish_null_values_from_ungrouped_columns(run):
    feed = [
        order(1, amount="500000", province=None),
        order(2, amount="499999", status="cancelled"),
    ]
    high = (1, 1, 500000.0, 500000.0, 1, 0)
    medium = (1, 1, 499999.0, 499999.0, 0, 1)
    totals = (2, 1, 999999.0, 499999.5, 1, 1)
    customer_type = "Individual"
    expected = [
        ("ALL", None, None, None, *totals),
        ("customer_type", None, customer_type, None, *totals),
    ]
    for province, level, measures in (
        (None, "HIGH", high),
        ("North", "MEDIUM", medium),
    ):
        expected += [
            ("province", province, None, None, *measures),
            ("order_level", None, None, level, *measures),
            ("province,customer_type", province, customer_type, None, *measures),
            ("province,order_level", province, None, level, *measures),
            ("customer_type,order_level", None, customer_type, level, *measures),
            (
                "province,customer_type,order_level",
                province,
                customer_type,
                level,
                *measures,
            ),
        ]
    assert_same_rows(run("report_subtotals", feed), expected)


def test_version_is_reported_missing_from_topic_only_within_topic_time_range(run):
    feed = [
        make_order_version(1, 5),
        make_order_version(2, 5),
        make_order_version(2, 5, amount="7"),
    ]
    feed += [make_order_version(3, seconds) for seconds in (-1, 0, 60, 61)]
    topic = [
        make_message(0, make_order_version("01", 5, amount="1e2")),
        make_message(1, make_order_version(2, 5, amount="x")),
    ]
    topic.append(
        make_message(2, make_order_version(4, 999), sent_at=time_after_start(60))
    )
    assert_same_rows(
        run("topic_feed_reconcile", feed, topic=topic),
        [
            (2, time_after_start(5), "AMOUNT_DIFFERS", 2, 1, 100.0, None),
            (3, time_after_start(0), "NOT_IN_TOPIC", 1, 0, 100.0, None),
            (3, time_after_start(60), "NOT_IN_TOPIC", 1, 0, 100.0, None),
            (4, time_after_start(999), "NOT_IN_FEED", 0, 1, None, 100.0),
        ],
    )


def test_payment_is_on_time_up_to_86400_seconds(run):
    events = [make_order_version(n, 0, status="pending") for n in range(1, 6)]
    events += [
        make_order_version(1, 86_400),
        make_order_version(2, 86_401),
        make_order_version(3, -5),
        make_order_version(6, 0),
    ]
    events += [
        make_order_version(4, 9, status="cancelled"),
        make_order_version(5, 9, amount="-1"),
    ]
    assert_same_rows(
        run(
            "stream_payment_wait",
            topic=[make_message(*indexed_event) for indexed_event in enumerate(events)],
        ),
        [
            (1, START, time_after_start(86_400), 86_400, "ON_TIME"),
            (2, START, time_after_start(86_401), 86_401, "LATE"),
            (3, START, time_after_start(-5), -5, "ON_TIME"),
            (4, START, None, None, "CANCELLED"),
            (5, START, None, None, "OPEN"),
        ],
    )


def test_order_is_recoverable_from_its_latest_valid_version(run):
    feed = [
        make_order_version(1, 0, amount="5"),
        make_order_version(1, 1, amount="6"),
        make_order_version(1, 2, customer_id="C9"),
    ]
    feed += [
        make_order_version(2, 0, amount="x"),
        make_order_version(2, 1),
        make_order_version(3, 0, amount="x"),
    ]
    assert_same_rows(
        run("recoverable_orders", feed),
        [
            (
                1,
                "CUSTOMER_NOT_FOUND",
                time_after_start(2),
                time_after_start(1),
                "C1",
                6.0,
                "2024-03-01",
            )
        ],
    )


def test_customer_id_matching_strips_leading_zeros_from_first_digit_sequence_only(run):
    order_customer_ids = [
        " c42 ",
        " c42 ",
        "C0042",
        "C420",
        "c7",
        "C00",
        "C",
        "A1-02",
        None,
    ]
    known_customer_ids = ("C0042", "C0042", "C07", "C007", "C0", "A01-2")
    assert_same_rows(
        run(
            "unknown_customer_matches",
            [order(1, customer_id=c) for c in order_customer_ids],
            known_customer_ids,
        ),
        [
            (" c42 ", 2, 1, "C0042"),
            ("C420", 1, 0, None),
            ("c7", 1, 2, None),
            ("C00", 1, 1, "C0"),
            ("C", 1, 1, "C0"),
            ("A1-02", 1, 0, None),
        ],
    )
