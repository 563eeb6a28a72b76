"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from ordersieve.operators import skew
from ordersieve.operators.validation import get_failed_rows
from ordersieve.plans import messages, orders, rejections
from ordersieve.queries import current_orders, quality, reports, storage, topics
from ordersieve.sources.inputs import read_input
from ordersieve.sources.layered import LayeredTable
from tests.comparison import assert_same_rows
from tests.samples import make_customers_df, make_feed_df, order, get_executed_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (quality.clean_orders, 0),
        (quality.null_profile, 1),
        (quality.duplicate_order_ids, 1),
        (current_orders.latest_orders, 1),
        (storage.copy_row_diff, 1),
    ],
)
def test_query_has_no_unnecessary_shuffles(spark, small_tables, query, expected):
    assert count_shuffles(get_executed_plan(query(spark, small_tables))) == expected


def test_old_versions_are_dropped_before_the_shuffle(spark, small_tables):
    plan = get_executed_plan(current_orders.latest_orders(spark, small_tables))
    _, before_shuffle = plan.split("Exchange ")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def make_order_with_invalid_update(order_id: int | None) -> list[tuple]:
    return [
        order(order_id),
        order(order_id, amount="x", updated_at="2024-03-02 10:00:00"),
    ]


@pytest.mark.parametrize(("count", "tasks"), [(30, 6), (90, 18)])
def test_recoverable_orders_scales_shuffle_partitions_with_feed_size(
    spark, monkeypatch, count, tasks
):
    monkeypatch.setattr(skew, "ROWS_PER_SORT", 10)
    feed_df = make_feed_df(
        spark, *(row for i in range(count) for row in make_order_with_invalid_update(i))
    )
    recoverable_df = rejections.recoverable_orders(
        feed_df, make_customers_df(spark, "C1")
    )
    shuffle_match = re.search(
        r"hashpartitioning\(order_id#\w+, (\d+)\)(.*)",
        get_executed_plan(recoverable_df),
        re.S,
    )
    assert int(shuffle_match[1]) == tasks
    assert "Sort" not in shuffle_match[2]
    assert_same_rows(recoverable_df.select("order_id"), [(i,) for i in range(count)])


def test_recoverable_orders_splits_hot_keys_and_returns_one_row_per_order(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    rows = (
        make_order_with_invalid_update(None) + make_order_with_invalid_update(1)
    ) * 20 + make_order_with_invalid_update(2)
    recoverable_df = rejections.recoverable_orders(
        make_feed_df(spark, *rows), make_customers_df(spark, "C1")
    )
    assert re.search(r"hashpartitioning\(.*recency", get_executed_plan(recoverable_df))
    assert_same_rows(
        recoverable_df.select("order_id", "error_reason", "sound_amount"),
        [(order_id, "INVALID_AMOUNT", 100.0) for order_id in (None, 1, 2)],
    )


def test_province_report_broadcasts_only_if_allowed(
    spark, strained_spark, small_tables
):
    broadcast_plan = get_executed_plan(reports.province_report(spark, small_tables))
    salted_plan = get_executed_plan(
        reports.province_report(strained_spark, small_tables)
    )
    assert "BroadcastHashJoin" in broadcast_plan
    assert "Broadcast" not in salted_plan and "_salt" in salted_plan
    assert not re.search("Python|Cartesian|NestedLoop", broadcast_plan + salted_plan)


def test_topic_audits_prune_payload_and_avoid_full_partition_sort(spark, small_tables):
    for audit in (topics.topic_offset_gaps, topics.topic_lateness_profile):
        plan = get_executed_plan(audit(spark, small_tables))
        assert "msg_value" not in plan
        assert not re.search(r"\[kafka_partition#\d+\], \[kafka_offset#", plan)


def test_read_keys_broadcasts_small_key_set(spark, folder):
    table = LayeredTable(spark, folder, "id bigint", ["id"])
    table.replace(spark.range(10))
    overestimated_keys_df = spark.range(10**7).filter("id < 3")
    assert "BroadcastHashJoin" in get_executed_plan(
        table.read_keys(overestimated_keys_df)
    )


def test_each_field_and_payload_is_parsed_once(spark, small_tables):
    valid_df = orders.valid_rows(read_input(spark, small_tables, "order_feed"))
    assert get_executed_plan(valid_df).count("RLIKE") == len(["amount", "order_date"])
    rejected_df = get_failed_rows(
        messages.validate_messages(read_input(spark, small_tables, "order_topic"))
    )
    assert get_executed_plan(rejected_df).count("from_json") == 1
