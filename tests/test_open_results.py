"""Test queries that have no full SQL equivalent against exact values and error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ordersieve.plans import orders, profiles, rejections, synthetic
from ordersieve.plans.estimates import customer_sketch
from ordersieve.queries import (
    current_orders,
    deliveries,
    estimates,
    sql,
    storage,
    streams,
    topics,
)
from ordersieve.schemas import LEGACY_ORDER_COLUMNS
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows


def within_sketch_error(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_customer_reach_is_close_to_the_exact_counts(spark, large_tables):
    monthly_rows = fetch_sql_rows(
        large_tables,
        f"""SELECT province, order_date[1:7] AS month, count(*), list(customer_id)
            FROM {sql.ACCEPTED} GROUP BY ALL ORDER BY month""",
    )
    cumulative_customers = defaultdict(set)
    expected = {}
    for province, month, order_count, customer_ids in monthly_rows:
        customers = set(customer_ids) - {None}
        cumulative_customers[province] |= customers
        counts = (len(customers), len(cumulative_customers[province]))
        expected[province, month] = (order_count, *map(within_sketch_error, counts))
    actual = collect_rows(estimates.approx_customer_reach(spark, large_tables))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    ids_df = spark.range(1_000_000).select(
        F.format_string("C%09d", "id").alias("customer_id")
    )
    sketch = customer_sketch()
    size, estimate = ids_df.agg(F.length(sketch), F.hll_sketch_estimate(sketch)).first()
    assert size < 20_000 and estimate == within_sketch_error(1_000_000)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, large_tables):
    amounts_sql = f"SELECT province, list(amount) FROM {sql.ACCEPTED} GROUP BY ALL"
    amounts = dict(fetch_sql_rows(large_tables, amounts_sql))
    actual = collect_rows(estimates.approx_amount_quantiles(spark, large_tables))
    assert {row[0]: row[1] for row in actual} == {
        name: len(values) for name, values in amounts.items()
    }
    for province, count, *quantiles in actual:
        sorted_amounts = sorted(amounts[province])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in sorted_amounts
            assert (
                bisect_left(sorted_amounts, quantile) <= (probability + 0.005) * count
            )
            assert (
                bisect_right(sorted_amounts, quantile) >= (probability - 0.005) * count
            )


def test_streaming_report_approximates_only_customer_counts(spark, large_tables):
    exact_rows = fetch_sql_rows(large_tables, streams.MESSAGE_REPORT_SQL)
    expected = {
        province: (
            order_count,
            within_sketch_error(customer_count),
            *map(pytest.approx, measures),
        )
        for province, order_count, customer_count, *measures in exact_rows
    }
    actual = collect_rows(streams.stream_report_approx(spark, large_tables))
    assert {row[0]: row[1:] for row in actual} == expected


def test_audit_sample_draws_up_to_50_rows_per_stratum(spark, small_tables):
    reasons = dict(
        fetch_sql_rows(
            small_tables, f"SELECT order_id, error_reason FROM {sql.VALIDATED}"
        )
    )
    stratum_sizes = Counter(reasons.values())
    sample = collect_rows(current_orders.audit_sample(spark, small_tables))
    assert len({row[0] for row in sample}) == len(sample)
    assert Counter(row[1] for row in sample) == {
        name: min(n, 50) for name, n in stratum_sizes.items()
    }
    for order_id, reason, size, weight in sample:
        assert (reason, size, weight) == (
            reasons[order_id],
            stratum_sizes[reason],
            size / min(size, 50),
        )


def test_audit_sample_is_uniform_and_depends_only_on_seed(spark):
    validated_df = spark.range(10_000).selectExpr(
        "id AS order_id", "'' AS error_reason"
    )

    def sample_order_ids(df, seed: int) -> set[int]:
        return {row[0] for row in collect_rows(rejections.audit_sample(df, 500, seed))}

    sample = sample_order_ids(validated_df, seed=1)
    assert (
        sample
        == sample_order_ids(validated_df.repartition(5), seed=1)
        != sample_order_ids(validated_df, seed=2)
    )
    bucket_counts = Counter(order_id // 2_000 for order_id in sample)
    assert all(70 < bucket_counts[bucket] < 130 for bucket in range(5))


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_stored_schema_report_lists_the_declared_columns(spark, request, tables):
    folder = request.getfixturevalue(tables)
    types = {"order_id": "bigint", "amount": "double"}
    expected = []
    for table in ("valid_orders", "valid_orders_partitioned", "invalid_orders"):
        is_valid = table != "invalid_orders"
        columns = (
            LEGACY_ORDER_COLUMNS
            if is_valid
            else (*LEGACY_ORDER_COLUMNS, "error_reason")
        )
        rows_sql = f"SELECT *, '' AS error_reason FROM {sql.ARCHIVE} WHERE ({sql.VALID}) = {is_valid}"
        for name in columns:
            [(non_null_count,)] = fetch_sql_rows(
                folder, f"SELECT count({name}) FROM ({rows_sql})"
            )
            expected.append((table, name, types.get(name, "string"), non_null_count))
    assert_same_rows(
        storage.stored_schema_report(spark, folder).drop("column_position"), expected
    )


def test_storage_layout_accounts_for_every_valid_row(spark, odd_tables):
    counts_sql = f"""
        SELECT if(grouping(province) = 1, 'valid_orders', 'valid_orders_partitioned'), province,
               count(*) FROM {sql.FEED} WHERE {sql.VALID} GROUP BY ROLLUP (province)"""
    layout = collect_rows(storage.storage_layout_report(spark, odd_tables))
    assert_same_rows(
        [row[:3] for row in layout], fetch_sql_rows(odd_tables, counts_sql)
    )
    assert all(
        1 <= file_count <= row_count and size > 0
        for *_, row_count, file_count, size in layout
    )


def test_compaction_keeps_every_message_in_one_file_per_province(spark, odd_tables):
    totals_sql = f"""
        SELECT province, count(*), count(*), sum(amount) FROM {sql.VALID_MESSAGES} GROUP BY ALL"""
    compacted = collect_rows(storage.compact_small_files(spark, odd_tables))
    assert_same_rows(
        [row[:4] for row in compacted], fetch_sql_rows(odd_tables, totals_sql)
    )
    assert max(files_before for *_, files_before, _ in compacted) > 1
    assert {files_after for *_, files_after in compacted} == {1}


def test_published_messages_decode_to_two_copies_of_the_feed(spark, odd_tables):
    feed_rows = fetch_sql_rows(odd_tables, deliveries.RAW_FEED_SQL)
    string_rows = [
        tuple("" if value is None else str(value) for value in row) for row in feed_rows
    ]
    messages = sorted(collect_rows(topics.publish_orders_job(spark, odd_tables)))
    assert_same_rows(
        [row[2:-1] for row in messages], [(row[0], *row) for row in string_rows] * 2
    )
    assert all(
        row[-1].endswith("+00:00") and datetime.fromisoformat(row[-1])
        for row in messages
    )
    assert len({row[-1] for row in messages}) > len(messages) / 2
    for partition in range(3):
        partition_rows = [row for row in messages if row[0] == partition]
        assert [row[1] for row in partition_rows] == list(range(len(partition_rows)))
        assert [row[2:-1] for row in partition_rows] == [
            row[2:-1] for row in partition_rows[: len(partition_rows) // 2]
        ] * 2


def test_drift_detection_flags_only_the_corrupted_delivery(spark):
    customers_df = synthetic.make_customers(spark, 2_000)
    baseline_df, normal_df = (
        synthetic.make_dirty_feed(customers_df, seed=seed) for seed in (1, 2)
    )
    corrupted_df = normal_df.withColumn(
        "province", F.replace("province", F.lit("West"), F.lit("W."))
    )
    for delivery_df, expected in (
        (normal_df, set()),
        (corrupted_df, {("West",), ("W.",)}),
    ):
        drifted_df = profiles.delivery_drift(baseline_df, delivery_df).filter("drifted")
        assert set(collect_rows(drifted_df.select("value"))) == expected


def test_generated_feed_depends_only_on_seed(spark):
    customers_df = synthetic.make_customers(spark, 200)
    feed_rows = collect_rows(synthetic.make_dirty_feed(customers_df, 3, seed=1))
    assert_same_rows(
        synthetic.make_dirty_feed(customers_df.repartition(3), 3, seed=1), feed_rows
    )
    assert not set(feed_rows) & set(
        collect_rows(synthetic.make_dirty_feed(customers_df, 3, seed=2))
    )
    assert len({row[0] for row in feed_rows}) == 600 < len(feed_rows)


def test_validation_detects_exactly_the_injected_faults(spark):
    customers_df = synthetic.make_customers(spark, 500)
    validated_df = orders.validate_report_rows(
        synthetic.make_dirty_feed(customers_df, 4), customers_df
    )
    outcome_counts = Counter(
        collect_rows(
            validated_df.select("planted_fault", "error_reason", F.isnull("province"))
        )
    )
    assert set(outcome_counts) == {
        (None, "", False),
        ("TEXT_AMOUNT", "INVALID_AMOUNT", False),
        ("NON_POSITIVE_AMOUNT", "INVALID_AMOUNT", False),
        ("MISSING_AMOUNT", "INVALID_AMOUNT", False),
        ("BAD_DATE", "INVALID_DATE", False),
        ("MISSING_PROVINCE", "", True),
        ("UNKNOWN_CUSTOMER", "CUSTOMER_NOT_FOUND", False),
    }
    assert outcome_counts[None, "", False] / outcome_counts.total() == pytest.approx(
        7 / 8, abs=0.03
    )
