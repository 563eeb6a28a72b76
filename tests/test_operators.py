"""Tests for the DataFrame operators against brute-force reference results."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from ordersieve.operators import lookup as lookups
from ordersieve.operators import sequence
from ordersieve.operators.barrier import add_pushdown_barrier, filter_without_pushdown
from ordersieve.operators.companions import (
    get_combination_bitmaps,
    count_companions,
    build_member_index,
)
from ordersieve.operators.compare import checksum, row_diff
from ordersieve.operators.components import connected_components
from ordersieve.operators.lookup import join_null_safe, lookup_join, measure_bytes
from ordersieve.operators.quantiles import exact_quantiles
from ordersieve.operators.ranking import most_frequent, top_with_total
from ordersieve.operators.skew import route_by_key_size, estimate_splits_per_key
from ordersieve.operators.validation import (
    Rule,
    get_failed_rows,
    filter_by_rules,
    get_passed_rows,
    validate,
)
from ordersieve.sources.inputs import inline_rows
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 300_000, numPartitions=8).select("id", key.alias("key"))


def test_validation_lists_all_failed_rules_and_treats_null_as_failure(spark):
    rules = [Rule("SMALL", "n > 1"), Rule("ODD", "n % 2 = 0")]
    df = inline_rows(spark, [(1,), (2,), (3,), (None,)], "n int")
    validated_df = validate(df, rules)
    assert_same_rows(
        get_failed_rows(validated_df),
        [(1, "SMALL,ODD"), (3, "ODD"), (None, "SMALL,ODD")],
    )
    assert (
        collect_rows(get_passed_rows(validated_df))
        == collect_rows(filter_by_rules(df, rules))
        == [(2,)]
    )
    assert (
        get_passed_rows(validate(df, [])).count()
        == filter_by_rules(df, []).count()
        == 4
    )


def test_pushdown_barriers_filter_without_duplicating_expression(spark):
    df = spark.range(4).select(F.factorial(F.nullif("id", F.lit(0))).alias("n"))
    condition = (F.col("n") > 1) & (F.col("n") < 6)
    for filtered_df in (
        filter_without_pushdown(df, condition),
        add_pushdown_barrier(df, "n").filter(condition),
    ):
        assert collect_rows(filtered_df) == [(2,)]
        assert get_executed_plan(filtered_df).count("factorial") == 1
    assert_same_rows(add_pushdown_barrier(df, "n"), collect_rows(df))


def test_measure_bytes_includes_string_contents(spark):
    df = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert 10_000 < measure_bytes(df) < 11_000
    assert measure_bytes(df.select(F.array("text").alias("texts"))) > 10_000
    assert measure_bytes(df.limit(0)) == 0


def test_only_hot_keys_are_split(skewed):
    hot_df = skewed.filter(estimate_splits_per_key(skewed, ["key"]) > 1)
    assert set(collect_rows(hot_df.select("key").distinct())) == {(0,), (None,)}
    assert estimate_splits_per_key(skewed, ["id"]) is None


def test_each_key_is_routed_to_exactly_one_plan(skewed):
    def tag_with_plan(plan: str):
        return lambda df: df.select(F.lit(plan).alias("plan"))

    routed_df = route_by_key_size(
        skewed, ["key"], tag_with_plan("ordinary"), tag_with_plan("hot")
    )
    assert dict(routed_df.groupBy("plan").count().collect()) == {
        "ordinary": 100_000,
        "hot": 200_000,
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_is_salted_and_matches_plain_join(
    spark, skewed, how, monkeypatch
):
    monkeypatch.setattr(lookups, "IN_MEMORY_LIMIT_BYTES", 10)
    lookup_df = inline_rows(
        spark, [(0, "a"), (0, "b"), (4, "c"), (None, "d")], "key long, tag string"
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], how, repeated_keys=True)
    assert "_salt" in get_executed_plan(salted_df)
    assert row_diff(salted_df, skewed.join(lookup_df, "key", how)).isEmpty()


@pytest.mark.parametrize(
    ("megabytes", "repeated_keys", "join"),
    [
        (60, True, "BroadcastHashJoin"),
        (200, False, "ShuffledHashJoin"),
        (200, True, "SortMergeJoin"),
        (2_000, False, "SortMergeJoin"),
    ],
)
def test_lookup_join_selects_strategy_that_fits_in_memory(
    spark, skewed, megabytes, repeated_keys, join
):
    lookup_df = spark.range(10**9).toDF("key")
    size_bytes = megabytes << 20
    joined_df = lookup_join(
        skewed, lookup_df, ["key"], table_bytes=size_bytes, repeated_keys=repeated_keys
    )
    assert join in get_executed_plan(joined_df)


def test_null_safe_join_matches_null_keys(spark):
    left_df = inline_rows(spark, [(None, 1), ("a", 2)], "key string, x int")
    right_df = inline_rows(spark, [(None, 3), ("b", 4)], "key string, y int")
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert_same_rows(joined_df, [(None, 1, 3), ("a", 2, None), ("b", None, 4)])


@pytest.mark.parametrize("block_size", [None, 1, 16])
def test_window_steps_are_correct_across_block_boundaries(spark, block_size):
    rng, rows, expected = Random(4), [], []
    for key, count in (("long", 200), (None, 30), ("single", 1)):
        positions = sorted(rng.sample(range(-300, 300), count))
        values = [rng.randrange(-50, 50) for _ in positions]
        key_rows = [(key, *pair) for pair in zip(positions, values)]
        lag_and_lead = [None, *values], [*values[1:], None]
        window_results = zip(*lag_and_lead, accumulate(values), accumulate(values, max))
        rows += key_rows
        expected += [(*row, *result) for row, result in zip(key_rows, window_results)]
    result_df = sequence.apply_window_steps(
        inline_rows(
            spark, rng.sample(rows, len(rows)), "key string, place int, value int"
        ),
        ["key"],
        ["place"],
        F.floor(F.col("place") / block_size) if block_size else None,
        before=sequence.lag_step("value"),
        after=sequence.lead_step("value"),
        total=sequence.running_sum("value"),
        peak=sequence.running_max("value"),
    )
    assert_same_rows(result_df, expected)


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = Random(5)
    groups = {
        "spread": [rng.lognormvariate(0, 5) for _ in range(999)],
        "repeats": rng.choices((1.0, 2.0, 2.0000001), k=400),
        None: [0.5],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    probabilities = {"low": 0.25, "high": 0.75}
    df = inline_rows(spark, rows, "key string, value double")
    quantiles_df = exact_quantiles(df, ["key"], "value", probabilities)
    expected = {
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in probabilities.values()
            ),
        )
        for key, values in groups.items()
    }
    assert set(collect_rows(quantiles_df)) == expected


def test_top_rows_include_group_total(spark):
    df = inline_rows(
        spark, [("a", 1), ("a", 5), ("a", 3), (None, 2)], "key string, n int"
    )
    top_df = top_with_total(df, ["key"], [F.desc("n")], 2, "n")
    assert_same_rows(top_df, [("a", 5, 1, 9), ("a", 3, 2, 9), (None, 2, 1, 2)])


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = inline_rows(
        spark, [(None, 9), ("c", 2), ("b", 2), ("a", 1)], "value string, n int"
    )
    assert counts_df.agg(most_frequent(F.col("value"), "n")).first()[0] == "b"


@pytest.mark.parametrize("screen_by", [None, "n"])
def test_row_diff_counts_duplicates_in_both_directions(spark, screen_by):
    rng = Random(6)
    source_rows, copy_rows = (
        [(rng.choice((None, 1, 2)), rng.choice((None, "", "a"))) for _ in range(30)]
        for _ in range(2)
    )
    source_rows += [(3, "intact"), (4, "lost"), (5, "changed"), (6, "tripled")]
    copy_rows += [(3, "intact"), (5, "Changed"), *[(6, "tripled")] * 3]
    diff_by_side = {
        "SOURCE_ONLY": Counter(source_rows) - Counter(copy_rows),
        "COPY_ONLY": Counter(copy_rows) - Counter(source_rows),
    }
    dfs = (
        inline_rows(spark, rows, "n int, text string")
        for rows in (source_rows, copy_rows)
    )
    expected = [
        (*row, side, n)
        for side, counts in diff_by_side.items()
        for row, n in counts.items()
    ]
    assert_same_rows(row_diff(*dfs, screen_by), expected)


def test_checksum_ignores_row_order_but_detects_duplicates_and_swapped_values(spark):
    def compute_checksum(*rows: tuple):
        return (
            inline_rows(spark, rows, "a string, b string")
            .agg(checksum(["a", "b"]))
            .first()[0]
        )

    row_a, row_b = ("x", None), ("y", "z")
    assert compute_checksum(row_a, row_b) == compute_checksum(row_b, row_a)
    assert (
        len(
            {
                compute_checksum(row_a),
                compute_checksum((None, "x")),
                compute_checksum(row_a, row_b, row_b),
            }
        )
        == 3
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark, folder):
    groups = [range(0, 600), range(1000, 1200), range(2000, 2003), range(3000, 3002)]
    chain, star, cycle, pair = groups
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
        *[tuple(pair)] * 3,
        (9999, 9999),
    ]
    components_df = connected_components(
        inline_rows(spark, edges, "node int, other int"), folder
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(collect_rows(components_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [list(group) for group in groups]


def test_companion_counts_match_brute_force(spark, folder):
    rng = Random(7)
    groups = [
        range(300),
        range(200, 450),
        *(rng.sample(range(600), 3) for _ in range(150)),
    ]
    neighbors_by_member = defaultdict(set)
    for group in groups:
        for member in group:
            neighbors_by_member[member].update(group)
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    counts_df = count_companions(
        inline_rows(spark, memberships, "`group` bigint, member int"), folder
    )
    assert_same_rows(
        counts_df,
        [
            (member, len(neighbors) - 1)
            for member, neighbors in neighbors_by_member.items()
        ],
    )


def generate_overlapping_groups(num_members: int) -> list[tuple[int, int]]:
    rng = Random(num_members)
    return [
        (group, member)
        for member in range(num_members)
        for group in rng.sample(range(60), 6)
    ]


def test_companion_counts_with_many_large_overlapping_groups(strained_spark, folder):
    memberships = generate_overlapping_groups(400) + [
        (100 + n // 2, n * 7 % 450) for n in range(400)
    ]
    members_by_group = defaultdict(set)
    neighbors_by_member = defaultdict(set)
    for group, member in memberships:
        members_by_group[group].add(member)
    for group, member in memberships:
        neighbors_by_member[member] |= members_by_group[group]
    memberships_df = inline_rows(
        strained_spark, memberships, "`group` bigint, member int"
    )
    expected = [
        (member, len(neighbors) - 1)
        for member, neighbors in neighbors_by_member.items()
    ]
    assert_same_rows(count_companions(memberships_df, folder), expected)


def test_bitmap_row_count_scales_linearly_with_member_count(spark, folder):
    def count_bitmap_rows(num_members: int) -> int:
        large_groups_df = inline_rows(
            spark,
            generate_overlapping_groups(num_members),
            "`group` bigint, member int",
        )
        return get_combination_bitmaps(
            large_groups_df, build_member_index(large_groups_df, folder), folder
        ).count()

    assert count_bitmap_rows(2_000) < 2.1 * count_bitmap_rows(1_000)


def test_companions_in_huge_group_are_counted_without_enumerating_pairs(spark, folder):
    size = 100_000
    huge_group_df = spark.range(size).selectExpr("-1L AS `group`", "id AS member")
    overlapping_pair_df = spark.range(size - 1, size + 1).selectExpr(
        "0L AS `group`", "id AS member"
    )
    histogram_df = (
        count_companions(huge_group_df.union(overlapping_pair_df), folder)
        .groupBy("companions")
        .count()
    )
    assert dict(histogram_df.collect()) == {size - 1: size - 1, size: 1, 1: 1}
