"""Exact counts of the distinct other members that share a group with each member.

Pairs are enumerated for small groups only. Large groups are encoded as member bitmaps, and each
bitmap union is counted once for all members that belong to the same set of large groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.compare import checksum
from ordersieve.operators.lookup import lookup_join
from ordersieve.sources.scratch import materialize

# Largest group to self-join, which caps the pairs generated per membership row.
SMALL_GROUP_THRESHOLD = 16


def _build_group_bitmaps(
    large_memberships: DataFrame, member_index: DataFrame
) -> DataFrame:
    """Build a member bitmap (`bits`) for each group and `bucket` of 32,768 member numbers."""
    indexed = lookup_join(
        large_memberships, member_index.select("member", "number"), ["member"], "inner"
    )
    per_bucket = indexed.groupBy(
        "group", F.bitmap_bucket_number("number").alias("bucket")
    )
    return per_bucket.agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    )


def get_combination_bitmaps(
    large_memberships: DataFrame, member_index: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the group bitmaps for each distinct `combination` of large groups."""
    representatives = member_index.groupBy("combination").agg(
        F.min("member").alias("member")
    )
    groups = lookup_join(large_memberships, representatives, ["member"], "inner")
    bitmaps = materialize(
        _build_group_bitmaps(large_memberships, member_index), scratch_dir
    )
    return lookup_join(groups, bitmaps, ["group"], "inner", repeated_keys=True)


def build_member_index(large_memberships: DataFrame, scratch_dir: str) -> DataFrame:
    """Assign each member a unique `number`, a count of large `groups` and a `combination` hash."""
    digest = F.struct(
        checksum(["group"]).alias("a"), checksum(["group", "group"]).alias("b")
    )
    members = large_memberships.groupBy("member").agg(
        F.count("*").alias("groups"), digest.alias("combination")
    )
    return materialize(
        members.withColumn("number", F.monotonically_increasing_id() + 1), scratch_dir
    )


def _count_large_group_companions(
    large_memberships: DataFrame, member_index: DataFrame, scratch_dir: str
) -> DataFrame:
    per_bucket = get_combination_bitmaps(
        large_memberships, member_index, scratch_dir
    ).groupBy("combination", "bucket")
    bucket_counts = per_bucket.agg(
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("count")
    )
    totals = materialize(
        bucket_counts.groupBy("combination").agg((F.sum("count") - 1).alias("count")),
        scratch_dir,
    )
    return lookup_join(member_index, totals, ["combination"], "inner").select(
        "member", "count"
    )


def _exclude_large_group_pairs(
    pairs: DataFrame, large_memberships: DataFrame, member_index: DataFrame
) -> DataFrame:
    """Drop pairs that share a large group, probing from the member with fewer large groups."""
    with_counts = pairs
    for side in ("member", "other"):
        counts = member_index.selectExpr(
            f"member AS {side}", f"struct(groups, member) AS {side}_end"
        )
        with_counts = lookup_join(with_counts, counts, [side], "inner")
    probe_pairs = with_counts.selectExpr(
        "least(member_end, other_end).member AS member",
        "greatest(member_end, other_end).member AS other",
    )
    candidates = lookup_join(
        probe_pairs, large_memberships, ["member"], "inner", repeated_keys=True
    )
    shared = lookup_join(
        candidates,
        large_memberships.selectExpr("group", "member other"),
        ["group", "other"],
        "semi",
    )
    excluded_pairs = shared.selectExpr(
        "least(member, other) member", "greatest(member, other) other"
    )
    return pairs.join(excluded_pairs, ["member", "other"], "anti")


def count_companions(memberships: DataFrame, scratch_dir: str) -> DataFrame:
    """Count the other members (`companions`) that share a group with each `member`.

    `memberships` must hold distinct (group, member) rows. Members with no companions are omitted.
    Intermediate tables are written to the shared `scratch_dir`, which must outlive the result.
    """
    group_sizes = memberships.groupBy("group").count()
    large_groups = materialize(
        group_sizes.filter(F.col("count") > SMALL_GROUP_THRESHOLD).select("group"),
        scratch_dir,
    )
    small_memberships = lookup_join(memberships, large_groups, ["group"], "anti")
    pairs = small_memberships.join(
        small_memberships.withColumnRenamed("member", "other"), "group"
    )
    pairs = pairs.filter("member < other").select("member", "other").distinct()

    def explode_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr(
            "explode(array(member, other)) AS member", "1L AS count"
        )

    if large_groups.isEmpty():
        counts = explode_pairs(pairs)
    else:
        large_memberships = materialize(
            lookup_join(memberships, large_groups, ["group"], "semi"), scratch_dir
        )
        member_index = build_member_index(large_memberships, scratch_dir)
        small_only_pairs = _exclude_large_group_pairs(
            materialize(pairs, scratch_dir), large_memberships, member_index
        )
        counts = explode_pairs(small_only_pairs).union(
            _count_large_group_companions(large_memberships, member_index, scratch_dir)
        )
    return counts.groupBy("member").agg(F.sum("count").alias("companions"))
