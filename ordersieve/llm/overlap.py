"""Prune shingle sets that cannot match a set in another cluster, without pairwise comparison.

Pages generated from one template collide in the same LSH buckets, even when each has too much
unique text to be a near-duplicate. Sets of sizes a and b with Jaccard similarity of t or more share
at least (a + b) * t / (1 + t) shingles, and a set can overlap with another cluster only on shingles
that occur in multiple clusters. Counting those gives its `reach`: an upper bound on the size of a
matching set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.tables import materialize_table
from ordersieve.operators.lookup import lookup_join


def _compute_overlap_bounds(
    shingle_sets: DataFrame, threshold: float, folder: str
) -> DataFrame:
    """Return `size` and `reach` per `node`, dropping nodes whose bound rules out every match."""
    exploded = shingle_sets.selectExpr(
        "node",
        "xxhash64(component) AS cluster",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        F.expr("min(cluster) < max(cluster) AS several")
    )
    shared_shingles = materialize_table(
        shingle_flags.filter("several").select("shingle"), folder
    )
    shared_counts = (
        lookup_join(exploded, shared_shingles, ["shingle"], "semi")
        .groupBy("node", "size")
        .count()
    )
    # Round up so that floating-point error cannot drop a pair exactly at the threshold.
    max_match_size = F.ceil(F.col("count") * (1 + threshold) / threshold) - F.col(
        "size"
    )
    bounds = shared_counts.select("node", "size", max_match_size.alias("reach"))
    return bounds.filter(F.col("reach") / F.col("size") >= threshold)


def filter_by_overlap_bound(
    members: DataFrame, shingle_sets: DataFrame, threshold: float, folder: str
) -> DataFrame:
    """Keep the `members` that could match another `component` in their merged group (`crowd`).

    `shingle_sets` has one row per member `node`, with its `component` and distinct `shingles`. The
    smaller set in a matching pair always has `reach >= size`; such sets are called anchors. A
    member is kept if its `reach` is at least the minimum anchor `size` in its group, and its `size`
    is at most the maximum anchor `reach`.
    """
    with_bounds = materialize_table(
        members.join(_compute_overlap_bounds(shingle_sets, threshold, folder), "node"),
        folder,
    )
    anchors = with_bounds.filter("reach >= size").groupBy("crowd")
    group_limits = anchors.agg(
        F.min("size").alias("smallest"), F.max("reach").alias("furthest")
    )
    with_limits = lookup_join(with_bounds, group_limits, ["crowd"], "inner")
    return with_limits.filter("reach >= smallest AND size <= furthest").select(
        members.columns
    )
