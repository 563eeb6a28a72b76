"""A word-level suffix tree built in task-sized partitions (after ERA; Mansour et al., VLDB 2011).

A suffix table stores each `suffix` as bytes, with one space after every word, and its occurrences:
a text `block` and the `starts` within it. Suffixes with a common prefix form a subtree. Prefixes
start at one word and are extended until every subtree is small, and each task then builds many
subtrees.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.tables import compute_num_groups, grouped_evenly, materialize_table
from ordersieve.operators.lookup import lookup_join

_SUBTREES_PER_GROUP = 4
_SUFFIX_BYTES_EXPR = "octet_length(suffix) + 4 * size(starts) + 64"


@dataclass
class InternalNode:
    """A node where suffixes branch after `depth` common words, with its direct child `leaves`."""

    depth: int
    leaves: list[int] = field(default_factory=list)


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length, in words, of the longest common prefix (LCP) of two suffixes."""
    size = min(len(first), len(second))
    mismatches = np.frombuffer(first, np.uint8, size) != np.frombuffer(
        second, np.uint8, size
    )
    return first.count(b" ", 0, mismatches.argmax() if mismatches.any() else size)


def iter_internal_nodes(suffixes: list[bytes]) -> Iterator[InternalNode]:
    """Build the compacted tree of the suffixes, yielding each internal node once it is complete.

    Suffixes are inserted in sorted order, so only nodes on the rightmost path are incomplete.
    """
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp_lengths = [
        common_prefix_length(suffixes[a], suffixes[b]) for a, b in pairwise(order)
    ]
    path = [InternalNode(0)]
    for leaf, next_lcp in zip(order, [*lcp_lengths, 0], strict=False):
        if next_lcp > path[-1].depth:
            path.append(InternalNode(next_lcp))
        path[-1].leaves.append(leaf)
        while path[-1].depth > next_lcp:
            yield path.pop()
            if path[-1].depth < next_lcp:
                path.append(InternalNode(next_lcp))
    yield path.pop()


def _find_deep_leaves(group: pa.Table, min_depth: int) -> pa.Table:
    """Return the occurrences whose parent node is at least `min_depth` deep, with that depth."""
    # A suffix that occurs several times is inserted twice, which makes its end an internal node.
    repeated_rows = np.flatnonzero(
        group["starts"].combine_chunks().value_lengths().to_numpy() > 1
    )
    leaf_to_row = np.concatenate([np.arange(len(group)), repeated_rows])
    depths = np.zeros(len(group), np.int32)
    for node in iter_internal_nodes(group["suffix"].take(leaf_to_row).to_pylist()):
        if node.depth >= min_depth:
            depths[leaf_to_row[node.leaves]] = node.depth
    occurrences = group.select(["block", "starts"]).append_column(
        "length", pa.array(depths)
    )
    return occurrences.filter(depths > 0)


def _compare_with_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each suffix's LCP `length` with its `pivot`, and its `prefix` of `length + 1` words."""
    for batch in batches:
        suffixes, pivots = batch["suffix"].to_pylist(), batch["pivot"].to_pylist()
        lengths = [
            common_prefix_length(*pair) for pair in zip(suffixes, pivots, strict=True)
        ]
        extended_prefixes = []
        for suffix, length in zip(suffixes, lengths, strict=True):
            *prefix_words, _ = suffix.split(b" ", length + 1)
            extended_prefixes.append(
                b" ".join(prefix_words) if len(prefix_words) > length else None
            )
        with_lengths = batch.drop_columns(["pivot"]).append_column(
            "length", pa.array(lengths, pa.int32())
        )
        yield with_lengths.append_column(
            "prefix", pa.array(extended_prefixes, pa.binary())
        )


def _split_oversized_subtrees(
    suffixes: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Split each oversized subtree along the path of its `pivot`, a randomly chosen suffix.

    Every other suffix gets a new prefix ending at the first word where it diverges from the pivot.
    A random pivot tends to follow the largest branch, so even a long common prefix takes only a few
    iterations. Returns the diverging suffixes and the repeats represented by nodes on the path.
    """
    pivot_pairs = suffixes.filter("leaf <> pivot.leaf").select(
        "leaf",
        "block",
        "starts",
        "suffix",
        F.col("pivot.leaf").alias("pivot_leaf"),
        F.expr("substring(pivot.suffix, 1, octet_length(suffix))").alias("pivot"),
    )
    schema = (
        pivot_pairs.drop("pivot")
        .schema.add("length", "integer")
        .add("prefix", "binary")
    )
    compared = materialize_table(
        pivot_pairs.mapInArrow(_compare_with_pivot, schema), folder
    )
    max_lengths = compared.groupBy(F.col("pivot_leaf").alias("leaf")).agg(
        F.max("length").alias("length")
    )
    pivots = suffixes.filter("leaf = pivot.leaf").join(max_lengths, "leaf", "left")

    word_count_expr = (
        "octet_length(suffix) - octet_length(replace(string(suffix), ' '))"
    )
    pivot_repeat_length = F.expr(
        f"if(size(starts) > 1, {word_count_expr}, length)"
    ).alias("length")
    path_repeats = compared.select("block", "starts", "length")
    path_repeats = path_repeats.union(
        pivots.select("block", "starts", pivot_repeat_length)
    )
    return (
        compared.filter("prefix IS NOT NULL").drop("pivot_leaf", "length"),
        path_repeats,
    )


def find_repeated_prefixes(
    suffixes: DataFrame, min_depth: int, group_bytes: int, folder: str
) -> DataFrame:
    """Return the `block`, `starts` and `length` of suffixes whose first `length` words repeat.

    Only lengths of at least `min_depth` are returned. A suffix may appear in several rows, one of
    which holds its longest repeat. Each task processes about `group_bytes` of suffixes at a time.
    Intermediate tables are written to `folder`, which must exist for as long as the result is used.
    """
    first_word = F.substring_index(F.col("suffix").cast("string"), " ", 1).cast(
        "binary"
    )
    keyed_suffixes = suffixes.withColumns(
        {"leaf": F.monotonically_increasing_id(), "prefix": first_word}
    )
    pending = materialize_table(keyed_suffixes, folder)
    small_subtrees = []
    repeats = []
    total_bytes = pending.selectExpr(f"sum({_SUFFIX_BYTES_EXPR})").first()[0] or 0
    while True:
        sampling_hash = F.xxhash64(F.lit(len(small_subtrees)), "leaf")
        subtree_sizes = pending.groupBy("prefix").agg(
            F.sum(F.expr(_SUFFIX_BYTES_EXPR)).alias("size"),
            F.min_by("leaf", sampling_hash).alias("leaf"),
        )
        oversized = materialize_table(
            subtree_sizes.filter(F.col("size") > group_bytes / _SUBTREES_PER_GROUP),
            folder,
        )
        if oversized.isEmpty():
            small_subtrees.append(pending)
            break
        small_subtrees.append(
            lookup_join(pending, oversized.select("prefix"), ["prefix"], "anti")
        )
        sampled = lookup_join(pending, oversized.select("leaf"), ["leaf"], "semi")
        pivots = materialize_table(
            sampled.select("prefix", F.struct("leaf", "suffix").alias("pivot")), folder
        )
        pending, path_repeats = _split_oversized_subtrees(
            lookup_join(pending, pivots, ["prefix"], "inner"), folder
        )
        repeats.append(path_repeats.filter(F.col("length") >= min_depth))

    num_groups = compute_num_groups(suffixes.sparkSession, total_bytes, group_bytes)
    grouped = reduce(DataFrame.unionByName, small_subtrees).selectExpr(
        f"int(pmod(xxhash64(prefix), {num_groups})) AS group",
        "block",
        "starts",
        "suffix",
    )
    subtree_repeats = grouped_evenly(grouped, "group", num_groups).applyInArrow(
        lambda group: _find_deep_leaves(group, min_depth),
        "block int, starts array<int>, length int",
    )
    return reduce(DataFrame.unionByName, repeats, subtree_repeats)
