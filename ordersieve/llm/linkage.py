"""Single-linkage clustering within candidate groups of any size, without materializing pairs.

Each task compares the members of a tile, skips pairs that are already connected, and emits only a
spanning forest. A small group fits in one tile. A large group is first linked in random overlapping
chunks, which connects a cluster of near-duplicates in linear time. Outliers (nodes outside the
group's largest cluster) are then compared with every member, so no edge is missed. If there are
many outliers, members that provably have no further edges are pruned first.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm import arrays
from ordersieve.llm.bloom import build_bloom_predicate
from ordersieve.llm.tables import compute_num_groups, materialize_table
from ordersieve.operators.components import connected_components
from ordersieve.operators.lookup import lookup_join

# Given a probe index and candidate indices within a tile, returns a mask of the linked candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
# Builds a LinkPredicate from the payloads of a tile's members.
LinkPredicateFactory = Callable[[pa.Array], LinkPredicate]
# Filters members (crowd, node, component). Must retain all that link to another component.
CandidateFilter = Callable[[DataFrame], DataFrame]

# Up to this many chunks of outliers, comparing them all is cheaper than pruning their merged group.
FEW_OUTLIERS_THRESHOLD = 4
_CHUNKS_PER_BATCH = 4


def find_spanning_edges(
    labels: np.ndarray, num_probes: int, is_linked: LinkPredicate
) -> Iterator[tuple[int, int]]:
    """Yield edges from the first `num_probes` members that merge distinct clusters in `labels`."""
    labels = labels.copy()
    for src in range(min(num_probes, len(labels) - 1)):
        candidates = src + 1 + np.flatnonzero(labels[src + 1 :] != labels[src])
        if not len(candidates):
            return
        matches = candidates[is_linked(src, candidates)]
        if len(matches):
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            yield from ((src, dst) for dst in matches[first_indices].tolist())
            labels[np.isin(labels, matched_labels)] = labels[src]


def _link_tiles(
    seats: DataFrame, payloads: DataFrame, criterion: LinkPredicateFactory, folder: str
) -> DataFrame:
    """Return the edges (node, other) found within each tile.

    `seats` holds the tile assignments: tile, node, load, component and probe.
    """

    def find_batch_edges(batch: pa.Table) -> pa.Table:
        sort_keys = [
            ("tile", "ascending"),
            ("probe", "descending"),
            ("node", "ascending"),
        ]
        batch = batch.sort_by(sort_keys)
        labels = (
            batch["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        is_probe = batch["probe"].to_numpy()
        payload = batch["payload"].combine_chunks()
        edges = []
        for start, end in pairwise(
            arrays.run_offsets(batch["tile"].to_numpy()).tolist()
        ):
            tile = slice(start, end)
            tile_edges = find_spanning_edges(
                labels[tile], is_probe[tile].sum(), criterion(payload[tile])
            )
            edges += [(start + src, start + dst) for src, dst in tile_edges]
        src_idx, dst_idx = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table(
            {"node": batch["node"].take(src_idx), "other": batch["node"].take(dst_idx)}
        )

    seats = materialize_table(seats, folder)
    total_load = seats.agg(F.sum("load")).first()[0] or 0
    batch_id = F.pmod(
        "tile",
        F.lit(compute_num_groups(seats.sparkSession, total_load, _CHUNKS_PER_BATCH)),
    )
    filtered_payloads = payloads.filter(build_bloom_predicate(seats, "node"))
    batched = (
        seats.drop("load").join(filtered_payloads, "node").withColumn("batch", batch_id)
    )
    return materialize_table(
        batched.groupBy("batch").applyInArrow(
            find_batch_edges, "node binary, other binary"
        ),
        folder,
    )


def _assign_initial_chunks(members: DataFrame) -> DataFrame:
    """Assign nodes to tiles for the first pass.

    Each small group is one tile. Each node in a large group is assigned to two adjacent chunks of
    its largest group.
    """
    small_group_tiles = members.filter("chunks IS NULL").selectExpr(
        "xxhash64(group) AS tile", "node", "load"
    )
    largest_groups = (
        members.filter("chunks IS NOT NULL")
        .groupBy("node", "load")
        .agg(F.max(F.struct("chunks", "group")).alias("largest"))
    )
    large_group_tiles = largest_groups.withColumn(
        "shift", F.explode(F.lit([0, 1]))
    ).selectExpr(
        "xxhash64(largest.group, pmod(bigint(hash(node)) + shift, largest.chunks)) AS tile",
        "node",
        "load",
    )
    return small_group_tiles.union(large_group_tiles).withColumns(
        {"component": F.col("node"), "probe": F.lit(True)}
    )


def _merge_large_groups(
    members: DataFrame, components: DataFrame, folder: str
) -> DataFrame:
    """Label members of large groups with their `component` and an outlier flag, `outside`.

    Groups with the same largest cluster are merged under one `crowd` key, so that the cluster is
    shuffled only once.
    """
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_sizes = labelled.groupBy("group", "component").count()
    largest_component = F.max(F.struct("count", "component"))["component"]
    merge_keys = component_sizes.groupBy("group").agg(largest_component.alias("crowd"))
    merged = lookup_join(
        labelled, materialize_table(merge_keys, folder), ["group"], "inner"
    ).selectExpr("crowd", "node", "load", "component", "component <> crowd AS outside")
    return materialize_table(merged.distinct(), folder)


def _with_grid_dimensions(merged_groups: DataFrame) -> DataFrame:
    """Add the tile grid size to each merged group, dropping groups without outliers.

    `rows` is the number of chunks needed for the outliers, and `columns` for all members.
    """
    grid_sizes = merged_groups.groupBy("crowd").agg(
        F.ceil(F.sum(F.when(F.col("outside"), F.col("load")))).alias("rows"),
        F.ceil(F.sum("load")).alias("columns"),
    )
    return lookup_join(merged_groups, grid_sizes.filter("rows > 0"), ["crowd"], "inner")


def _assign_remaining_chunks(
    merged_groups: DataFrame, candidate_filter: CandidateFilter, folder: str
) -> DataFrame:
    """Assign tiles that pair each outlier chunk with every member chunk of its merged group."""
    with_grid, has_many_outliers = (
        _with_grid_dimensions(merged_groups),
        F.col("rows") > FEW_OUTLIERS_THRESHOLD,
    )
    to_prune, passthrough = (
        with_grid.filter(cond).select(merged_groups.columns)
        for cond in (has_many_outliers, ~has_many_outliers)
    )
    if not to_prune.isEmpty():
        with_grid = _with_grid_dimensions(
            materialize_table(
                passthrough.unionByName(
                    candidate_filter(materialize_table(to_prune, folder))
                ),
                folder,
            )
        )
    probes = with_grid.filter("outside").selectExpr(
        "*",
        "pmod(hash(node), rows) AS row",
        "explode(sequence(0, columns - 1)) AS column",
        "true AS probe",
    )
    targets = with_grid.selectExpr(
        "*",
        "explode(sequence(0, rows - 1)) AS row",
        "pmod(hash(node), columns) AS column",
        "false AS probe",
    )
    return probes.union(targets).selectExpr(
        "xxhash64(crowd, row, column) AS tile", "node", "load", "component", "probe"
    )


def cluster_groups(
    members: DataFrame,
    payloads: DataFrame,
    criterion: LinkPredicateFactory,
    candidate_filter: CandidateFilter,
    folder: str,
) -> DataFrame:
    """Return each linked `node` and its `component`.

    All pairs within a group are considered, except those pruned by `candidate_filter`.

    `members` has a `group`, a binary `node`, and the node's `load`: its size as a fraction of a
    chunk, the amount a task should compare at once. `payloads` maps each `node` to the `payload`
    that `criterion` reads. `folder` must exist for as long as the result is in use.
    """
    members = materialize_table(members, folder)
    group_sizes = members.groupBy("group").agg(F.ceil(F.sum("load")).alias("chunks"))
    large_groups = materialize_table(group_sizes.filter("chunks > 1"), folder)
    members = lookup_join(members, large_groups, ["group"])
    initial_edges = _link_tiles(
        _assign_initial_chunks(members), payloads, criterion, folder
    )
    components = materialize_table(connected_components(initial_edges, folder), folder)
    if large_groups.isEmpty():
        return components

    merged_groups = _merge_large_groups(
        members.filter("chunks IS NOT NULL"), components, folder
    )
    outlier_edges = _link_tiles(
        _assign_remaining_chunks(merged_groups, candidate_filter, folder),
        payloads,
        criterion,
        folder,
    )
    if outlier_edges.isEmpty():
        return components
    return materialize_table(
        connected_components(outlier_edges.union(components), folder), folder
    )
