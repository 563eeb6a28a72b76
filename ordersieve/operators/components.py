"""Connected components by randomised contraction (after Boegeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a nearby representative with a low hash and relabels the edges
accordingly. The graph shrinks by a constant factor per iteration regardless of its shape, so even
a long chain takes a logarithmic number of progressively cheaper iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.lookup import lookup_join, measure_bytes
from ordersieve.sources.scratch import materialize


def _find_representatives(edges: DataFrame, seed: int, size_bytes: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour, or to that node's lowest-hash neighbour if lower.

    Looking two hops ahead contracts a star in one iteration, even if its centre has a high hash.
    """
    sort_key = F.struct(F.xxhash64(F.lit(seed), "other"), "other")
    first_hop = edges.groupBy("node").agg(F.min(sort_key).alias("near"))
    second_hop = first_hop.selectExpr("node AS via", "near AS far")
    candidates = lookup_join(
        first_hop.withColumn("via", F.col("near.other")),
        second_hop,
        ["via"],
        table_bytes=size_bytes,
    )
    return candidates.select("node", F.least("near", "far")["other"].alias("leader"))


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame, size_bytes: int
) -> DataFrame:
    """Replace each node in `node_col` with its representative, if it has one."""
    mapping = representatives.select(
        F.col("node").alias(node_col), F.col("leader").alias("_leader")
    )
    joined = lookup_join(df, mapping, [node_col], table_bytes=size_bytes)
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def connected_components(input_edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Label each linked `node` in `input_edges` (node, other) with its connected `component`.

    Intermediate tables are written to the shared `scratch_dir`, which must outlive the result.
    """
    symmetric_edges = input_edges.select("node", "other").union(
        input_edges.select("other", "node")
    )
    edges = materialize(symmetric_edges.filter("node <> other"), scratch_dir)
    iterations = []
    # Every node has an edge in each direction, so twice the edges' size bounds the mapping's size.
    while size_bytes := 2 * measure_bytes(edges):
        mapping = materialize(
            _find_representatives(edges, len(iterations), size_bytes), scratch_dir
        )
        iterations.append((mapping, size_bytes))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", mapping, size_bytes),
            "other",
            mapping,
            size_bytes,
        )
        edges = materialize(contracted.filter("node <> other").distinct(), scratch_dir)

    labels, size_bytes = (
        iterations.pop() if iterations else (edges.toDF("node", "leader"), 0)
    )
    for mapping, mapping_bytes in reversed(iterations):
        labels = _relabel_nodes(mapping, "leader", labels, size_bytes)
        size_bytes = mapping_bytes
    return labels.select("node", F.col("leader").alias("component"))
