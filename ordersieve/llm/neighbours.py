"""Approximate nearest neighbour search by cosine similarity, using a sharded graph index.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicates cause no
skew. Each shard has its own graph. Queries run against every shard in blocks, and the beam search
candidates are rescored in double precision before the per-shard results are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm import arrays, vamana
from ordersieve.llm.tables import materialize_table
from ordersieve.operators.lookup import lookup_join
from ordersieve.operators.ranking import top_per_key

_VALID_VECTOR_CONDITION = """
    vec_id IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(embedding, x -> x <> 0)
"""


def _partition_vectors(
    vectors: DataFrame, partition_col: str, target_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split the valid, deduplicated vectors into partitions of about `target_size`, per `dims`.

    Returns the partitioned vectors and a table listing the partitions.
    """
    valid_vectors = vectors.filter(_VALID_VECTOR_CONDITION).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )
    dims = F.size("embedding").alias("dims")
    partition_counts = materialize_table(
        valid_vectors.groupBy(dims).agg(
            F.ceil(F.count("*") / target_size).alias("parts")
        )
    )
    deduplicated = (
        valid_vectors.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .select("*", dims)
    )
    partitioned = lookup_join(
        deduplicated, partition_counts, ["dims"], "inner"
    ).selectExpr(
        "dims",
        f"pmod(xxhash64(vec_id), parts) AS {partition_col}",
        "vec_id",
        "embedding",
    )
    return partitioned, partition_counts.selectExpr(
        "dims", f"explode(sequence(0L, parts - 1)) AS {partition_col}"
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return embeddings scaled by powers of two, which avoids overflow and preserves cosines."""
    matrix = (
        arrays.from_list_array(table["embedding"])[0]
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]


def build_index(
    vectors: DataFrame,
    *,
    shard_size: int = 8192,
    degree: int = 32,
    beam: int = 48,
    alpha: float = 1.2,
) -> DataFrame:
    """Index `vectors` (vec_id, embedding) as a plain table that can be saved as Parquet.

    Each vector gets its `dims`, `shard` and `node`, the node's `neighbours`, and an `enter` flag
    marking search entry points. Identical vectors in a shard share a node. Larger shards make
    searches cheaper, but a task needs about 100 bytes per vector component.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or
    non-finite component. For duplicate ids, the lexicographically smallest vector is used. Vectors
    of different dimensions are never compared. No other column is read, and empty input produces
    an empty index.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        unique_vectors, node_ids = np.unique(
            _to_scaled_matrix(shard), axis=0, return_inverse=True
        )
        graph = vamana.Graph.build(_l2_normalize(unique_vectors), degree, beam, alpha)
        is_edge = graph.edges != graph.none
        neighbours = arrays.to_list_array(
            graph.edges[is_edge], arrays.lengths_to_offsets(is_edge.sum(axis=1))
        )
        is_entry = np.isin(node_ids, graph.entries)
        graph_cols = {
            "node": node_ids,
            "neighbours": neighbours.take(node_ids),
            "enter": is_entry,
        }
        return pa.table({name: shard[name] for name in shard.column_names} | graph_cols)

    sharded, _ = _partition_vectors(vectors, "shard", shard_size)
    schema = f"{sharded.schema.toNullable().toDDL()}, node long, neighbours array<int>, enter boolean"
    return materialize_table(
        sharded.groupBy("dims", "shard").applyInArrow(build_shard_index, schema)
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, beam: int
) -> Iterator[pa.Table]:
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    ids = shard["vec_id"].to_numpy()
    id_offsets = arrays.run_offsets(shard["node"].to_numpy())
    nodes = shard.take(id_offsets[:-1])
    points = _to_scaled_matrix(nodes)
    edges = arrays.pad_lists(*arrays.from_list_array(nodes["neighbours"]), len(nodes))
    graph = vamana.Graph(
        _l2_normalize(points), edges, np.flatnonzero(nodes["enter"].to_numpy())
    )
    norms = _l2_norms(points)

    for start in range(0, len(queries), vamana.BATCH_SIZE):
        batch = queries.slice(start, vamana.BATCH_SIZE)
        query_vectors = _to_scaled_matrix(batch)
        candidates = graph.search(_l2_normalize(query_vectors), beam)[0][
            :, : len(points)
        ]
        pairs = zip(candidates, query_vectors, strict=True)
        dot_products = np.stack(
            [(points[node_ids] * query).sum(axis=1) for node_ids, query in pairs]
        )
        scores = dot_products / (_l2_norms(query_vectors)[:, None] * norms[candidates])
        # Take k + 1, since the results may include the query's own row.
        top_idx = np.lexsort((ids[id_offsets[candidates]], -scores))[:, : k + 1]
        candidates, scores = (
            np.take_along_axis(a, top_idx, 1).ravel() for a in (candidates, scores)
        )
        id_counts = np.diff(id_offsets)[candidates].clip(max=k + 1)
        yield pa.table(
            {
                "query_id": batch["vec_id"]
                .to_numpy()
                .repeat(top_idx.shape[1])
                .repeat(id_counts),
                "vec_id": ids[arrays.concat_ranges(id_offsets[candidates], id_counts)],
                "score": scores.repeat(id_counts),
            }
        )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    beam: int = 96,
    block_size: int = 32_768,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each row in `queries` (vec_id, embedding).

    Returns `query_id`, `rank`, `vec_id` and the exact cosine `score`. Each query gets up to `k`
    results, excluding the vector with its own id. Ties are broken by ascending id. Queries are
    filtered and deduplicated as described in `build_index`.
    """

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({})
        return pa.concat_tables(_search_shard(shard, block, k, max(beam, k + 1)))

    partitioned_queries, blocks = _partition_vectors(queries, "block", block_size)
    shards = index.select("dims", "shard").distinct()
    replicated_queries = lookup_join(
        partitioned_queries,
        materialize_table(shards),
        ["dims"],
        "inner",
        repeated_keys=True,
    )
    replicated_index = lookup_join(index, blocks, ["dims"], "inner", repeated_keys=True)
    keys = ("dims", "shard", "block")
    cogrouped = replicated_index.groupBy(*keys).cogroup(
        replicated_queries.groupBy(*keys)
    )
    candidates = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    nearest_first = [F.desc("score"), F.asc("vec_id")]
    ranked = top_per_key(
        candidates.filter("vec_id <> query_id"), ["query_id"], nearest_first, k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
