"""Test graph-based approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from ordersieve.llm import queries
from ordersieve.llm.neighbours import build_index, search_index
from ordersieve.llm.vamana import Graph
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, ids, matrix):
    """Validate ranks and cosine scores, then return recall@5."""
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = sorted(result.collect())
    hits = []
    for query in np.flatnonzero(ids % 50 == 0):
        cosines = dict(
            zip(ids.tolist(), (normalized * normalized[query]).sum(axis=1), strict=True)
        )
        del cosines[ids[query]]
        neighbours = [row for row in rows if row.query_id == ids[query]]
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            row.score == pytest.approx(cosines[row.vec_id], abs=1e-12)
            for row in neighbours
        )
        expected_ids = sorted(cosines, key=lambda i: (-cosines[i], i))[:5]
        hits += [row.vec_id in expected_ids for row in neighbours]
    return np.mean(hits)


@pytest.mark.parametrize("alpha, kept", [(1.0, [1, 3]), (1.5, [1, 3, 4])])
def test_pruning_keeps_diverse_edges(alpha, kept):
    angles = np.array([0, 0.1, 0.12, -0.3, 0.9])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    graph = Graph(unit_vectors, edges=np.full((5, 4), 5), entries=np.array([0]))
    graph.robust_prune(
        np.array([0]), np.array([[4, 0, 2, 1, 3, 1]]), degree=4, alpha=alpha
    )
    assert [node for node in graph.edges[0] if node != graph.none] == kept


def test_recall_on_full_dataset(spark, large_tables):
    vectors = queries.read_table(spark, large_tables, "embeddings").toArrow()
    ids = vectors["vec_id"].to_numpy()
    matrix = np.array(vectors["embedding"].to_pylist())
    assert (
        compute_recall(queries.nearest_neighbours(spark, large_tables), ids, matrix)
        >= 0.95
    )


def test_recall_across_shards_with_dense_cluster_and_duplicates(strained_spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 32))
    matrix[::3] = matrix[0] + 0.02 * rng.normal(size=(1000, 32))
    matrix[1::6] = matrix[4::6] = matrix[1]
    vectors = table(strained_spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors, shard_size=1000)
    assert index.count() == 3000
    result = search_index(index, vectors.filter("vec_id % 50 = 0"), block_size=25)
    assert compute_recall(result, np.arange(3000), matrix) >= 0.95


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
    ]
    rows += [
        (3, [2.0**600, 0.0]),
        (2, [2.0**-600, 0.0]),
        (1, [0.0, 1.0]),
        (1, [5.0, 1.0]),
    ]
    rows += [(4, [-1.0, 0.0]), (5, [1.0, 0.0, 0.0])]
    vectors = table(spark, rows, VECTOR_SCHEMA)
    result = search_index(
        build_index(vectors), vectors.filter("vec_id IN (0, 5) OR vec_id >= 100")
    )
    assert sorted(result.collect()) == [
        (0, 1, 2, 1),
        (0, 2, 3, 1),
        (0, 3, 1, 0),
        (0, 4, 4, -1),
    ]


def test_empty_table(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert search_index(build_index(empty_df), empty_df).collect() == []
