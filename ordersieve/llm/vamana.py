"""Vamana graph index for nearest-neighbour search on unit vectors (Subramanya et al., NeurIPS 2019).

Points are inserted in batches whose searches run in lockstep, vectorized with NumPy (based on
Manohar et al., PPoPP 2024). Distance is 1 - cosine similarity, half the squared Euclidean distance.
"""

import numpy as np

from ordersieve.llm import arrays

BATCH_SIZE = 256
_RANDOM_ENTRY_POINTS = 16
_PRUNE_CANDIDATES_PER_EDGE = 3
# Each beam slot packs the distance, the node ID and an "expanded" flag (lowest bit) into an int64.
_EMPTY_SLOT = np.iinfo(np.int64).max


class Graph:
    """Directed graph. Row i of `edges` lists node i's out-neighbours, padded with `self.none`."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray):
        self.none = len(vectors)
        self.edges, self.entries = edges, entries
        self._vectors = np.vstack([vectors, np.zeros_like(vectors[:1])]).astype(
            np.float32
        )

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> "Graph":
        """Build the graph in two passes, first with strict pruning and then relaxed by `alpha`.

        Entry points are the medoid, a few random nodes, and any needed to make all nodes reachable.
        """
        order = np.random.default_rng(0).permutation(len(vectors))
        medoid = np.argmax(vectors @ vectors.mean(axis=0))
        # Extra capacity lets a node accumulate reverse edges before it has to be pruned again.
        edges = np.full((len(vectors), degree + degree // 2), len(vectors), np.int32)
        graph = cls(vectors, edges, np.union1d(order[:_RANDOM_ENTRY_POINTS], medoid))
        splits = [
            *2 ** np.arange(BATCH_SIZE.bit_length() - 1),
            *range(BATCH_SIZE, len(order), BATCH_SIZE),
        ]
        for pass_alpha in (1.0, alpha):
            for batch in filter(len, np.split(order, splits)):
                graph._insert(batch, degree, beam_width, pass_alpha)
        graph._enter_unreached()
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `beam_width` nodes, nearest first, and the nodes it expanded."""
        queries = queries.astype(np.float32)
        slots = np.full((len(queries), beam_width), _EMPTY_SLOT)
        seen = np.zeros((len(queries), self.none + 1), bool)
        seen[:, self.none] = True
        active = np.arange(len(queries))
        candidates = np.tile(self.entries, (len(queries), 1))
        expanded = []
        while len(active):
            distances = self._distances(queries[active], candidates)
            candidate_slots = (
                distances.view(np.int32).astype(np.int64) << 32 | candidates << 1
            )
            candidate_slots[seen[active[:, None], candidates]] = _EMPTY_SLOT
            seen[active[:, None], candidates] = True
            slots[active] = best = np.sort(np.hstack([slots[active], candidate_slots]))[
                :, :beam_width
            ]

            unexpanded = best & 1 == 0
            has_unexpanded = unexpanded.any(axis=1)
            active = active[has_unexpanded]
            nearest = unexpanded.argmax(axis=1)[has_unexpanded]
            slots[active, nearest] |= 1
            expanded.append(np.full(len(queries), self.none))
            expanded[-1][active] = self._nodes(slots[active, nearest])
            candidates = self.edges[expanded[-1][active]]
        return self._nodes(slots), np.column_stack(expanded)

    def robust_prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Replace each node's out-edges with up to `degree` nearest non-redundant candidates.

        A candidate is pruned if a selected neighbour is `alpha` times closer to it than the node.
        """
        candidates = self._distinct(
            np.where(candidates == nodes[:, None], self.none, candidates)
        )
        distances = self._distances(self._vectors[nodes], candidates)
        distances[candidates == self.none] = np.inf
        nearest = np.argsort(distances)[:, : _PRUNE_CANDIDATES_PER_EDGE * degree]
        candidates, distances = (
            np.take_along_axis(a, nearest, 1) for a in (candidates, distances)
        )
        points = self._vectors[candidates]
        similarities = points @ points.transpose(0, 2, 1)

        rows = np.arange(len(nodes))
        remaining = candidates != self.none
        self.edges[nodes] = self.none
        for edge_idx in range(degree):
            selected = remaining.argmax(axis=1)
            has_candidate = remaining[rows, selected]
            self.edges[nodes[has_candidate], edge_idx] = candidates[rows, selected][
                has_candidate
            ]
            remaining &= alpha**2 * (1 - similarities[rows, selected]) > distances
            remaining[rows, selected] = False

    def _insert(
        self, batch: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> None:
        _, candidates = self.search(self._vectors[batch], beam_width)
        self.robust_prune(
            batch, np.hstack([candidates, self.edges[batch]]), degree, alpha
        )

        source_idx, edge_idx = np.nonzero(self.edges[batch] != self.none)
        targets = self.edges[batch[source_idx], edge_idx]
        order = np.argsort(targets)
        offsets = arrays.run_offsets(targets[order])
        nodes = targets[order[offsets[:-1]]]
        capacity = self.edges.shape[1]
        incoming = arrays.pad_lists(batch[source_idx[order]], offsets, self.none)
        merged = self._distinct(
            np.hstack([self.edges[nodes], incoming]), min_width=capacity + 1
        )
        self.edges[nodes] = merged[:, :capacity]
        over_capacity = np.flatnonzero(merged[:, capacity] != self.none)
        for start in range(0, len(over_capacity), BATCH_SIZE):
            chunk = over_capacity[start : start + BATCH_SIZE]
            self.robust_prune(nodes[chunk], merged[chunk], degree, alpha)

    def _enter_unreached(self) -> None:
        visited = np.arange(self.none + 1) == self.none
        frontier = self.entries
        while True:
            visited[frontier] = True
            frontier = np.unique(self.edges[frontier][~visited[self.edges[frontier]]])
            if not len(frontier):
                if visited.all():
                    return
                frontier = np.flatnonzero(~visited)[:1]
                self.entries = np.append(self.entries, frontier)

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.abs(
            1 - (self._vectors.take(nodes, axis=0) @ points[:, :, None])[:, :, 0]
        )

    def _nodes(self, slots: np.ndarray) -> np.ndarray:
        return ((slots & 0xFFFFFFFF) >> 1).clip(max=self.none)

    def _distinct(self, rows: np.ndarray, min_width: int = 1) -> np.ndarray:
        """Deduplicate the nodes in each row and trim the padding to fit the longest row."""
        rows = np.sort(rows.astype(np.int32))
        rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = self.none
        return np.sort(rows)[
            :, : (rows != self.none).sum(axis=1).max(initial=min_width)
        ]
