"""Hierarchical navigable small-world (HNSW) index for a single shard of unit vectors.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs", 2018. Insertions and searches are batched so
that every step is vectorized.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

# Maximum number of elements in a temporary array, and maximum number of nodes inserted per batch.
_WORKING_CELLS = 1 << 21
_INSERT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Graph:
    """HNSW graph where node ``i`` is ``vectors[i]``. ``layers``, base first, each link a prefix of the nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` approximate nearest neighbours of each query and their similarities, nearest first."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points, _ = _search_layer(
                self.vectors, layer, queries, entry_points, 1
            )
        return _search_layer(self.vectors, self.layers[0], queries, entry_points, beam)

    def queries_per_search(self, beam: int) -> int:
        """Return the largest query batch size that keeps ``search`` within its memory budget."""
        num_nodes, degree = self.layers[0].shape
        return max(
            _WORKING_CELLS
            // max(num_nodes // 16, degree * self.vectors.shape[1], beam),
            1,
        )


def build(vectors: np.ndarray, degree: int, beam: int) -> Graph:
    """Build an HNSW graph with ``degree`` links per node, and twice as many in the base layer.

    ``vectors`` must be in random order, because the first ``1 / degree`` of each layer forms the layer above it.
    """
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] >= 2 * degree:
        layer_sizes.append(layer_sizes[-1] // degree)
    layers = [
        np.full((size, degree if level else 2 * degree), NO_NODE, np.int32)
        for level, size in enumerate(layer_sizes)
    ]
    graph, num_inserted = Graph(vectors, layers), 1
    batch_size = min(_INSERT_BATCH_SIZE, graph.queries_per_search(beam))
    for level in reversed(range(len(layer_sizes))):
        while num_inserted < layer_sizes[level]:
            batch = np.arange(
                num_inserted,
                min(2 * num_inserted, num_inserted + batch_size, layer_sizes[level]),
                dtype=np.int32,
            )
            _insert_batch(graph, batch, level, degree, beam)
            num_inserted += len(batch)
    return graph


def _insert_batch(
    graph: Graph, batch: np.ndarray, top_level: int, degree: int, beam: int
) -> None:
    """Link new nodes to their neighbours in the graph and within the batch, which is not yet searchable."""
    queries = graph.vectors[batch]
    batch_neighbours = batch[np.argsort(-queries @ queries.T, axis=1)[:, : degree + 1]]
    entry_points = np.zeros((len(batch), 1), np.int32)
    for level, layer in reversed(list(enumerate(graph.layers))):
        entry_points, _ = _search_layer(
            graph.vectors,
            layer,
            queries,
            entry_points,
            beam if level <= top_level else 1,
        )
        if level <= top_level:
            neighbours = _select_diverse_neighbours(
                graph.vectors,
                batch,
                np.hstack([entry_points, batch_neighbours]),
                degree,
            )
            layer[batch, : neighbours.shape[1]] = neighbours
            _add_reverse_links(graph.vectors, layer, batch, neighbours)


def _add_reverse_links(
    vectors: np.ndarray, layer: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
) -> None:
    """Link each neighbour back to new nodes, prioritizing those that ranked it highest and pruning on overflow."""
    ranks, rows = np.nonzero(neighbours.T != NO_NODE)
    order = np.argsort(neighbours[rows, ranks], kind="stable")
    targets, group_starts, group_ids = np.unique(
        neighbours[rows, ranks][order], return_index=True, return_inverse=True
    )
    positions = np.arange(len(order)) - group_starts[group_ids]
    max_degree = layer.shape[1]
    reverse_links = np.full(
        (len(targets), min(positions.max() + 1, max_degree // 2)), NO_NODE, np.int32
    )
    within_limit = positions < reverse_links.shape[1]
    reverse_links[group_ids[within_limit], positions[within_limit]] = batch[
        rows[order][within_limit]
    ]

    candidates = -np.sort(-np.hstack([layer[targets], reverse_links]), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NODE
    candidates = -np.sort(-candidates, axis=1)
    needs_pruning = candidates[:, max_degree] != NO_NODE
    layer[targets] = candidates[:, :max_degree]
    layer[targets[needs_pruning]] = _select_diverse_neighbours(
        vectors, targets[needs_pruning], candidates[needs_pruning], max_degree
    )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select up to ``k`` nearest candidates, preferring those closer to the node than to any already selected.

    This preserves outgoing links from dense clusters, whose members would otherwise link only to each other.
    """
    num_candidates = candidates.shape[1]
    selected = np.empty((len(nodes), min(k, num_candidates)), np.int32)
    block_size = max(
        _WORKING_CELLS // (num_candidates * max(num_candidates, vectors.shape[1])), 1
    )
    for block in (
        slice(start, start + block_size) for start in range(0, len(nodes), block_size)
    ):
        neighbours = np.where(
            candidates[block] == nodes[block, None], NO_NODE, candidates[block]
        )
        neighbours, scores = _select_top_k(
            neighbours,
            _compute_similarities(vectors, vectors[nodes[block]], neighbours),
            num_candidates,
        )
        neighbour_vectors = vectors[neighbours]
        dominates = (
            neighbour_vectors @ neighbour_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        is_pruned = neighbours == NO_NODE
        for rank in range(num_candidates - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        selected[block] = np.take_along_axis(
            neighbours, np.argsort(is_pruned, axis=1, kind="stable")[:, :k], axis=1
        )
    return selected


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a best-first search, expanding the nearest unexpanded node in each query's beam until none remain."""
    entry_points = np.pad(
        entry_points,
        ((0, 0), (0, max(beam - entry_points.shape[1], 0))),
        constant_values=NO_NODE,
    )
    nearest, scores = _select_top_k(
        entry_points, _compute_similarities(vectors, queries, entry_points), beam
    )
    # State per (query, node): 0 unvisited, 1 visited, 2 expanded. The extra last column is a sentinel for NO_NODE.
    visit_state = np.zeros((len(queries), len(layer) + 1), np.uint8)
    active = np.arange(len(queries))
    visit_state[active[:, None], nearest] = 1
    visit_state[:, NO_NODE] = 2
    while True:
        is_pending = visit_state[active[:, None], nearest[active]] == 1
        has_pending = is_pending.any(axis=1)
        if not has_pending.any():
            return nearest, scores
        active = active[has_pending]
        current_nodes = nearest[active, is_pending[has_pending].argmax(axis=1)]
        neighbours = layer[current_nodes]
        neighbours[visit_state[active[:, None], neighbours] != 0] = NO_NODE
        visit_state[active[:, None], neighbours] = np.where(neighbours == NO_NODE, 2, 1)
        visit_state[active, current_nodes] = 2
        merged_scores = np.hstack(
            [
                scores[active],
                _compute_similarities(vectors, queries[active], neighbours),
            ]
        )
        nearest[active], scores[active] = _select_top_k(
            np.hstack([nearest[active], neighbours]), merged_scores, beam
        )


def _compute_similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes == NO_NODE,
        -np.inf,
        (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
    )


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    flat_idx = (
        np.argsort(-scores, axis=1)[:, :k]
        + np.arange(0, nodes.size, nodes.shape[1])[:, None]
    )
    return nodes.take(flat_idx), scores.take(flat_idx)
