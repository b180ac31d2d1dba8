"""A robust-pruned directed search graph over one shard of vectors (Subramanya et al., 2019).

Points are inserted in batches. A greedy search finds candidate neighbours for each point. Pruning
drops a candidate if an already selected neighbour is closer to it than the point is, by a given
factor, which keeps edge directions diverse. Searches are vectorized across each batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
_MIN_NORM = 1e-6
_MIN_DISTANCE = 1e-12


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Pruning keeps up to ``degree`` edges from a beam search of width ``build_beam``. A node can grow
    to 1.5 times that degree before it is pruned again. With ``relaxation`` above 1, slots left
    empty by strict pruning are filled with candidates that are only slightly occluded.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


@dataclass(frozen=True)
class Graph:
    """A search graph: ``points``, their ``edges`` padded with ``NO_NODE``, and the entry points."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found per query by inner product, padded with ``NO_NODE``."""
        starts = range(0, len(queries), _BATCH_SIZE)
        return np.concatenate(
            [self.walk(queries[i : i + _BATCH_SIZE], beam)[0] for i in starts]
        )

    def walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search and return the final beams and the best node expanded at each step."""
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, NO_NODE] = visited[:, self.entries] = True
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        distances = np.full(nodes.shape, np.inf, np.float32)
        is_open, path = np.zeros(nodes.shape, bool), []
        frontier = np.tile(self.entries.astype(np.int32), (len(queries), 1))
        is_new = np.ones(frontier.shape, bool)
        while True:
            new_distances = np.full(frontier.shape, np.inf, np.float32)
            repeated_queries = queries.repeat(is_new.sum(1), axis=0)
            new_distances[is_new] = -np.einsum(
                "ij,ij->i", self.points[frontier[is_new]], repeated_queries
            )
            distances = np.hstack([distances, new_distances])
            best = np.argpartition(distances, beam - 1, axis=1)[:, :beam]
            distances = distances[rows, best]
            nodes = np.hstack([nodes, np.where(is_new, frontier, NO_NODE)])[rows, best]
            is_open = np.hstack([is_open, is_new])[rows, best]
            if not is_open.any():
                return nodes, np.stack(path, axis=1)

            slots = np.argsort(np.where(is_open, distances, np.inf))[
                :, :_EXPANDED_PER_STEP
            ]
            expanded = np.where(is_open[rows, slots], nodes[rows, slots], NO_NODE)
            is_open[rows, slots] = False
            path.append(expanded[:, 0])
            frontier = np.where(
                expanded[..., None] == NO_NODE, NO_NODE, self.edges[expanded]
            )
            is_new = np.empty(frontier.shape, bool)
            for i in range(frontier.shape[1]):
                is_new[:, i] = ~visited[rows, frontier[:, i]]
                visited[rows, frontier[:, i]] = True
            frontier = frontier.reshape(len(queries), -1)
            is_new = is_new.reshape(len(queries), -1)


def build_graph(vectors: np.ndarray, config: GraphConfig) -> Graph:
    """Build an inner product search graph over distinct vectors.

    Every node is reachable from the entry points. Distances are computed after inversion in the
    unit sphere (Zhou et al., 2019). This preserves the geometry of equal-norm vectors and moves
    high-norm vectors, which rank first in most searches, close together.
    """
    scaled = vectors / np.abs(vectors).max()
    inverted = scaled / np.maximum((scaled**2).sum(1, keepdims=True), _MIN_NORM**2)
    points = (inverted - np.median(inverted, axis=0)).astype(np.float32)
    # Add a dimension so that a larger inner product corresponds to a smaller Euclidean distance.
    targets = np.hstack([points, -(points**2).sum(1, keepdims=True) / 2])
    queries = np.pad(points, [(0, 0), (0, 1)], constant_values=1)

    centre = np.argmax(targets[:, -1])
    edges = np.full((len(points), config.degree * 3 // 2), NO_NODE, np.int32)
    graph = Graph(targets, edges, np.array([centre]))
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(points)), centre)
    )
    while len(pending):
        # Points in a batch cannot find each other, so keep batches small relative to the graph.
        batch_size = min(_BATCH_SIZE, 1 + (len(points) - len(pending)) // 4)
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        candidates = np.hstack(graph.walk(queries[batch], config.build_beam))
        edges[batch, : config.degree] = robust_prune(points, batch, candidates, config)
        _add_reverse_edges(points, edges, batch, config)
    return Graph(to_scaled_float32(vectors), edges, _entries(edges, centre))


def to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert to float32, scaling globally or along ``axis`` so inner products cannot overflow."""
    scale = np.maximum(np.abs(vectors).max(axis, keepdims=True), np.finfo(float).tiny)
    return (vectors / scale).astype(np.float32)


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbours from its candidates, using strict and then relaxed pruning."""
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates)
    is_invalid = (np.diff(candidates, prepend=NO_NODE) == 0) | (
        candidates == nodes[:, None]
    )
    offsets = points[candidates] - points[nodes, None]
    products = offsets @ offsets.mT
    dist_to_node = np.maximum(products.diagonal(axis1=1, axis2=2), _MIN_DISTANCE)
    rank = dist_to_node.argsort().argsort().astype(np.int32)
    num_candidates = np.int32(candidates.shape[1])
    # A candidate's squared distance to the node, divided by that to its closest selected neighbour.
    occlusion = np.where(is_invalid, np.inf, 0).astype(np.float32)

    selected = np.full((len(nodes), config.degree), NO_NODE, np.int32)
    for slot in range(config.degree):
        is_eligible = occlusion < config.relaxation**2
        best = np.where(
            is_eligible, rank + num_candidates * (occlusion >= 1), 2 * num_candidates
        ).argmin(1)
        selected[:, slot] = np.where(
            is_eligible[rows, best], candidates[rows, best], NO_NODE
        )
        dist_to_best = (
            dist_to_node + dist_to_node[rows, best, None] - 2 * products[rows, best]
        )
        np.maximum(
            occlusion,
            dist_to_node / np.maximum(dist_to_best, _MIN_DISTANCE),
            out=occlusion,
        )
        occlusion[rows, best] = np.inf
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, config: GraphConfig
) -> None:
    """Add reverse edges for the batch, and prune nodes that exceed the maximum degree."""
    max_degree = edges.shape[1]
    sources, slots = np.nonzero(edges[batch] != NO_NODE)
    neighbours = edges[batch[sources], slots]
    order = np.argsort(neighbours, kind="stable")
    targets, starts, rows = np.unique(
        neighbours[order], return_index=True, return_inverse=True
    )
    slots = (
        (edges[targets] != NO_NODE).sum(1)[rows] + np.arange(len(order)) - starts[rows]
    )
    candidates = np.full(
        (len(targets), max(max_degree, slots.max()) + 1), NO_NODE, np.int32
    )
    candidates[:, :max_degree] = edges[targets]
    candidates[rows, slots] = batch[sources[order]]

    edges[targets] = candidates[:, :max_degree]
    overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        chunk = overflow_rows[start : start + _BATCH_SIZE]
        pruned = robust_prune(points, targets[chunk], candidates[chunk], config)
        edges[targets[chunk]] = NO_NODE
        edges[targets[chunk], : config.degree] = pruned


def _entries(edges: np.ndarray, centre: int) -> np.ndarray:
    """Return the centre plus any entry points needed to reach nodes disconnected by pruning."""
    visited = np.zeros(len(edges) + 1, bool)
    entries = []
    visited[NO_NODE] = True
    for node in [centre, *range(len(edges))]:
        if not visited[node]:
            entries.append(node)
            frontier = np.array([node])
            while len(frontier):
                visited[frontier] = True
                neighbours = edges[frontier].ravel()
                frontier = np.unique(neighbours[~visited[neighbours]])
    return np.array(entries)
