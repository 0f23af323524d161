"""Proximity graph for approximate nearest neighbour search over one shard of vectors.

Implements Vamana (Subramanya et al., "DiskANN", 2019): a greedy search for each new vector finds
candidate neighbours, and RobustPrune selects a small, diverse subset. Vectors are inserted in
batches of increasing size (Manohar et al., "ParlayANN", 2024), so every step is vectorized.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np

from tiffin.llm.tasks import expand_run_lengths

NO_NODE = -1

_BATCH_SIZE = 256
# Number of nodes expanded per search iteration.
_STRIDE = 4


class Graph(NamedTuple):
    """Distinct ``vectors``, their out-``edges`` padded with ``NO_NODE``, and search entry points."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, relaxation: float
) -> Graph:
    """Build a graph over distinct ``vectors`` with every node reachable from an entry point.

    Pruning limits a node to ``degree`` edges. It can then accumulate reverse edges, up to
    ``2 * degree`` edges in total, before it is pruned again.
    """
    num_nodes = len(vectors)
    medoid = np.square(vectors - vectors.mean(axis=0)).sum(axis=1).argmin()
    shuffled = np.random.default_rng(0).permutation(num_nodes)
    order = np.concatenate([[medoid], shuffled[shuffled != medoid]])
    edges = np.full((num_nodes, 2 * degree), NO_NODE, np.int32)
    entry_points = order[: isqrt(num_nodes)]
    num_inserted = 1
    while num_inserted < num_nodes:
        new_nodes = order[
            num_inserted : num_inserted + min(num_inserted // 4 + 1, _BATCH_SIZE)
        ]
        _, expanded = _search(
            Graph(vectors, edges, entry_points[:num_inserted]), vectors[new_nodes], beam
        )
        edges[new_nodes, :degree] = prune_candidates(
            vectors, new_nodes, expanded, degree, relaxation
        )
        _add_reverse_edges(vectors, edges, new_nodes, degree, relaxation)
        num_inserted += len(new_nodes)
    return Graph(
        vectors,
        edges,
        np.union1d(entry_points, _find_unreachable_nodes(edges, entry_points)),
    )


def beam_search(graph: Graph, queries: np.ndarray, beam: int) -> np.ndarray:
    """Return the ``beam`` nearest nodes found per query, nearest first, padded with ``NO_NODE``."""
    starts = range(0, len(queries), _BATCH_SIZE)
    return np.concatenate(
        [_search(graph, queries[i : i + _BATCH_SIZE], beam)[0] for i in starts]
    )


def prune_candidates(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to ``degree`` of each node's distinct candidates, padded with ``NO_NODE``.

    Repeatedly selects the nearest remaining candidate, then discards every candidate that is at
    least ``relaxation`` times closer to it than to the node, since a search can reach those through
    the selected neighbour.
    """
    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    batch_size = max(
        1,
        (1 << 20) // (candidates.shape[1] * max(candidates.shape[1], vectors.shape[1])),
    )
    for start in range(0, len(nodes), batch_size):
        batch = candidates[start : start + batch_size]
        rows = np.arange(len(batch))
        differences = vectors[batch] - vectors[nodes[start : start + batch_size], None]
        dot_products = differences @ differences.transpose(0, 2, 1)
        sq_dists = dot_products.diagonal(axis1=1, axis2=2).copy()
        remaining_sq_dists = np.where(batch == NO_NODE, np.inf, sq_dists)
        for rank in range(degree):
            nearest = remaining_sq_dists.argmin(axis=1)
            has_candidate = np.isfinite(remaining_sq_dists[rows, nearest])
            selected[start + rows[has_candidate], rank] = batch[rows, nearest][
                has_candidate
            ]
            sq_dists_to_nearest = (
                sq_dists
                + sq_dists[rows, nearest, None]
                - 2 * dot_products[rows, nearest]
            )
            remaining_sq_dists[relaxation**2 * sq_dists_to_nearest <= sq_dists] = np.inf
    return selected


def _search(
    graph: Graph, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run beam search and return each query's final beam and expanded nodes."""
    rows = np.arange(len(queries))[:, None]
    # NO_NODE indexes the extra last column, so padding always counts as visited.
    visited = np.zeros((len(queries), len(graph.vectors) + 1), bool)
    visited[:, NO_NODE] = visited[:, graph.entries] = True
    beam = np.full((len(queries), beam_width), NO_NODE, np.int32)
    distances = np.full(beam.shape, np.inf)
    is_pending = np.zeros(beam.shape, bool)
    candidates = np.tile(graph.entries, (len(queries), 1))
    expanded = []
    while True:
        distances = np.hstack(
            [distances, _squared_distances(graph.vectors, queries, candidates)]
        )
        nearest = np.argsort(distances, axis=1)[:, :beam_width]
        distances = distances[rows, nearest]
        beam = np.hstack([beam, candidates])[rows, nearest]
        is_pending = np.hstack([is_pending, candidates != NO_NODE])[rows, nearest]
        if not is_pending.any():
            return beam, np.hstack(expanded or [beam])
        columns = np.argsort(~is_pending, axis=1, kind="stable")[:, :_STRIDE]
        expanded.append(
            np.where(is_pending[rows, columns], beam[rows, columns], NO_NODE)
        )
        is_pending[rows, columns] = False
        unvisited = []
        for nodes in expanded[-1].T:
            neighbours = np.where(
                nodes[:, None] == NO_NODE, NO_NODE, graph.edges[nodes]
            )
            unvisited.append(np.where(visited[rows, neighbours], NO_NODE, neighbours))
            visited[rows, neighbours] = True
        candidates = np.hstack(unvisited)


def _squared_distances(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    distances = np.full(nodes.shape, np.inf)
    rows, columns = np.nonzero(nodes != NO_NODE)
    batch_size = max(1, (1 << 16) // vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        indices = rows[start : start + batch_size], columns[start : start + batch_size]
        differences = vectors[nodes[indices]] - queries[indices[0]]
        distances[indices] = np.einsum("ij,ij->i", differences, differences)
    return distances


def _add_reverse_edges(
    vectors: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add the reverse of each edge from ``new_nodes`` and prune adjacency lists that overflow."""
    rows, columns = np.nonzero(edges[new_nodes] != NO_NODE)
    destinations = edges[new_nodes[rows], columns]
    neighbours, counts = np.unique(destinations, return_counts=True)
    reverse_edges = np.full((len(neighbours), counts.max(initial=0)), NO_NODE, np.int32)
    reverse_edges[expand_run_lengths(counts)] = new_nodes[
        rows[np.argsort(destinations, kind="stable")]
    ]
    merged = np.sort(np.hstack([edges[neighbours], reverse_edges]), axis=1)[:, ::-1]
    capacity = edges.shape[1]
    edges[neighbours] = merged[:, :capacity]
    overflows = (merged[:, capacity:] != NO_NODE).any(axis=1)
    edges[neighbours[overflows], degree:] = NO_NODE
    edges[neighbours[overflows], :degree] = prune_candidates(
        vectors, neighbours[overflows], merged[overflows], degree, relaxation
    )


def _find_unreachable_nodes(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(edges) + 1, bool)
    visited[NO_NODE] = True
    frontier = entry_points
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
    return np.flatnonzero(~visited)
