"""BK-trees over 64-bit fingerprints, based on Burkhard and Keller (1973).

A node has at most one child per Hamming distance, and every point in that child's subtree is at
exactly that distance from the node. A query at distance d from a node therefore follows only the
edges from d - radius to d + radius. Multiple trees share the same arrays and are traversed together
breadth-first: tree ``i`` holds ``points[offsets[i]:offsets[i + 1]]``, with the first point as root.
"""

from collections.abc import Iterator

import numpy as np

from quayside.llm.batches import concat_ranges

BITS = 64


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the trees and return each point's parent index within its tree, or -1 for roots."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = np.full(len(points), -1, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(points)))
    nodes = roots[pending]
    while len(pending):
        edges = _edge_keys(nodes, distance(points[pending], points[nodes]))
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        # The first point on each edge becomes the child node; the rest descend into its subtree.
        children = pending[first_indices]
        parents[children] = nodes[first_indices] - roots[children]
        still_pending = children[inverse] != pending
        pending = pending[still_pending]
        nodes = children[inverse][still_pending]
    return parents


def search(
    points: np.ndarray,
    offsets: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    tree_indices: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query indices and point indices of matches within ``radius``, level by level.

    Query ``i`` searches tree ``tree_indices[i]``.
    """
    children = np.flatnonzero(parents >= 0)
    parent_nodes = (np.repeat(offsets[:-1], np.diff(offsets)) + parents)[children]
    edges = _edge_keys(parent_nodes, distance(points[children], points[parent_nodes]))
    order = np.argsort(edges)
    edges, children = edges[order], children[order]

    query_indices = np.arange(len(queries))
    nodes = offsets[tree_indices].astype(np.int64)
    while len(query_indices):
        distances = distance(queries[query_indices], points[nodes])
        yield query_indices[distances <= radius], nodes[distances <= radius]
        low = np.searchsorted(
            edges, _edge_keys(nodes, np.maximum(distances - radius, 0))
        )
        high = np.searchsorted(
            edges, _edge_keys(nodes, np.minimum(distances + radius, BITS)), "right"
        )
        query_indices = np.repeat(query_indices, high - low)
        nodes = children[concat_ranges(low, high - low)]


def _edge_keys(nodes: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return nodes.astype(np.int64) * (BITS + 1) + distances
