"""A vantage-point tree for cosine similarity search, based on Yianilos (1993).

Uses the Euclidean distance between unit vectors, which gives the same ranking as cosine similarity
and satisfies the triangle inequality. Each node splits its rows at the median distance from its
vantage point. Node ``i`` has inner child ``2 * i + 1`` and outer child ``2 * i + 2``. Rows are
stored in the leaves.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 64

# Larger than any floating-point error in a distance or cosine, so rounding never prunes a tie.
_DISTANCE_TOLERANCE = 1e-6


class VPTree(NamedTuple):
    """Row indices in leaf ``order``, plus the vantage row and radius of each internal node."""

    order: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray


class Vectors(NamedTuple):
    """Finite, non-zero vectors with their ids, norms and unit vectors."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt(_dot_products(values, values))
        return cls(ids, values, norms, values / norms[:, None])


class NearestNeighbors(NamedTuple):
    """Search results, one row per query, best match first. Unfilled slots have a score of -inf."""

    ids: np.ndarray
    scores: np.ndarray
    n_compared: np.ndarray


def build_tree(points: Vectors, leaf_size: int = LEAF_ROWS) -> VPTree:
    """Build a tree with at most ``leaf_size`` rows per leaf. ``leaf_size`` must be at least 2."""
    order = np.arange(len(points.ids))
    n_internal = (1 << ((len(order) - 1) // leaf_size).bit_length()) - 1
    vantages = np.zeros(n_internal, np.int64)
    radii = np.zeros(n_internal)
    node_rows = [order]
    for node in range(n_internal):
        rows = node_rows[node]
        # The row farthest from the parent's vantage point is on the boundary, so it splits well.
        vantages[node] = rows[-1]
        distances = _cosine_to_distance(points.units[rows] @ points.units[rows[-1]])
        rows[:] = rows[np.argsort(distances, kind="stable")]
        radii[node] = np.sort(distances)[len(rows) // 2]
        node_rows += np.split(rows, [len(rows) // 2])
    return VPTree(order, vantages, radii)


def search(
    tree: VPTree,
    points: Vectors,
    queries: Vectors,
    k: int,
    relaxation: np.ndarray | float,
    min_score: np.ndarray | float = -np.inf,
) -> NearestNeighbors:
    """Find each query's ``k`` nearest neighbors, excluding its own id. Ties go to the smaller id.

    A subtree is pruned if ``relaxation`` times its distance lower bound exceeds the current k-th
    best distance. A relaxation of 1 gives an exact search. Above 1, a missed point is at most that
    factor closer than the k-th result. Points with a cosine similarity below ``min_score`` are
    excluded. Both parameters accept a scalar or one value per query.
    """
    all_query_idx = np.arange(len(queries.ids))
    relaxation, min_score = (
        np.broadcast_to(value, len(all_query_idx)) for value in (relaxation, min_score)
    )
    scores = np.repeat(np.nextafter(min_score, -np.inf)[:, None], k, axis=1)
    ids, (initial_leaf, n_compared) = np.zeros(scores.shape, np.int64), np.zeros(
        (2, len(min_score)), np.int64
    )

    # Search the leaf containing each query first, to get an initial bound for pruning the rest.
    for leaf, rows, query_idx in _traverse(
        tree, points, queries, _containing_branch_masks, 0, tree.order, all_query_idx
    ):
        initial_leaf[query_idx], n_compared[query_idx] = leaf, len(rows)
        _update_top_k(points, rows, queries, query_idx, ids, scores)
    reachable_masks = partial(_reachable_branch_masks, scores[:, -1], relaxation)
    for leaf, rows, query_idx in _traverse(
        tree, points, queries, reachable_masks, 0, tree.order, all_query_idx
    ):
        pending_idx = query_idx[initial_leaf[query_idx] != leaf]
        n_compared[pending_idx] += len(rows)
        _update_top_k(points, rows, queries, pending_idx, ids, scores)
    return NearestNeighbors(
        ids, np.where(scores < min_score[:, None], -np.inf, scores), n_compared
    )


def route_queries_to_leaves(
    tree: VPTree, points: Vectors, queries: Vectors, *bounds: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the indices of the queries it contains.

    If ``bounds`` gives score floors and relaxations, route each query to every unpruned leaf.
    """
    branch_masks = (
        partial(_reachable_branch_masks, *bounds)
        if bounds
        else _containing_branch_masks
    )
    leaves = _traverse(
        tree, points, queries, branch_masks, 0, tree.order, np.arange(len(queries.ids))
    )
    return ((leaf, query_idx) for leaf, _, query_idx in leaves)


def _containing_branch_masks(
    _: np.ndarray, beyond: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return beyond < 0, beyond >= 0


def _reachable_branch_masks(
    floors: np.ndarray, relaxations: np.ndarray, who: np.ndarray, beyond: np.ndarray
) -> Iterator[np.ndarray]:
    for lower_bound in (beyond, -beyond):
        yield (lower_bound - _DISTANCE_TOLERANCE) * relaxations[
            who
        ] <= _cosine_to_distance(floors[who])


def _traverse(
    tree: VPTree,
    points: Vectors,
    queries: Vectors,
    branch_masks: Callable,
    node: int,
    rows: np.ndarray,
    who: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(leaf, row indices, query indices)`` for each leaf reached under ``node``.

    ``who`` holds the active query indices. ``branch_masks`` takes them and each query's signed
    distance beyond the node's radius, and returns query masks for the inner and outer child.
    """
    if not len(who):
        return
    if node >= len(tree.radii):
        yield node, rows, who
        return
    signed_distances = (
        _cosine_to_distance(queries.units[who] @ points.units[tree.vantages[node]])
        - tree.radii[node]
    )
    halves = np.split(rows, [len(rows) // 2])
    for child, child_rows, mask in zip(
        (2 * node + 1, 2 * node + 2), halves, branch_masks(who, signed_distances)
    ):
        yield from _traverse(
            tree, points, queries, branch_masks, child, child_rows, who[mask]
        )


def _update_top_k(
    points: Vectors,
    rows: np.ndarray,
    queries: Vectors,
    who: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge a leaf's rows into the top-k ``ids`` and ``scores`` of queries ``who``, in place."""
    is_candidate = (
        queries.units[who] @ points.units[rows].T
        >= scores[who, -1:] - _DISTANCE_TOLERANCE
    )
    has_candidate = is_candidate.any(axis=1)
    who = who[has_candidate]
    query_pos, point_pos = np.nonzero(
        is_candidate[has_candidate] & (queries.ids[who, None] != points.ids[rows])
    )
    exact_scores = np.full((len(who), len(rows)), -np.inf)
    exact_scores[query_pos, point_pos] = _dot_products(
        queries.values[who[query_pos]], points.values[rows[point_pos]]
    ) / (queries.norms[who[query_pos]] * points.norms[rows[point_pos]])
    all_ids = np.hstack(
        [ids[who], np.broadcast_to(points.ids[rows], exact_scores.shape)]
    )
    all_scores = np.hstack([scores[who], exact_scores])
    top_k = np.lexsort((all_ids, -all_scores))[:, : ids.shape[1]]
    ids[who], scores[who] = (
        np.take_along_axis(values, top_k, 1) for values in (all_ids, all_scores)
    )


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing from left to right.

    Unlike a matrix product, this gives bitwise-identical results for equal vectors.
    """
    return np.cumsum(left * right, axis=1)[:, -1]


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
