"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Each leaf holds the rank and position of the pair that starts there, and each internal node the
minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge
updates three leaves, so a piece of n bytes takes O(n log n) steps. Trees of the same height share
arrays and are updated with vectorized operations; pieces of an uncommon size, such as very long
ones, are merged individually.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from quayside.llm.batches import concat_ranges

# Sentinel for slots with no symbol: padding after a piece, and slots freed by a merge.
EMPTY_SLOT = -1

_NO_MERGE = np.iinfo(np.int64).max

# With fewer trees than this, the overhead of array operations outweighs the speedup.
_MIN_TREES_TO_VECTORIZE = 16


class Merges(NamedTuple):
    """A vocabulary's merge rules in rank order: token id ``pairs`` and their merged token ids."""

    pairs: pd.Index
    results: np.ndarray
    rank_of: dict[int, int]

    @classmethod
    def of(cls, triples: list[tuple[int, int, int]]) -> "Merges":
        left_ids, right_ids, merged_ids = np.array(triples, np.int64).reshape(-1, 3).T
        pairs = pd.Index(left_ids << 32 | right_ids)
        return cls(
            pairs, merged_ids, {pair: rank for rank, pair in enumerate(pairs.tolist())}
        )

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        return self.pairs.get_indexer(left_ids << 32 | right_ids)


class SegmentTrees:
    """A batch of min segment trees, each over ``2**height`` consecutive leaves."""

    def __init__(self, leaves: np.ndarray, height: int):
        self._levels = [leaves]
        for _ in range(height):
            children = self._levels[-1]
            self._levels.append(np.minimum(children[0::2], children[1::2]))

    @property
    def roots(self) -> np.ndarray:
        return self._levels[-1]

    def update(self, leaf_indices: np.ndarray, values: np.ndarray) -> None:
        """Set the given leaves and recompute their ancestors."""
        self._levels[0][leaf_indices] = values
        nodes = leaf_indices
        for children, parents in zip(self._levels, self._levels[1:]):
            values = np.minimum(children[nodes], children[nodes ^ 1])
            nodes = nodes >> 1
            parents[nodes] = values


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> np.ndarray:
    """Merge each piece ``symbols[offsets[i]:offsets[i + 1]]`` until no mergeable pair remains.

    Returns:
        The symbols, with each token in the slot of its first byte and ``EMPTY_SLOT`` elsewhere.
    """
    merged = np.empty(len(symbols), np.int64)
    lengths = np.diff(offsets)
    # Each tree has at least one padding leaf, so an empty slot separates consecutive pieces.
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights).tolist():
        pieces = np.flatnonzero(heights == height)
        source_indices = concat_ranges(offsets[pieces], lengths[pieces])
        slots = concat_ranges(np.arange(len(pieces)) << height, lengths[pieces])
        padded = np.full(len(pieces) << height, EMPTY_SLOT, np.int64)
        padded[slots] = symbols[source_indices]
        if len(pieces) >= _MIN_TREES_TO_VECTORIZE:
            _merge_vectorized(padded, height, merges)
        else:
            for piece in padded.reshape(len(pieces), -1):
                piece[:] = _merge_scalar(piece.tolist(), merges)
        merged[source_indices] = padded[slots]
    return merged


def _merge_vectorized(symbols: np.ndarray, height: int, merges: Merges) -> None:
    slots = np.arange(len(symbols))
    prev_slot = np.roll(slots, 1)
    next_slot = np.roll(slots, -1)

    def compute_leaves(positions: np.ndarray) -> np.ndarray:
        ranks = merges.ranks(symbols[positions], symbols[next_slot[positions]])
        return np.where(ranks < 0, _NO_MERGE, ranks << 32 | positions)

    trees = SegmentTrees(compute_leaves(slots), height)
    while len(best := trees.roots[trees.roots != _NO_MERGE]):
        left = best & 0xFFFFFFFF
        right = next_slot[left]
        symbols[left], symbols[right] = merges.results[best >> 32], EMPTY_SLOT
        next_slot[left] = next_slot[right]
        prev_slot[next_slot[right]] = left
        changed = np.concatenate([prev_slot[left], left, right])
        trees.update(changed, compute_leaves(changed))


def _merge_scalar(symbols: list[int], merges: Merges) -> list[int]:
    """Merge one piece using a list-backed tree: node ``i`` has children ``2*i`` and ``2*i + 1``."""
    size = len(symbols)
    prev_slot = [size - 1, *range(size - 1)]
    next_slot = [*range(1, size), 0]

    def compute_leaf(position: int) -> int:
        rank = merges.rank_of.get(
            symbols[position] << 32 | symbols[next_slot[position]]
        )
        return _NO_MERGE if rank is None else rank << 32 | position

    tree = [_NO_MERGE] * size + [compute_leaf(position) for position in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while (best := tree[1]) != _NO_MERGE:
        left = best & 0xFFFFFFFF
        right = next_slot[left]
        symbols[left], symbols[right] = int(merges.results[best >> 32]), EMPTY_SLOT
        next_slot[left] = next_slot[right]
        prev_slot[next_slot[right]] = left
        for position in (prev_slot[left], left, right):
            node = size + position
            value = compute_leaf(position)
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])
    return symbols
