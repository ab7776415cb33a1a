"""Find maximal repeats in a bounded set of texts using an enhanced suffix array.

Based on Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays"
(2004). Suffixes that share a prefix form a longest common prefix (LCP) interval, and the intervals
nest to form a tree. Each interval is a right-maximal repeat. It is also left-maximal, and therefore
maximal, if it is left-diverse: its suffixes are not all preceded by the same symbol.

The array is sparse. A subtree that is too shallow or not left-diverse contains no maximal repeat,
so its suffixes are pruned before sorting. For near-duplicate texts, this prunes almost all of them.
"""

from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from quayside.llm.batches import Texts, concat_ranges, find_run_boundaries
from quayside.llm.rolling import RabinKarp

# Sentinel left symbol for a text's first suffix and for left-diverse intervals.
_DIVERSE = -1


class Occurrences(NamedTuple):
    """Parallel arrays with one entry per occurrence; ``group`` identifies the repeat."""

    group: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray


def maximal_repeats(
    texts: Texts, has_duplicate: np.ndarray, min_length: int, longest_only: bool = False
) -> Occurrences:
    """Find all occurrences of maximal repeats of at least ``min_length`` bytes.

    Args:
        texts: Texts of at least ``min_length`` bytes. They should not be many times longer than
            that, because suffixes are copied for sorting.
        has_duplicate: Whether each text represents several identical texts, making the entire text
            a repeat.
        longest_only: Return only the longest repeat at each start position. It covers the shorter
            ones, which can number in the hundreds for near-duplicate texts.
    """
    n_suffixes = texts.lengths - min_length + 1
    # Only a duplicate's first suffix has a new left symbol, so append just that one at the end.
    text_ids = np.append(
        np.repeat(np.arange(len(has_duplicate)), n_suffixes),
        np.flatnonzero(has_duplicate),
    )
    positions = np.append(
        concat_ranges(texts.offsets[:-1], n_suffixes), texts.offsets[:-1][has_duplicate]
    )
    starts = positions - texts.offsets[text_ids]
    left_symbols = np.where(
        starts > 0, texts.data[positions - 1].astype(np.int16), _DIVERSE
    )

    candidates = _find_left_diverse_suffixes(
        RabinKarp().windows(texts.data, min_length)[positions], left_symbols
    )
    order, lcp = _sort_suffixes(
        texts.data, positions[candidates], texts.offsets[text_ids[candidates] + 1]
    )
    suffixes = candidates[order]
    lcp = np.where(lcp >= min_length, lcp, 0)
    intervals = list(
        _left_diverse_intervals(lcp.tolist(), left_symbols[suffixes].tolist())
    )
    lengths, interval_starts, sizes = np.array(intervals, np.int64).reshape(-1, 3).T

    rows, groups = (_assign_innermost_intervals if longest_only else _expand_intervals)(
        interval_starts, sizes
    )
    is_original = suffixes[rows] < n_suffixes.sum()
    matches = suffixes[rows[is_original]]
    groups = groups[is_original]
    return Occurrences(groups, text_ids[matches], starts[matches], lengths[groups])


def _find_left_diverse_suffixes(
    prefix_hashes: np.ndarray, left_symbols: np.ndarray
) -> np.ndarray:
    """Group suffixes by prefix hash and return the indices of those in left-diverse groups.

    Hash collisions can only add candidates, which the sort then distinguishes by their bytes.
    """
    order = np.argsort(prefix_hashes)
    boundaries = find_run_boundaries(prefix_hashes[order])
    min_left, max_left = (
        ufunc.reduceat(left_symbols[order], boundaries[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    sizes = np.diff(boundaries)
    return order[
        np.repeat((sizes > 1) & ((min_left < max_left) | (min_left == _DIVERSE)), sizes)
    ]


def _expand_intervals(
    firsts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand intervals into suffix array rows and their interval indices."""
    return concat_ranges(firsts, sizes), np.repeat(np.arange(len(sizes)), sizes)


def _assign_innermost_intervals(
    firsts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each covered row with its innermost interval. Inner intervals must be listed first."""
    groups = np.full((firsts + sizes).max(initial=0), -1)
    for group, (start, size) in reversed(
        list(enumerate(zip(firsts.tolist(), sizes.tolist())))
    ):
        groups[start : start + size] = group
    return np.flatnonzero(groups >= 0), groups[groups >= 0]


def _sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return the sort order of the suffixes and each one's LCP length with its predecessor."""
    content = data.tobytes()
    suffixes = [
        content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    adjacent_pairs = pairwise([b"", *(suffixes[row] for row in order)])
    return order, np.fromiter(starmap(_common_prefix_length, adjacent_pairs), np.int64)


def _common_prefix_length(one: bytes, other: bytes) -> int:
    size = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def _left_diverse_intervals(
    lcp: list[int], left_symbols: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP intervals bottom-up; yield (length, first row, row count) per maximal repeat.

    The stack tracks each open interval's depth, first row and the left symbol seen so far.
    """
    stack = [(0, 0, _DIVERSE)]
    for row, (symbol, next_depth) in enumerate(zip(left_symbols, [*lcp[1:], 0])):
        first_row = row
        while stack and stack[-1][0] >= next_depth:
            depth, first_row, interval_symbol = stack.pop()
            if interval_symbol != symbol:
                symbol = _DIVERSE
            if depth > next_depth and symbol == _DIVERSE:
                yield depth, first_row, row + 1 - first_row
        stack.append((next_depth, first_row, symbol))
