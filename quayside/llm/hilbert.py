"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, with ``bits`` bits per coordinate.

    Consecutive indices are adjacent cells. A row's coordinates may use at most 63 bits in total.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code: XOR each with the previous decoded bit.
            keys = keys << 1 | (axis >> bit ^ keys) & 1
    return keys
