"""Rolling hashes and sliding-window minima, with runtime nearly independent of window size."""

import numpy as np

# Two odd 64-bit multipliers with well-mixed bits, used to compute independent hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


class RabinKarp:
    """Polynomial rolling hash modulo 2**64, computed from differences of prefix hashes."""

    def __init__(self, base: int = BASES[0]):
        self._base = base
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def windows(self, values: np.ndarray, size: int) -> np.ndarray:
        """Return the hash of every full window ``values[i:i + size]``."""
        n = len(values)
        if n < size:
            return np.empty(0, np.uint64)
        if len(self._powers) < n:
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(n, factor, np.uint64))
                for factor in (self._base, pow(self._base, -1, 2**64))
            )
        prefix_hashes = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self._inverse_powers[:n], out=prefix_hashes[1:])
        return (prefix_hashes[size:] - prefix_hashes[:-size]) * self._powers[
            size - 1 : n
        ]


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of every full window ``values[i:i + size]``."""
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
