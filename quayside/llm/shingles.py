"""Compute word shingle sets for a batch of texts, represented as sorted 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import (
    Texts,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    sum_segments,
)
from quayside.llm.rolling import BASES

# The low bits of a segment's signature store the depth at which its set was partitioned.
DEPTH_MASK = 63


class ShingleSets(NamedTuple):
    """Distinct shingle hashes per text; text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``size`` words; a shorter text is a single shingle."""
        words = Texts.of(pc.ascii_lower(texts)).words()
        counts = np.minimum(words.counts, np.maximum(words.counts - size + 1, 1))
        shingle_starts = concat_ranges(words.offsets[:-1], counts)
        n_words = np.repeat(words.counts, counts)
        word_hashes = np.pad(words.hashes(), (0, size))
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for position in range(size):
            hashes = _mix_bits(
                hashes + word_hashes[shingle_starts + position] * (position < n_words)
            )
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct_indices = find_run_boundaries(
            np.repeat(np.arange(len(counts)), counts), hashes
        )[:-1]
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[np.ndarray]:
        """Return each set's 128-bit digest as two 64-bit halves."""
        halves = (self.hashes, _mix_bits(self.hashes))
        return [sum_segments(half, self.offsets).view(np.int64) for half in halves]

    def signatures(
        self, start_depths: np.ndarray, n_depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition each set at ``n_depths`` consecutive depths and hash every non-empty segment.

        Depth ``d`` splits the hash space into ``2**d`` equal ranges.

        Returns:
            The offsets of each set's signatures, and the signatures.
        """
        set_ids = np.repeat(np.arange(len(start_depths)), n_depths)
        sizes = self.sizes[set_ids]
        hashes = self.hashes[concat_ranges(self.offsets[set_ids], sizes)]
        depths = np.repeat(
            concat_ranges(start_depths, n_depths).astype(np.uint64), sizes
        )
        hash_set_ids = np.repeat(set_ids, sizes)
        boundaries = find_run_boundaries(
            hash_set_ids, depths, hashes >> 1 >> 63 - depths
        )
        digests = (
            sum_segments(hashes, boundaries) & ~np.uint64(DEPTH_MASK)
            | depths[boundaries[:-1]]
        )
        offsets = np.searchsorted(
            hash_set_ids[boundaries[:-1]], np.arange(len(start_depths) + 1)
        )
        return offsets, digests.view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which each output bit depends on every input bit."""
    for factor in BASES:
        values = (values ^ values >> 32) * np.uint64(factor)
    return values ^ values >> 32
