"""Build and merge sorted, compressed spill runs of pair-document records.

Each pair is packed into a 64-bit key with its B id in the high 32 bits, so sorting by key groups
pairs by B id. A run consists of two zstd frames: a *directory* with one entry per pair (link count
and record count), and the (document, link count) *records* in the same pair order.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard

from quayside.llm.batches import find_run_boundaries

TOKEN_ID_BITS = 32

RECORD_DTYPE = np.dtype([("document", "<u2"), ("links", "<u4")])
ENTRY_DTYPE = np.dtype([("pair", "<i8"), ("links", "<i8"), ("records", "<i8")])
TOTAL_DTYPE = np.dtype([("pair", "<i8"), ("links", "<i8"), ("is_best", "?")])

# Records reference a document by its 16-bit index within the spilled batch.
MAX_DOCUMENTS = 2**16

_ENTRIES_PER_READ = 1024


def partition(
    pairs: np.ndarray, records: np.ndarray, radix_bits: int
) -> Iterator[tuple[int, bytes, bytes]]:
    """Partition records by the low bits of the B id; yield sorted (radix, directory, records) runs."""
    radixes = pairs >> TOKEN_ID_BITS & (1 << radix_bits) - 1
    order = np.argsort(
        radixes.astype(np.min_scalar_type(1 << radix_bits)), kind="stable"
    )
    radix_bounds = find_run_boundaries(radixes[order])
    for start, end in zip(radix_bounds[:-1], radix_bounds[1:]):
        indices = order[start:end]
        indices = indices[np.argsort(pairs[indices], kind="stable")]
        run = records[indices]
        pair_bounds = find_run_boundaries(pairs[indices])
        links = np.add.reduceat(run["links"], pair_bounds[:-1], dtype=np.int64)
        directory = np.rec.fromarrays(
            [pairs[indices[pair_bounds[:-1]]], links, np.diff(pair_bounds)], ENTRY_DTYPE
        )
        yield int(radixes[indices[0]]), compress(directory), compress(run)


def merge_directories(directories: Iterable[bytes]) -> bytes:
    """Merge directories into one, summing the link and record counts of each pair."""
    return compress(np.fromiter(_merge_entries(directories), ENTRY_DTYPE))


def final_totals(directories: Iterable[bytes]) -> bytes:
    """Merge all directories of a radix partition and flag the pairs with the most links per B id."""

    def flag_best_pairs() -> Iterator[tuple[int, int, bool]]:
        for _, entries in groupby(
            _merge_entries(directories), lambda entry: entry[0] >> TOKEN_ID_BITS
        ):
            candidates = list(entries)
            max_links = max(links for _, links, _ in candidates)
            yield from (
                (pair, links, links == max_links) for pair, links, _ in candidates
            )

    return compress(np.fromiter(flag_best_pairs(), TOTAL_DTYPE))


def add_contributions(
    sums: np.ndarray, totals: bytes, directory: bytes, records: bytes
) -> None:
    """Accumulate a run's per-document sums in place.

    ``sums[0]`` receives the links of best pairs, and ``sums[1]`` all links weighted by pair total.
    """
    pair_totals, entries, run = map(
        expand, (totals, directory, records), (TOTAL_DTYPE, ENTRY_DTYPE, RECORD_DTYPE)
    )
    entry_totals = pair_totals[np.searchsorted(pair_totals["pair"], entries["pair"])]
    documents = run["document"].astype(np.intp)
    links = run["links"].astype(np.int64)
    for row, field in zip(sums, ("is_best", "links")):
        np.add.at(
            row, documents, links * np.repeat(entry_totals[field], entries["records"])
        )


def compress(rows: np.ndarray) -> bytes:
    return zstandard.compress(rows.tobytes(), 1)


def expand(frame: bytes, layout: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(frame), layout)


def _merge_entries(directories: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
    """Stream a k-way merge of the directories, yielding one aggregated entry per pair in key order."""
    for pair, entries in groupby(
        heapq.merge(*map(_read_entries, directories)), itemgetter(0)
    ):
        _, link_counts, record_counts = zip(*entries)
        yield pair, sum(link_counts), sum(record_counts)


def _read_entries(directory: bytes) -> Iterator[tuple[int, int, int]]:
    with zstandard.ZstdDecompressor().stream_reader(directory) as stream:
        while block := stream.read(_ENTRIES_PER_READ * ENTRY_DTYPE.itemsize):
            yield from np.frombuffer(block, ENTRY_DTYPE).tolist()
