"""Detect and collapse consecutively repeated word sequences (tandem repeats).

A *run* is a maximal span of words with a smallest period q, meaning that words q apart are
identical. The search is partitioned by period and by position:

1. For each octave (power-of-two range) of periods, a text gets evenly spaced *boundaries*, close
   enough that every run in that octave crosses one. The window of words around a boundary is a
   *tile*; tiles overlap.
2. A tile is pruned before it is built if the first words after its boundary do not recur one period
   later. The remaining tiles become rows and are repartitioned, spreading a long text across tasks.
3. Two Z-functions give, for all periods in the octave at once, how far a repetition extends on
   either side of the boundary (Main and Lorentz, 1984). Each repetition yields a fragment in its tile.
4. Fragments are shuffled by document and period, and adjacent or overlapping ones merge into runs.

Words are compared exactly. Hashes are only used in step 2, where a collision costs one extra tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from quayside.distributed.sizing import deal_out
from quayside.llm.batches import Texts, add_columns, concat_ranges, slice_batches
from quayside.llm.rolling import RabinKarp
from quayside.llm.spans import SOURCE_KEY, with_source_key, split_by_bitmap_filter
from quayside.llm.staging import checkpoint_stage

# Number of words after a boundary that must recur for its tile to be built.
_PROBE_WORDS = 4

_SYMBOL_DTYPE = np.dtype("<i4")

# ``symbols`` holds one integer per word; the first ``n_before`` precede the boundary.
_TILE_SCHEMA = "source long, variant long, octave long, boundary long, n_before long, symbols binary"
_FRAGMENT_SCHEMA = "source long, variant long, period long, start long, end long"


def collapse_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find all runs in each document's full ``text`` and keep only the first period of each.

    A word is dropped if it falls after the first period of any run; runs may overlap and nest.
    A null text has no runs and stays null. Rows with a duplicate or null ``doc_id`` are each
    processed using their own text. Task memory is proportional to the task's longest text.

    Args:
        min_length: Minimum number of words in a run.
        min_repeats: Minimum number of complete periods in a run. Must be at least 2.

    Returns:
        ``docs`` with ``runs`` (``start``, ``period`` and ``length`` in words, in that order) and
        ``collapsed_text``, in which the remaining words keep their trailing whitespace.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    keyed_docs = with_source_key(docs)
    finder = _PeriodicRunFinder(min_length, min_repeats)
    runs = checkpoint_stage(
        docs.sparkSession,
        lambda: finder.runs(keyed_docs.select(*SOURCE_KEY, "document.text")),
    )
    candidates, unmatched = split_by_bitmap_filter(
        keyed_docs.selectExpr("*", "document.text"), runs
    )
    collapsed_docs = add_columns(
        candidates.join(runs, SOURCE_KEY, "left"),
        _collapse_batch,
        "collapsed_text string",
    )
    collapsed_text = when(isnull("runs"), col("text")).otherwise(col("collapsed_text"))
    document = col("document").withField("runs", coalesce("runs", array()))
    return (
        collapsed_docs.unionByName(unmatched, allowMissingColumns=True)
        .select(document.withField("collapsed_text", collapsed_text).alias("document"))
        .select("document.*")
    )


def z_function(symbols: list[int], n_positions: int) -> list[int]:
    """Return the first ``n_positions`` Z-values.

    Value i is the length of the longest common prefix of ``symbols`` and ``symbols[i:]``.
    """
    n = len(symbols)
    lengths, left, right = [n], 0, 0
    for position in range(1, min(n_positions, n)):
        length = lengths[position - left] if position < right else 0
        if position + length >= right:
            left, right = position, max(right, position)
            while right < n and symbols[right] == symbols[right - left]:
                right += 1
            length = right - left
        lengths.append(length)
    return lengths


@dataclass(frozen=True)
class _PeriodicRunFinder:
    """Implements the run detection algorithm described in the module docstring.

    A word *matches* if it equals the word one period later. A run is a maximal interval of matches
    plus the following period. Octave ``k`` covers the periods from ``2**k`` to ``2**(k + 1) - 1``.
    """

    min_length: int
    min_repeats: int

    def runs(self, texts: DataFrame) -> DataFrame:
        """Return ``runs`` for each ``SOURCE_KEY`` that has any. No group exceeds one document."""
        tiles = deal_out(
            texts.mapInArrow(self._tiles, _TILE_SCHEMA),
            *SOURCE_KEY,
            "octave",
            "boundary"
        )
        fragments = tiles.mapInArrow(self._solve, _FRAGMENT_SCHEMA)
        window = Window.partitionBy(*SOURCE_KEY, "period").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        run_no = count_if("after_gap").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        min_run_length = greatest(
            lit(self.min_length), self.min_repeats * col("period")
        )
        sorted_runs = sort_array(collect_list(struct("start", "period", "length")))
        return (
            fragments.withColumn("after_gap", col("start") > prev_max_end)
            .withColumn("run_no", run_no)
            .groupBy(*SOURCE_KEY, "period", "run_no")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .withColumn("length", expr("end - start + period"))
            .filter(col("length") >= min_run_length)
            .groupBy(*SOURCE_KEY)
            .agg(sorted_runs.alias("runs"))
        )

    def _least_matches(self, octave: int) -> int:
        """Return a lower bound on the number of matches in any run of this octave.

        A tile tests this many positions after its boundary.
        """
        return max(
            self.min_length - (2 << octave) + 1, (self.min_repeats - 1) << octave
        )

    def _tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RabinKarp()
        probe_length = min(_PROBE_WORDS, *map(self._least_matches, range(_PROBE_WORDS)))
        for batch in slice_batches(batches):
            words = Texts.of(batch["text"]).words()
            symbols = (
                words.strings.dictionary_encode()
                .indices.to_numpy()
                .astype(_SYMBOL_DTYPE)
            )
            probe_hashes = hasher.windows(
                np.pad(symbols.astype(np.uint64), (0, len(symbols))), probe_length
            )
            for octave in count():
                min_period = 1 << octave
                min_matches = self._least_matches(octave)
                rows = np.flatnonzero(words.counts >= min_period + min_matches)
                if not len(rows):
                    break
                # This stride ensures that any ``min_matches`` consecutive matches contain a full probe.
                stride = min_matches - probe_length + 1
                n_tiles = (words.counts[rows] - min_period - probe_length) // stride + 1
                boundaries = concat_ranges(np.zeros_like(n_tiles), n_tiles) * stride
                rows = np.repeat(rows, n_tiles)
                positions = words.offsets[rows] + boundaries
                shifted_hashes = sliding_window_view(probe_hashes, min_period)[
                    positions + min_period
                ]
                has_repeat = (shifted_hashes == probe_hashes[positions, None]).any(
                    axis=1
                )
                rows, boundaries, positions = (
                    rows[has_repeat],
                    boundaries[has_repeat],
                    positions[has_repeat],
                )
                n_before = np.minimum(boundaries, stride)
                ends = np.minimum(
                    positions + min_matches + 2 * min_period - 1,
                    words.offsets[rows + 1],
                )
                packed_symbols = (
                    symbols[start:end].tobytes()
                    for start, end in zip(positions - n_before, ends)
                )
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(rows) for name in SOURCE_KEY},
                        "octave": np.full(len(rows), octave),
                        "boundary": boundaries,
                        "n_before": n_before,
                        "symbols": pa.array(packed_symbols, pa.binary()),
                    }
                )

    def _solve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "symbols"):
            tiles = zip(*batch.drop_columns(SOURCE_KEY).to_pydict().values())
            fragments = [
                (row, *fragment)
                for row, tile in enumerate(tiles)
                for fragment in self._fragments(*tile)
            ]
            rows, *columns = np.array(fragments, np.int64).reshape(-1, 4).T
            key_columns = [batch[name].take(rows) for name in SOURCE_KEY]
            yield pa.record_batch(
                [*key_columns, *columns], [*SOURCE_KEY, "period", "start", "end"]
            )

    def _fragments(
        self, octave: int, boundary: int, n_before: int, packed_symbols: bytes
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(period, start, end)`` for the match intervals that cross a tile's boundary."""
        symbols = np.frombuffer(packed_symbols, _SYMBOL_DTYPE).tolist()
        min_period = 1 << octave
        z_forward = z_function(symbols[n_before:], 2 * min_period)
        periods = list(_primitive_periods(z_forward, min_period))
        if not periods:
            return
        # Scan backwards from the boundary, and from the boundary shifted by the longest period.
        prefix = symbols[:n_before]
        shifted = symbols[periods[0] : n_before + periods[-1]]
        origin = n_before + 1 + periods[-1]
        z_backward = z_function(
            [*prefix[::-1], -1, *shifted[::-1], -2], origin - periods[0] + 1
        )
        for period in periods:
            n_left = z_backward[origin - period]
            n_right = z_forward[period]
            is_truncated = n_left == n_before or n_before + period + n_right == len(
                symbols
            )
            if is_truncated or n_left + n_right >= self._least_matches(octave):
                yield period, boundary - n_left, boundary + n_right


def _primitive_periods(z_values: list[int], min_period: int) -> Iterator[int]:
    """Yield periods >= ``min_period`` that match at the boundary and aren't multiples of another."""
    smallest_period = 1
    for period in range(min_period, len(z_values)):
        if z_values[period]:
            while smallest_period + z_values[smallest_period] < period:
                smallest_period += 1
            if smallest_period == period or period % smallest_period:
                yield period


def _collapse_batch(batch: pa.RecordBatch) -> list[pa.Array]:
    texts = Texts.of(batch["text"])
    runs = batch["runs"].flatten()
    words = texts.words()
    rows = pc.list_parent_indices(batch["runs"]).to_numpy()
    start, period, length = (field.to_numpy() for field in runs.flatten())
    positions = np.append(words.starts, len(texts.data))
    drop_starts, drop_ends = (
        np.sort(
            np.minimum(
                positions[words.offsets[rows] + start + n], texts.offsets[rows + 1]
            )
        )
        for n in (period, length)
    )
    # Sorting starts and ends independently preserves the union of the ranges.
    drop_starts[1:] = np.maximum(drop_starts[1:], drop_ends[:-1])
    return [texts.without(drop_starts, drop_ends).to_arrow()]
