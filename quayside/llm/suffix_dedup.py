"""Find and remove long byte strings that occur more than once in a corpus.

Identical windows are co-located in shards, which avoids building a corpus-wide suffix array:

1. Every window of ``min_length`` bytes has an *anchor* (minimizer), the minimum hash of its shorter
   substrings. Identical windows have the same anchor and adjacent windows usually share one, so a
   text splits into overlapping *segments* with one anchor each.
2. Segments whose anchor occurs only once contain no repeat and are dropped. Identical segments are
   deduplicated, so any number of copies costs the same as two.
3. The rest are sharded by anchor, and each shard's enhanced suffix array gives its maximal repeats.
4. A hot anchor, shared by too many distinct segments (e.g. at the edge of a very common passage),
   would skew its shard. Its segments are processed recursively with longer anchors. The final
   anchor is the entire window, at which point all segments with that anchor are identical.

Anchors only determine which bytes are compared. Repeats are always confirmed on the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, decode, pmod, struct, substring

from quayside.distributed.joins import join_group_aggregates, lookup_join
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import deal_out
from quayside.llm.batches import (
    Texts,
    add_columns,
    concat_ranges,
    find_run_boundaries,
    slice_batches,
)
from quayside.llm.rolling import RabinKarp, window_minima
from quayside.llm.spans import (
    SOURCE_KEY,
    flatten_spans,
    with_source_key,
    merge_spans,
    split_by_bitmap_filter,
    with_removed_spans,
)
from quayside.llm.staging import shuffle_partitions, checkpoint_stage
from quayside.llm.suffix_array import Occurrences, maximal_repeats
from quayside.sinks.files import group_consecutive_rows

# Anchors with more distinct segments than this are split using longer anchors.
MAX_SEGMENTS_PER_ANCHOR = 512

# A repeat counts as a passage if it reaches either the word or the byte threshold.
PASSAGE_WORDS, PASSAGE_BYTES = 51, 400

_SHARD_BYTES = 2**17
_WINDOWS_PER_HASH_BATCH = 2**17

# The two 64-bit halves of a segment's 128-bit digest.
_SEGMENT_KEY = ["high", "low"]


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    whole_characters: bool = False,
    max_segments: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs elsewhere.

    Texts are compared as UTF-8 bytes, with null treated as empty. Occurrences may be in the same
    text and may overlap, but never span two texts. Repeats are detected against the original input
    and all occurrences are removed, including the first. Every row is a separate document regardless
    of ``doc_id``, so duplicate rows count as repeats. Memory per task is proportional to its longest
    text.

    Args:
        whole_characters: Also drop the remaining bytes of partially removed characters, so that
            ``kept_bytes`` is valid UTF-8. Does not affect ``removed``.
        max_segments: Limits the work per task; does not affect the result.

    Returns:
        ``docs`` with ``removed`` (maximal ranges of byte positions) and ``kept_bytes``.
    """
    return remove_marked_ranges(
        mark_repeats(docs, min_length, max_segments), whole_characters
    )


def mark_repeats(
    docs: DataFrame, min_length: int = 400, max_segments: int = MAX_SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Add the ``removed`` ranges of :func:`remove_repeats` to ``docs`` without removing any text."""
    keyed_docs = with_source_key(docs)
    search = _RepeatSearch(min_length, max_segments, by_group=False)
    spans = checkpoint_stage(
        docs.sparkSession, lambda: merge_spans(search.in_documents(keyed_docs))
    )
    return with_removed_spans(keyed_docs, spans)


def mark_passages(
    docs: DataFrame, min_words: int = PASSAGE_WORDS, min_bytes: int = PASSAGE_BYTES
) -> DataFrame:
    """Like :func:`mark_repeats`, for ranges of at least ``min_words`` words or ``min_bytes`` bytes.

    Shorter repeats, such as a licence line, are left unmarked. The minimum search length assumes
    ``min_words`` two-letter words, so passages of even shorter words are missed.
    ``text`` may be a string or binary column.
    """

    def is_passage(span: Column) -> Column:
        start, length = (n.cast("int") for n in (span.start + 1, span.end - span.start))
        repeat = substring(col("text").cast("binary"), start, length)
        return (length >= min_bytes) | has_min_words(repeat, min_words)

    marked_docs = mark_repeats(docs, min(3 * min_words - 1, min_bytes))
    return marked_docs.withColumn("removed", F.filter("removed", is_passage))


def remove_marked_ranges(
    marked_docs: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Add a ``kept_bytes`` column containing each text without its ``removed`` ranges."""
    return add_columns(
        marked_docs,
        lambda batch: [_remove_ranges(batch, whole_characters)],
        "kept_bytes binary",
    )


def has_min_words(utf8: Column, n_words: int) -> Column:
    """Return whether the bytes in ``utf8`` contain at least ``n_words`` words."""
    return decode(utf8, "ISO-8859-1").rlike(rf"\A(?:\s*+\S++){{{n_words}}}")


def repeat_groups(
    docs: DataFrame, min_length: int = 400, max_segments: int = MAX_SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Return all occurrences of the repeats that :func:`remove_repeats` would remove.

    Repeats are maximal within segments, so a long repeat is reported as overlapping parts.

    Returns:
        ``group`` (a digest of the repeated bytes), ``doc_id`` (zero for null), ``start``, ``end``.
    """
    search = _RepeatSearch(min_length, max_segments, by_group=True)
    occurrences = checkpoint_stage(
        docs.sparkSession, lambda: search.in_documents(with_source_key(docs))
    )
    return occurrences.select("group", col("source").alias("doc_id"), "start", "end")


@dataclass(frozen=True)
class _RepeatSearch:
    """Implements the repeat search described in the module docstring.

    Attributes:
        by_group: Report each group's occurrences instead of only the range they cover per segment.
            A segment is shorter than two repeats, so the covered range is always contiguous.
    """

    min_length: int
    max_segments: int
    by_group: bool

    def in_documents(self, keyed_docs: DataFrame) -> DataFrame:
        if self.min_length < 1:
            raise ValueError("a repeat holds at least one byte")
        texts = keyed_docs.selectExpr(
            *SOURCE_KEY, "binary(document.text) AS bytes", "1L AS copies"
        )
        window_size = self.min_length
        return self._in_texts(
            texts,
            *sorted(
                {max(window_size // 3, 1), window_size - window_size // 12, window_size}
            ),
        )

    def _in_texts(
        self, texts: DataFrame, anchor_length: int, *next_anchor_lengths: int
    ) -> DataFrame:
        """Return repeat ranges keyed by ``SOURCE_KEY``, given each text's ``bytes`` and ``copies``."""
        occurrences = checkpoint_stage(
            texts.sparkSession,
            lambda: _shared_segments(texts, self.min_length, anchor_length),
        )
        segments = materialize(
            occurrences.groupBy("anchor", *_SEGMENT_KEY, "bytes").agg(
                F.sum("copies").alias("copies")
            )
        )
        segment_repeats = materialize(self._in_segments(segments, next_anchor_lengths))
        segment_offsets = occurrences.select(
            *SOURCE_KEY, *_SEGMENT_KEY, col("start").alias("origin")
        )
        joined = lookup_join(
            segment_offsets,
            segment_repeats,
            _SEGMENT_KEY,
            "inner",
            [*SOURCE_KEY, "origin"],
        )
        text_repeats = joined.withColumns(
            {name: col(name) + col("origin") for name in ("start", "end")}
        )
        return text_repeats.drop(*_SEGMENT_KEY, "origin")

    def _in_segments(
        self, segments: DataFrame, next_anchor_lengths: tuple[int, ...]
    ) -> DataFrame:
        anchor_counts = segments.groupBy("anchor").count()
        hot_anchors = (
            materialize(anchor_counts.filter(col("count") > self.max_segments))
            if next_anchor_lengths
            else None
        )
        if hot_anchors is None or hot_anchors.isEmpty():
            return _scan_shards(segments, self.min_length, self.by_group)
        regular_segments, hot_segments = (
            lookup_join(segments, hot_anchors, ["anchor"], how, _SEGMENT_KEY)
            for how in ("anti", "semi")
        )
        hot_repeats = self._in_texts(
            hot_segments.withColumnsRenamed(dict(zip(_SEGMENT_KEY, SOURCE_KEY))),
            *next_anchor_lengths,
        )
        if not self.by_group:
            range_aggs = F.min("start").alias("start"), F.max("end").alias("end")
            hot_repeats = hot_repeats.groupBy(*SOURCE_KEY).agg(*range_aggs)
        return _scan_shards(
            regular_segments, self.min_length, self.by_group
        ).unionByName(
            hot_repeats.withColumnsRenamed(dict(zip(SOURCE_KEY, _SEGMENT_KEY)))
        )


def _scan_shards(segments: DataFrame, min_length: int, by_group: bool) -> DataFrame:
    """Find maximal repeats in distinct segments; return ``_SEGMENT_KEY``, ``start`` and ``end``."""
    build_output, extra_schema = (
        (_groups, ", group string") if by_group else (_covered_ranges, "")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in group_consecutive_rows(batches, "shard"):
            shard = pa.concat_batches(list(shard_batches))
            texts = Texts.of(shard["bytes"])
            has_duplicate = shard["copies"].to_numpy() > 1
            occurrences = maximal_repeats(
                texts, has_duplicate, min_length, not by_group
            )
            yield build_output(shard, occurrences)

    n_bytes = segments.count() * min_length * 4 // 3
    shard = pmod(
        F.hash("anchor"), max(shuffle_partitions(segments), n_bytes // _SHARD_BYTES)
    )
    return (
        deal_out(segments.withColumn("shard", shard), "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(scan, f"high long, low long, start long, end long{extra_schema}")
    )


def _shared_segments(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with their offsets, bytes and digests."""

    def find_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RabinKarp()
        for batch in slice_batches(batches, "bytes"):
            yield _segment_bounds(batch, hasher, min_length, anchor_length)

    def find_shared_bounds() -> DataFrame:
        bounds = materialize(
            texts.mapInArrow(
                find_bounds, f"{location_schema}, end long, sightings long"
            )
        )
        shared_anchors = (
            bounds.groupBy("anchor").agg(F.sum("sightings").alias("n")).filter("n > 1")
        )
        return (
            join_group_aggregates(
                bounds,
                shared_anchors,
                ["anchor"],
                "n",
                "left_semi",
                [*SOURCE_KEY, "start"],
            )
            .groupBy(*SOURCE_KEY)
            .agg(collect_set(struct("start", "end", "anchor")).alias("segments"))
        )

    texts = texts.select(*SOURCE_KEY, "bytes", "copies")
    location_schema = "source long, variant long, anchor long, start long"
    shared_bounds = checkpoint_stage(texts.sparkSession, find_shared_bounds)
    candidates, _ = split_by_bitmap_filter(texts, shared_bounds)
    return candidates.join(shared_bounds, SOURCE_KEY).mapInArrow(
        _extract_segment_bytes,
        f"{location_schema}, high long, low long, copies long, bytes binary",
    )


def _segment_bounds(
    batch: pa.RecordBatch, hasher: RabinKarp, min_length: int, anchor_length: int
) -> pa.RecordBatch:
    """Split texts into segments so that each window belongs to exactly one segment."""
    texts = Texts.of(batch["bytes"])
    max_windows = min_length - anchor_length + 1
    changes, anchors = _anchor_changes(texts.data, hasher, min_length, anchor_length)
    start_limits = texts.offsets[:-1] + np.maximum(texts.lengths - min_length + 1, 0)
    boundaries = np.unique(np.concatenate([changes, texts.offsets, start_limits]))
    rows = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    rows, run_starts, run_ends = (
        rows[in_bounds],
        boundaries[:-1][in_bounds],
        boundaries[1:][in_bounds],
    )
    anchors = anchors[np.searchsorted(changes, run_starts, "right") - 1]

    # In periodic text the same anchor recurs every few bytes. Merge those runs, then split evenly.
    merged_bounds = find_run_boundaries(rows, anchors)
    n_parts = (
        run_ends[merged_bounds[1:] - 1]
        - run_starts[merged_bounds[:-1]]
        + max_windows
        - 1
    ) // max_windows
    first_run = np.repeat(merged_bounds[:-1], n_parts)
    last_run = np.repeat(merged_bounds[1:] - 1, n_parts)
    starts = run_starts[first_run] + max_windows * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    rows = rows[first_run]
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in SOURCE_KEY},
            "anchor": anchors[first_run],
            "start": starts - texts.offsets[rows],
            "end": np.minimum(starts + max_windows, run_ends[last_run])
            + min_length
            - 1
            - texts.offsets[rows],
            "sightings": (last_run - first_run + 1) * batch["copies"].to_numpy()[rows],
        }
    )


def _anchor_changes(
    data: np.ndarray, hasher: RabinKarp, min_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and their anchor hashes."""
    results = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(data) - min_length + 1, _WINDOWS_PER_HASH_BATCH):
        chunk = data[offset : offset + _WINDOWS_PER_HASH_BATCH + min_length - 1]
        hashes = hasher.windows(chunk, anchor_length).view(np.int64)
        # Pack the position into the low 32 bits of each hash so the minimum also gives the argmin.
        packed = hashes & ~0xFFFFFFFF | np.arange(len(hashes))
        minima = window_minima(packed, min_length - anchor_length + 1)
        windows = find_run_boundaries(minima)[:-1]
        positions = minima[windows] & 0xFFFFFFFF
        results.append(
            np.array([offset + windows, offset + positions, hashes[positions]])
        )
    windows, positions, anchors = np.hstack(results)
    changes = find_run_boundaries(positions)[:-1]
    return windows[changes], anchors[changes]


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes"):
        rows, starts, ends = flatten_spans(batch["segments"])
        segment_bytes = _slice_bytes(batch["bytes"], rows, starts, ends)
        high, low = (
            np.frombuffer(b"".join(map(_digest, segment_bytes)), "<i8").reshape(-1, 2).T
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in SOURCE_KEY},
                "anchor": batch["segments"].flatten().field("anchor"),
                "start": starts,
                "high": high,
                "low": low,
                "copies": batch["copies"].take(rows),
                "bytes": pa.array(segment_bytes, pa.binary()),
            }
        )


def _groups(shard: pa.RecordBatch, found: Occurrences) -> pa.RecordBatch:
    ends = found.start + found.length
    first_indices = np.unique(found.group, return_index=True)[1]
    repeats = _slice_bytes(
        shard["bytes"],
        found.text[first_indices],
        found.start[first_indices],
        ends[first_indices],
    )
    digests = pa.array([_digest(repeat).hex() for repeat in repeats], pa.string())
    segment_keys = {name: shard[name].take(found.text) for name in _SEGMENT_KEY}
    return pa.record_batch(
        {
            **segment_keys,
            "start": found.start,
            "end": ends,
            "group": digests.take(found.group),
        }
    )


def _covered_ranges(shard: pa.RecordBatch, found: Occurrences) -> pa.RecordBatch:
    starts = np.full(len(shard), np.iinfo(np.int64).max)
    ends = np.zeros(len(shard), np.int64)
    np.minimum.at(starts, found.text, found.start)
    np.maximum.at(ends, found.text, found.start + found.length)
    segment_keys = {name: shard[name] for name in _SEGMENT_KEY}
    return pa.record_batch({**segment_keys, "start": starts, "end": ends}).filter(
        ends > 0
    )


def _slice_bytes(
    column: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    texts = column.to_pylist()
    spans = zip(rows.tolist(), starts.tolist(), ends.tolist())
    return [texts[row][start:end] for row, start, end in spans]


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=16).digest()


def _remove_ranges(batch: pa.RecordBatch, whole_characters: bool) -> pa.Array:
    texts = Texts.of(batch["text"])
    rows, starts, ends = flatten_spans(batch["removed"])
    starts = starts + texts.offsets[rows]
    ends = ends + texts.offsets[rows]
    if whole_characters:
        is_char_boundary = np.append(texts.data & 0xC0 != 0x80, True)
        is_char_boundary[texts.offsets] = True
        for positions, step in ((starts, -1), (ends, 1)):
            while (is_continuation := ~is_char_boundary[positions]).any():
                positions += step * is_continuation
        starts[1:] = np.maximum(starts[1:], ends[:-1])
    return texts.without(starts, ends).to_arrow()
