"""Remove word sequences that already occur in an earlier document.

Each fixed-size sliding window of words gets a Rabin-Karp hash. For each occurrence of a hash, Spark
counts the occurrences in earlier documents, and duplicate windows are merged into maximal spans.
Only a window's first occurrence per document is counted; the rest are matched during removal.

There is one window per word in the corpus, so windows are packed into arrays for the shuffle, at
12 bytes each. One hash selects the shard and a second identifies the window within it. Shard size
does not grow with the corpus, so the collision probability per window stays below 2**-42.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, posexplode, rank

from quayside.llm.batches import (
    Texts,
    add_columns,
    to_list_array,
    concat_ranges,
    find_run_boundaries,
    slice_batches,
)
from quayside.llm.rolling import BASES, RabinKarp
from quayside.llm.spans import (
    SOURCE_KEY,
    flatten_spans,
    with_source_key,
    merge_spans,
    with_removed_spans,
)
from quayside.llm.staging import shuffle_partitions, checkpoint_stage

_TEXT_BYTES_PER_TASK = 8 * 2**20
_TEXT_BYTES_PER_SLICE = 4 * 2**20
_SHARDS_PER_TASK = 8

# `place` packs the low 16 bits of the doc id and start position; the high bits are stored per row.
_PACKED_SCHEMA = (
    "shard int, settled boolean, doc_high long, variant long, start_high long, "
    "hash array<long>, place array<int>"
)


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Duplicates are detected against the original input, and repeats within a single document do not
    count. Texts shorter than one window are unchanged, as are rows with a null ``doc_id``, which
    cannot be ordered. Rows that share a ``doc_id`` are not deduplicated against each other.
    Memory per task is proportional to its longest text.

    Returns:
        ``docs`` with ``removed`` (maximal ranges of word positions), ``n_words``, ``n_removed`` and
        ``kept_text``, in which the remaining words keep their trailing whitespace.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    keyed_docs = with_source_key(docs)
    start_spans = checkpoint_stage(
        docs.sparkSession,
        lambda: merge_spans(_find_repeated_windows(keyed_docs, window)),
    )
    added_schema = (
        "removed array<struct<start: long, end: long>>, n_words long, n_removed long, "
        "kept_text string"
    )
    return add_columns(
        with_removed_spans(keyed_docs, start_spans),
        partial(_remove_windows, window),
        added_schema,
    )


def _find_repeated_windows(keyed_docs: DataFrame, window: int) -> DataFrame:
    """Find each document's first occurrence of every window that an earlier document contains."""
    texts = keyed_docs.filter("document.doc_id IS NOT NULL").select(
        "source", "variant", "document.text"
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = max(shuffle_partitions(keyed_docs), n_bytes // _TEXT_BYTES_PER_TASK)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = [RabinKarp(base) for base in BASES]
        for batch in slice_batches(batches, size=_TEXT_BYTES_PER_SLICE):
            yield _pack_window_hashes(
                batch, hashers, window, n_tasks * _SHARDS_PER_TASK
            )

    # A window's shard depends on its slice, so sort to keep slices deterministic on task retries.
    occurrences = (
        texts.sortWithinPartitions(*SOURCE_KEY)
        .mapInArrow(hash_windows, _PACKED_SCHEMA)
        .repartition(n_tasks, "shard")
        .select("*", posexplode("place").alias("index", "low"))
        .selectExpr(
            "shard",
            "settled",
            "hash[index] AS hash",
            "shiftleft(doc_high, 16) | shiftrightunsigned(low, 16) AS source",
            "variant",
            "shiftleft(start_high, 16) | (low & 65535) AS start",
        )
    )
    n_earlier = rank().over(Window.partitionBy("hash", "shard").orderBy("source")) - 1
    return (
        occurrences.withColumn("n_earlier", n_earlier)
        .filter("settled OR n_earlier > 0")
        .select("source", "variant", "start", (col("start") + 1).alias("end"))
    )


def _pack_window_hashes(
    batch: pa.RecordBatch, hashers: list[RabinKarp], window: int, n_shards: int
) -> pa.RecordBatch:
    """Hash the windows of documents sorted by id, and pack them into arrays by shard.

    A window found in an earlier document of the same slice is a known duplicate (``settled``). It
    needs no further comparison, so its shard is salted and its hash zeroed. This limits skew: a
    passage that is common in the corpus or within one text reaches its own shard once per slice.
    """
    words = Texts.of(batch["text"]).words()
    window_starts, window_counts = words.windows(window)
    word_hashes = words.hashes()
    hashes, shard_hashes = (
        hasher.windows(word_hashes, window)[window_starts] for hasher in hashers
    )
    codes, rows = _dictionary_encode(hashes), np.repeat(
        np.arange(len(batch)), window_counts
    )
    # Deduplicate within each document, checking only windows that recur in the slice.
    # This relies on dictionary codes being assigned in order of first appearance.
    recurring = np.flatnonzero(np.bincount(codes)[codes] > 1)
    running_max = np.maximum.accumulate(
        _dictionary_encode(rows[recurring] << 32 | codes[recurring])
    )
    first_indices = np.delete(
        np.arange(len(codes)), recurring[np.diff(running_max, prepend=-1) == 0]
    )
    hashes, shard_hashes, codes, rows = (
        hashes[first_indices],
        shard_hashes[first_indices],
        codes[first_indices],
        rows[first_indices],
    )
    doc_ids, variants = (batch[name].to_numpy()[rows] for name in SOURCE_KEY)
    starts = window_starts[first_indices] - words.offsets[rows]

    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    shard_hashes[is_duplicate] += doc_ids[is_duplicate].view(np.uint64) * np.uint64(
        BASES[0]
    )
    hashes[is_duplicate] = 0

    shards = ((shard_hashes >> np.uint64(32)) % np.uint64(n_shards)).astype(np.int32)
    rows = (2 * shards + is_duplicate).astype(np.min_scalar_type(2 * n_shards))
    order = np.argsort(rows, kind="stable")
    shards = shards[order]
    doc_ids = doc_ids[order]
    starts = starts[order]
    group_keys = [
        shards,
        is_duplicate[order],
        doc_ids >> 16,
        variants[order],
        starts >> 16,
    ]
    boundaries = find_run_boundaries(*group_keys)
    low_bits = (doc_ids << 16 | starts & 0xFFFF).astype(np.int32)
    packed = [
        to_list_array(boundaries, hashes[order].view(np.int64)),
        to_list_array(boundaries, low_bits),
    ]
    return pa.record_batch(
        [column[boundaries[:-1]] for column in group_keys] + packed,
        ["shard", "settled", "doc_high", "variant", "start_high", "hash", "place"],
    )


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _remove_windows(window: int, batch: pa.RecordBatch) -> tuple:
    """Remove from each text all occurrences of the windows that start in its ``removed`` ranges."""
    texts = Texts.of(batch["text"])
    words = texts.words()
    rows, span_starts, span_ends = flatten_spans(batch["removed"])
    if len(rows):
        hashes = RabinKarp().windows(words.hashes(), window)
        affected_rows = np.unique(rows)
        window_counts = words.counts[affected_rows] - window + 1
        starts = concat_ranges(words.offsets[affected_rows], window_counts)
        window_rows = np.repeat(affected_rows, window_counts)
        codes = _dictionary_encode(
            window_rows << 32 | _dictionary_encode(hashes[starts])
        )
        marked_indices = np.searchsorted(
            starts,
            concat_ranges(words.offsets[rows] + span_starts, span_ends - span_starts),
        )
        is_duplicate = np.isin(codes, codes[marked_indices], kind="table")
        starts = starts[is_duplicate]
        window_rows = window_rows[is_duplicate]
        boundaries = find_run_boundaries(
            window_rows, np.cumsum(np.diff(starts, prepend=0) > window)
        )
        rows, span_starts, span_ends = (
            window_rows[boundaries[:-1]],
            starts[boundaries[:-1]],
            starts[boundaries[1:] - 1] + window,
        )
    byte_offsets = np.append(words.starts, len(texts.data))
    text_ends = texts.offsets[rows + 1]
    deduplicated = texts.without(
        *(
            np.minimum(byte_offsets[word_indices], text_ends)
            for word_indices in (span_starts, span_ends)
        )
    )
    relative_bounds = [
        word_indices - words.offsets[rows] for word_indices in (span_starts, span_ends)
    ]
    removed = to_list_array(
        np.searchsorted(rows, np.arange(len(batch) + 1)),
        pa.StructArray.from_arrays(relative_bounds, ["start", "end"]),
    )
    return (
        removed,
        words.counts,
        np.bincount(rows, span_ends - span_starts, len(batch)),
        deduplicated.to_arrow(),
    )
