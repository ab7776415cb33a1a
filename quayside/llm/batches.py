"""Vectorized text processing inside a task, on Arrow batch slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
SLICE_ROWS = 2048

# The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\v\f\r"

_IS_WORD_BYTE = bytes(byte not in SEPARATORS for byte in range(256))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous items to start offsets, plus the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows, plus the final end index."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sum_segments(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


class Texts(NamedTuple):
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow string or binary column, treating null as empty."""
        filled = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def classify(self, class_table: bytes) -> np.ndarray:
        """Map each byte to its class using a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(class_table), np.uint8)

    def tokens(self, class_table: bytes) -> "Tokens":
        """Tokenize into maximal runs of same-class bytes, dropping separators (class zero)."""
        byte_classes = self.classify(class_table)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
        strings = Texts(self.data, boundaries).to_arrow().take(token_indices)
        starts = boundaries[token_indices]
        return Tokens(strings, starts, np.searchsorted(starts, self.offsets))

    def words(self) -> "Tokens":
        """Split each string into words on runs of ``SEPARATORS``."""
        return self.tokens(_IS_WORD_BYTE)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return a copy without the given ranges of ``data``, which must be sorted and disjoint."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        return Texts(
            self.data[keep_mask],
            lengths_to_offsets(sum_segments(keep_mask, self.offsets, np.int64)),
        )


class Tokens(NamedTuple):
    """Tokens for a batch of texts: text ``i`` has ``strings[offsets[i]:offsets[i + 1]]``.

    ``starts`` holds each token's byte offset in ``Texts.data``.
    """

    strings: pa.Array
    starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        encoded = self.strings.dictionary_encode()
        dictionary_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(dictionary_hashes, np.uint64)[encoded.indices.to_numpy()]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of every ``size``-token window within a text, and the count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``size`` bytes of ``column``, plus one value."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        boundaries = find_run_boundaries(
            lengths_to_offsets(lengths)[:-1] // size,
            np.arange(len(batch)) // SLICE_ROWS,
        )
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def add_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on each batch slice.

    Existing columns with the same names are passed to ``compute`` and then replaced.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop(*added_schema.names).schema
    added_fields = list(to_arrow_schema(added_schema))

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, sized_by):
            computed = compute(batch)
            batch = batch.select(passthrough_schema.names)
            for field, values in zip(added_fields, computed, strict=True):
                values = values if isinstance(values, pa.Array) else pa.array(values)
                batch = batch.append_column(field, values.cast(field.type))
            yield batch

    return df.mapInArrow(
        append_columns, StructType([*passthrough_schema, *added_schema])
    )
