"""Pack documents into training sequences so that similar documents share a sequence.

Each document's tokens are feature-hashed to a vector, which is projected to three dimensions and
mapped to a Hilbert curve key. Documents are range-sorted by that key and concatenated, and the
resulting token stream is split into fixed-length sequences. Only the last sequence can be shorter.
"""

import zlib
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    lit,
    pmod,
    rpad,
    shiftleft,
    when,
    xxhash64,
)

from quayside.distributed.ordering import with_running_total
from quayside.distributed.scratch import materialize
from quayside.llm.batches import Texts, lengths_to_offsets, concat_ranges, slice_batches
from quayside.llm.bpe import ID_TYPE, Vocabulary, pack_ids, sanitize_utf8
from quayside.llm.hilbert import hilbert_keys
from quayside.llm.sharing import broadcast_model
from quayside.llm.staging import bounded_sample, shuffle_partitions

_HASHED_DIMENSIONS = 512
_CURVE_DIMENSIONS = 3
_BITS_PER_DIMENSION = 11
_PROJECTION_SEED = 20

# Duplicates share a curve key; these tie-breaker bits let a range boundary fall between them.
# Together with the curve key they fit in the 53 bits that a double represents exactly.
_TIE_BITS = 20

_TOKENS_PER_RANGE = 2**26
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 8

_PIECE_SCHEMA = (
    "doc_id long, curve_key long, doc_tokens long, start long, length long, sequence_id long, "
    "offset long, ids binary"
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Split documents into pieces and assign each piece a sequence and an offset.

    Each document is encoded in full and followed by ``eos_id``, so a null or empty text yields only
    that id. Every row is packed, even if its ``doc_id`` is null or duplicated. Ties on the curve
    are broken by a hash of id and content, so the result does not depend on input partitioning.
    A very long document is encoded by a single task and spans as many sequences as it needs.

    Returns:
        One row per piece: ``doc_id``, ``curve_key``, ``doc_tokens``, ``start`` (token offset in the
        document), ``length``, ``sequence_id`` (0-based), ``offset`` (in the sequence) and
        the packed ``ids``. Other columns of ``docs`` are ignored.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    storage_dtype = np.min_scalar_type(
        max(len(vocabulary.tokens), eos_id)
    ).newbyteorder("<")
    encoded = materialize(
        _encode_with_curve_position(docs, vocabulary, eos_id, storage_dtype)
    )
    ordered = with_running_total(
        _assign_range_partitions(encoded),
        group=[],
        order=["position", "doc_id", "checksum"],
        weight="doc_tokens",
        name="stream_end",
        block=col("range").cast("long"),
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield _split_at_sequence_boundaries(batch, storage_dtype, sequence_length)

    projected = ordered.select("doc_id", "curve_key", "doc_tokens", "stream_end", "ids")
    return projected.mapInArrow(split_documents, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per sequence.

    Each row has ``sequence_id``, ``n_tokens`` and the packed ``ids``. A short sequence is padded to
    ``sequence_length`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded = rpad(
        "ids", sequence_length * ID_TYPE.itemsize, lit(pad_id.to_bytes(4, "little"))
    )
    ids = when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    return sequences.withColumn("ids", ids)


def _encode_with_curve_position(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, storage_dtype: np.dtype
) -> DataFrame:
    """Encode each document as compact ``storage_dtype`` ids and add its curve ``position``."""
    broadcast_vocabulary = broadcast_model(docs.sparkSession, vocabulary)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded = broadcast_vocabulary.value.encode(Texts.of(batch["text"]))
            ids = encoded.data.view(ID_TYPE)
            counts = encoded.lengths // ID_TYPE.itemsize
            ids_with_eos = np.insert(ids, np.cumsum(counts), eos_id)
            packed_ids = pack_ids(
                ids_with_eos, lengths_to_offsets(counts + 1), storage_dtype
            ).to_arrow()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": _curve_keys(
                        ids, counts, len(broadcast_vocabulary.value.tokens)
                    ),
                    "doc_tokens": counts + 1,
                    "checksum": [
                        zlib.crc32(document) for document in packed_ids.to_pylist()
                    ],
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    texts = sanitize_utf8(
        docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    )
    encoded = texts.mapInArrow(
        encode_documents,
        "doc_id long, curve_key long, doc_tokens long, checksum long, ids binary",
    )
    tie_breaker = pmod(xxhash64("doc_id", "checksum"), lit(2**_TIE_BITS))
    return encoded.withColumn(
        "position", shiftleft("curve_key", _TIE_BITS) + tie_breaker
    )


def _curve_keys(ids: np.ndarray, counts: np.ndarray, vocab_size: int) -> np.ndarray:
    """Compute Hilbert keys from concatenated ``ids``, where document i has ``counts[i]`` tokens."""
    rng = np.random.default_rng(_PROJECTION_SEED)
    projection = rng.standard_normal((_CURVE_DIMENSIONS, _HASHED_DIMENSIONS))
    bucket_by_id = rng.integers(_HASHED_DIMENSIONS, size=vocab_size, dtype=np.int32)
    size = len(counts) * _HASHED_DIMENSIONS
    row_offsets = np.repeat(
        np.arange(0, size, _HASHED_DIMENSIONS, dtype=np.int32), counts
    )
    bucket_counts = np.bincount(
        row_offsets + bucket_by_id[ids], minlength=size
    ).reshape(len(counts), -1)
    # The square root of the relative frequencies gives unit vectors and dampens frequent tokens.
    vectors = np.sqrt(bucket_counts / np.maximum(counts, 1)[:, None])
    points = np.column_stack(
        [(vectors * direction).sum(axis=1) for direction in projection]
    )
    cells = np.rint((np.tanh(points / 2) + 1) / 2 * (2**_BITS_PER_DIMENSION - 1))
    return hilbert_keys(cells, _BITS_PER_DIMENSION)


def _assign_range_partitions(docs: DataFrame) -> DataFrame:
    """Add ``range``, which buckets documents by ``position`` into ordered ranges of similar size.

    Boundaries are computed up front rather than by a range shuffle, so per-range totals match their
    rows in every plan and on every retry. They affect load balancing but not the result.
    """
    n_tokens = docs.agg(F.sum("doc_tokens")).first()[0] or 0
    n_ranges = max(
        shuffle_partitions(docs) * _RANGES_PER_TASK, n_tokens // _TOKENS_PER_RANGE
    )
    sample = bounded_sample(
        docs.select("position"), n_ranges * _SAMPLES_PER_RANGE, "position"
    )
    bounds = np.unique(sample.toArrow()["position"].to_numpy())[::_SAMPLES_PER_RANGE]
    splits = [-inf, -1.0, *bounds.astype(float).tolist(), inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="position", outputCol="range"
    ).transform(docs)
    return bucketed.withMetadata("range", {})


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, storage_dtype: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    """Split documents wherever they cross a sequence boundary in the global token stream."""
    doc_ends = batch["stream_end"].to_numpy()
    doc_starts = doc_ends - batch["doc_tokens"].to_numpy()
    n_pieces = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    row_indices = np.repeat(np.arange(len(batch)), n_pieces)
    sequence_ids = concat_ranges(doc_starts // sequence_length, n_pieces)
    piece_starts = np.maximum(doc_starts[row_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[row_indices], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    ids = pack_ids(
        Texts.of(batch["ids"]).data.view(storage_dtype), lengths_to_offsets(lengths)
    )
    return pa.record_batch(
        {
            **{
                name: batch[name].take(row_indices)
                for name in ("doc_id", "curve_key", "doc_tokens")
            },
            "start": piece_starts - doc_starts[row_indices],
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": ids.to_arrow().cast(pa.binary()),
        }
    )
