"""Evaluate document quality using heuristic rules and similarity to trusted text.

Token unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on
the trusted documents and another on the whole corpus (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). A document's score is their log-likelihood ratio
per feature: near zero for ordinary text, and strongly negative for text whose features are
common in the corpus but missing from trusted documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from quayside.llm.batches import (
    SEPARATORS,
    Texts,
    Tokens,
    add_columns,
    lengths_to_offsets,
    slice_batches,
    sum_segments,
)
from quayside.llm.rolling import BASES

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

# Broadcast up to this many trusted ids (8 MB); larger sets use a shuffle join.
_MAX_BROADCAST_IDS = 2**20

_BUCKET_BITS = 16

# A token is a run of letters, digits and non-ASCII characters, or a run of other non-separators.
_TOKEN_BYTE_CLASSES = bytes(
    0 if byte in SEPARATORS else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_IS_SYMBOL_BYTE = bytes(byte in SYMBOLS for byte in range(256))
_IS_WORD_CHARACTER_START = bytes(
    byte not in SEPARATORS and byte >> 6 != 2 for byte in range(256)
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "score double"
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_score: In nats per feature. At -0.7 a document is rejected if its features are less
            than half as likely in trusted text as in the corpus, by geometric mean.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    min_score: float = -0.7


def fit_log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Compute each bucket's log probability ratio of trusted text to all of ``docs``.

    All documents are counted. Each task pre-aggregates its counts and emits one row per bucket.
    Both multinomials get the same share of uniform mass, equivalent to add-one smoothing of the
    trusted counts. Without trusted text, all log ratios are zero and only the heuristics apply.

    Args:
        trusted_ids: Trusted ``doc_id`` values. Null, duplicate and unmatched ids are ignored.
    """
    trusted_flags = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    if trusted_ids.count() <= _MAX_BROADCAST_IDS:
        trusted_flags = broadcast(trusted_flags)
    flagged_docs = docs.select("doc_id", "text").join(trusted_flags, "doc_id", "left")
    totals = (
        flagged_docs.select("text", isnotnull("trusted").alias("trusted"))
        .mapInArrow(_count_features, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = (
        np.bincount(
            totals["bucket"].to_numpy(), totals[name].to_numpy(), 2**_BUCKET_BITS
        )
        for name in ("raw", "target")
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log1p(target_counts) - np.log1p(expected_counts)


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality metrics and filter flags based only on each row's full ``text``.

    No shuffle is needed. Task memory is proportional to the longest text in the task.

    Returns:
        ``docs`` with the following columns added. All metrics are zero for null or blank text.

        - ``n_words``, ``word_chars`` (code points within words) and ``n_symbols``
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line
        - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text
        - ``score``: the mean of ``log_ratios`` over the text's features
        - ``base_failed``: too few words, or too many repeated words
        - ``kept``: not ``base_failed``, and the score is at or above the threshold
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    metrics = add_columns(
        docs,
        lambda batch: _compute_metrics(batch, broadcast_ratios.value),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("score") >= thresholds.min_score),
        }
    )


def _extract_features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (bucket indices, feature count per text) for unigrams and for bigrams."""
    tokens = texts.tokens(_TOKEN_BYTE_CLASSES)
    hashes, (bigram_starts, n_bigrams) = tokens.hashes(), tokens.windows(2)
    bigram_hashes = (
        hashes[bigram_starts] * np.uint64(BASES[0]) + hashes[bigram_starts + 1]
    )
    return [
        ((values >> np.uint64(64 - _BUCKET_BITS)).view(np.int64), counts)
        for values, counts in ((hashes, tokens.counts), (bigram_hashes, n_bigrams))
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, 2**_BUCKET_BITS), np.int64)
    for batch in slice_batches(batches):
        is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
        for buckets, counts in _extract_features(Texts.of(batch["text"])):
            raw_counts += np.bincount(buckets, minlength=len(raw_counts))
            target_counts += np.bincount(
                buckets[np.repeat(is_trusted, counts)], minlength=len(raw_counts)
            )
    seen_buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "raw": raw_counts[seen_buckets],
            "target": target_counts[seen_buckets],
        }
    )


def _compute_metrics(batch: pa.RecordBatch, log_ratios: np.ndarray) -> list:
    texts = Texts.of(batch["text"])
    words = texts.words()
    features = _extract_features(texts)
    log_ratio_sums = sum(
        sum_segments(log_ratios[buckets], lengths_to_offsets(n))
        for buckets, n in features
    )
    return [
        words.counts,
        sum_segments(texts.classify(_IS_WORD_CHARACTER_START), texts.offsets, np.int64),
        sum_segments(texts.classify(_IS_SYMBOL_BYTE), texts.offsets, np.int64),
        [_count_duplicate_lines(text) for text in texts.to_arrow().to_pylist()],
        _count_repeated_words(words, window=3),
        log_ratio_sums / np.maximum(sum(counts for _, counts in features), 1),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(SEPARATORS)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Tokens, window: int) -> np.ndarray:
    word_codes = words.strings.dictionary_encode().indices.to_numpy()
    window_starts, counts = words.windows(window)
    # Dictionary-encode (text, word), then (code, next word), and so on, so codes never collide.
    codes = np.repeat(np.arange(len(counts)), counts)
    for offset in range(window):
        packed_keys = codes.astype(np.int64) << 32 | word_codes[window_starts + offset]
        codes = pa.array(packed_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = window_starts[np.bincount(codes)[codes] > 1]
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(window)] = True
    return sum_segments(is_repeated, words.offsets, np.int64)
