"""Identify the language of texts from averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016): a linear
softmax classifier over the mean embedding of a text's subwords. Spark draws a bounded sample of
labelled passages, the model is trained on it with stochastic gradient descent, and the fixed-size
model is broadcast to score each text in full.
"""

from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from quayside.llm.batches import Texts, add_columns, concat_ranges, sum_segments
from quayside.llm.rolling import BASES
from quayside.llm.sharing import broadcast_model
from quayside.llm.staging import lot

UNDETERMINED = "und"

PASSAGE_CHARACTERS = 200

_LETTER_PATTERN = r"\p{L}"
_MAX_SUBWORD_LENGTH = 5
_BUCKET_BITS = 16
_DIMENSIONS = 16
_LEARNING_RATE = 0.1

# One fold of the passages is held out from training for calibration.
_FOLDS = 5

# Each passage is truncated to each of these word counts, so training also covers short texts.
_EXAMPLE_WORDS = (64, 16, 4, 1)

# Words are runs of ASCII letters and non-ASCII characters.
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))


class _Subwords(NamedTuple):
    """Hashed subwords for a batch of texts, computed once per distinct word.

    Attributes:
        buckets: One row per byte of the distinct words, with the hash bucket of each subword that
            starts there. Bucket zero marks a subword that would run past the end of the word.
        word_offsets: The start offset of each distinct word in ``buckets``.
        words: The distinct-word index of each word in the texts.
        text_offsets: The start offset of each text in ``words``.
    """

    buckets: np.ndarray
    word_offsets: np.ndarray
    words: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Subwords":
        tokens = Texts.of(pc.utf8_lower(texts)).tokens(_IS_WORD_BYTE)
        encoded = tokens.strings.dictionary_encode()
        prefix, suffix, sep = (
            pa.scalar(value, tokens.strings.type) for value in (b"<", b">", b"")
        )
        padded = Texts.of(
            pc.binary_join_element_wise(prefix, encoded.dictionary, suffix, sep)
        )
        remaining = np.repeat(padded.offsets[1:], padded.lengths) - np.arange(
            len(padded.data)
        )
        hashes = padded.data * np.uint64(BASES[0])
        columns = []
        for length in range(2, _MAX_SUBWORD_LENGTH + 1):
            hashes = (hashes + np.roll(padded.data, 1 - length)) * np.uint64(BASES[0])
            columns.append(
                ((hashes >> np.uint64(64 - _BUCKET_BITS)) + 1) * (remaining >= length)
            )
        buckets = np.column_stack(columns).view(np.int64)
        return cls(buckets, padded.offsets, encoded.indices.to_numpy(), tokens.offsets)

    def per_text(self, row_values: np.ndarray) -> np.ndarray:
        """Sum values aligned with the rows of ``buckets`` into one total per text."""
        word_sums = sum_segments(row_values, self.word_offsets)
        return sum_segments(word_sums.take(self.words, axis=0), self.text_offsets)

    def bag(self, text_index: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets and their counts for a text's first ``n_words`` words."""
        words = self.words[
            self.text_offsets[text_index] : self.text_offsets[text_index + 1]
        ][:n_words]
        starts = self.word_offsets[words]
        buckets = self.buckets[
            concat_ranges(starts, self.word_offsets[words + 1] - starts)
        ]
        return np.unique(buckets[buckets > 0], return_counts=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    Attributes:
        temperature, doubt: The logits of a text with n subwords are multiplied by
            n / (n + doubt) / temperature, which keeps probabilities calibrated for short texts too.
        threshold: Predictions with a probability below this value are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    threshold: float
    temperature: float = 1.0
    doubt: float = 1.0

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return per-language probabilities from the sum and count of each text's embeddings."""
        # Unlike a matrix product, this rounds identically for every language, preserving ties.
        logits = (sums[:, :, None] * self.weights).sum(axis=1)
        return _softmax(logits / (counts[:, None] + self.doubt) / self.temperature)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability and a rejection flag."""
        has_letter = pc.fill_null(
            pc.match_substring_regex(texts, _LETTER_PATTERN), False
        )
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if is_scorable.any():
            subwords = _Subwords.of(texts.filter(is_scorable))
            embedded = sum(
                self.embeddings.take(column, axis=0) for column in subwords.buckets.T
            )
            counts = subwords.per_text(np.count_nonzero(subwords.buckets, axis=1))
            probs = self.probabilities(subwords.per_text(embedded), counts)
            predictions[is_scorable], scores[is_scorable] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        names = np.array([*self.languages, UNDETERMINED], object)
        return names[predictions], scores, ~is_scorable | (scores < self.threshold)


def fit(
    labelled_docs: DataFrame,
    max_passages: int = 8000,
    threshold: float = 0.75,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is missing.

    Args:
        max_passages: The maximum number of labelled passages, of ``PASSAGE_CHARACTERS`` each.
            They are sampled from all parts of all texts, roughly balanced across languages.
        threshold: Predictions with a probability below this value are rejected. Probabilities
            are calibrated on passages from held-out documents.
    """
    sample = _sample_passages(labelled_docs, max_passages)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    subwords = _Subwords.of(sample["passage"].combine_chunks())
    held_out = sample["fold"].to_numpy() == 0
    # If a language appears only in the held-out fold, use it for training instead of calibration.
    held_out &= np.isin(labels, labels[~held_out])
    training_set, calibration_set = (
        [
            (*subwords.bag(row, n), labels[row])
            for row, n in product(rows, _EXAMPLE_WORDS)
        ]
        for rows in (np.flatnonzero(~held_out), np.flatnonzero(held_out))
    )
    embeddings, weights = _train_sgd(training_set, len(languages), seed)
    model = LanguageModel(tuple(languages), embeddings, weights, threshold)
    return _calibrate(model, calibration_set) if calibration_set else model


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    Only ``text`` is used, in full, and invalid UTF-8 in it is replaced. ``lang_pred`` is the most
    likely language even if rejected, with ties broken by name. A text that is null or has no
    letters is labelled 'und', scored zero and rejected, as is every text if the model has no
    languages. Long texts are not truncated, so memory use is proportional to text length.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return add_columns(
        docs.withColumn("text", make_valid_utf8("text")),
        lambda batch: model_broadcast.value.predict(batch["text"]),
        "lang_pred string, score double, rejected boolean",
    )


def _sample_passages(labelled_docs: DataFrame, max_passages: int) -> pa.Table:
    docs = labelled_docs.select(
        "lang",
        make_valid_utf8("text").alias("text"),
        xxhash64("text").alias("digest"),
        ceil(F.length("text") / PASSAGE_CHARACTERS).alias("n_passages"),
    ).filter("lang IS NOT NULL AND n_passages > 0")
    totals = docs.groupBy("lang").agg(F.sum("n_passages").alias("n"))
    totals = totals.orderBy(desc("n"), "lang").limit(max_passages).collect()
    fractions = map_from_arrays(
        lit([row.lang for row in totals]).cast("array<string>"),
        lit([max_passages / len(totals) / row.n for row in totals]).cast(
            "array<double>"
        ),
    )
    sampled_indices = F.filter(
        sequence(lit(0), col("n_passages") - 1),
        lambda index: lot("digest", index) < fractions[col("lang")],
    )
    start_pos = (col("number") * PASSAGE_CHARACTERS + 1).cast("int")
    return (
        docs.withColumn("number", explode(sampled_indices))
        .select(
            "lang",
            substring("text", start_pos, PASSAGE_CHARACTERS).alias("passage"),
            pmod("digest", _FOLDS).alias("fold"),
            xxhash64("number", "digest").alias("turn"),
        )
        .filter(col("passage").rlike(_LETTER_PATTERN))
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_passages)
        .toArrow()
    )


def _train_sgd(
    examples: list[tuple], n_languages: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS + 1, _DIMENSIONS), np.float32)
    weights = rng.standard_normal((_DIMENSIONS, n_languages)) / np.sqrt(_DIMENSIONS)
    for step, index in enumerate(rng.permutation(len(examples))):
        buckets, counts, label = examples[index]
        freqs = counts / counts.sum()
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(mean @ weights)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / len(examples))
        # Scale the update so the mean embedding moves a full step regardless of the subword count.
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), weights @ error
        )
        weights -= np.outer(mean, error)
    return embeddings, weights


def _calibrate(model: LanguageModel, examples: list[tuple]) -> LanguageModel:
    """Grid-search ``temperature`` and ``doubt`` to minimise log loss on held-out examples."""
    sums = np.array(
        [counts @ model.embeddings[buckets] for buckets, counts, _ in examples]
    )
    sizes, labels = np.array([(counts.sum(), label) for _, counts, label in examples]).T

    def log_loss(candidate: LanguageModel) -> float:
        true_class_probs = candidate.probabilities(sums, sizes)[
            np.arange(len(labels)), labels
        ]
        return -np.log(true_class_probs + 1e-12).mean()

    grid = product(2.0 ** np.arange(-4, 2.5, 0.5), 4.0 ** np.arange(5))
    return min((replace(model, temperature=t, doubt=d) for t, d in grid), key=log_loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
