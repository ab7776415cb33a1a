import re
from collections import Counter
from itertools import pairwise
from math import log1p

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from quayside.llm import quality, queries
from quayside.llm.rolling import BASES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def score_documents(spark, docs, trusted_ids: list):
    trusted_df = table(spark, list(zip(trusted_ids)), "doc_id long")
    return quality.evaluate_quality(docs, quality.fit_log_ratios(docs, trusted_df))


def test_only_heuristic_rules_apply_to_edge_cases_without_trusted_documents(
    harsh_spark,
):
    def make_distinct_words(n: int) -> str:
        return " ".join(f"w{i}" for i in range(n))

    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na\r\n \nb <#> 5%\na",
        *(
            make_distinct_words(49),
            make_distinct_words(50),
            make_distinct_words(30) + " x" * 30,
            make_distinct_words(30) + " x" * 31,
        ),
        generate_text(1, 200_000, "ka lo mi"),
    ]
    rows = [
        *enumerate(texts),
        (None, make_distinct_words(60)),
        (9, make_distinct_words(50)),
    ]
    docs = with_conflicting_columns(
        documents(harsh_spark, rows), "n_words score kept trusted"
    )
    result_df = score_documents(harsh_spark, docs, [None, 999]).select(
        *METRIC_COLUMNS, "kept", "score"
    )
    expected = [compute_expected_metrics(*row) for row in rows]
    assert [row[-1] for row in expected[8:12]] == [True, False, False, True]
    assert_same_rows(
        collect_rows(result_df), [(*row, not row[-1], 0.0) for row in expected]
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    texts = ["good words here. good words", "good junk### junk###", "words here"]
    tokens = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    features = [[*doc_tokens, *pairwise(doc_tokens)] for doc_tokens in tokens]
    raw_counts = Counter(sum(features, []))
    target_counts = Counter(features[0])
    target_fraction = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            log1p(target_counts[f]) - log1p(raw_counts[f] * target_fraction)
            for f in ngrams
        )
        / len(ngrams)
        for ngrams in features
    ]
    result_df = score_documents(
        spark, documents(spark, list(enumerate(texts))), [0, 0]
    ).orderBy("doc_id")
    assert [row.score for row in result_df.collect()] == pytest.approx(expected)


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_sample_table(data_dir, "labels", "doc_id", "quality"))
    trusted_ids = [
        doc_id for doc_id, high_quality in labels.items() if high_quality and doc_id % 2
    ]
    rows = score_documents(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), trusted_ids
    ).collect()
    held_out = [
        r for r in rows if r.doc_id in labels and not r.doc_id % 2 and not r.base_failed
    ]
    assert sum(not labels[row.doc_id] for row in held_out) > 10
    assert sum(row.kept != labels[row.doc_id] for row in held_out) <= 0.02 * len(
        held_out
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(spark, documents(spark, []), []).collect() == []


def test_min_score_threshold_is_inclusive(spark):
    docs = documents(spark, [(1, generate_text(1, 80))])
    log_ratios = np.full(2**16, -0.5)
    for min_score, expected_kept in ((-0.5, True), (np.nextafter(-0.5, 0), False)):
        row = quality.evaluate_quality(
            docs, log_ratios, quality.Thresholds(min_score=float(min_score))
        ).first()
        assert (row.score, row.kept) == (-0.5, expected_kept)


def test_quality_report_matches_reference_metrics_and_decisions(spark, data_dir):
    def hash_features(text: str | None) -> list[int]:
        pattern = rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+"
        token_hashes = list(
            map(xxh3_64_intdigest, re.findall(pattern, (text or "").encode()))
        )
        bigram_hashes = [
            (left * BASES[0] + right) % 2**64 for left, right in pairwise(token_hashes)
        ]
        return [hash_value >> 48 for hash_value in token_hashes + bigram_hashes]

    rows = read_sample_table(data_dir, "documents", "doc_id", "text")
    labels = read_sample_table(data_dir, "labels", "doc_id", "quality", "toxic")
    trusted_ids = {
        doc_id for doc_id, high_quality, toxic in labels if high_quality and not toxic
    }
    features = {doc_id: hash_features(text) for doc_id, text in rows}
    raw_counts = Counter(bucket for buckets in features.values() for bucket in buckets)
    target_counts = Counter(
        bucket for doc_id in trusted_ids for bucket in features.get(doc_id, ())
    )
    target_fraction = target_counts.total() / raw_counts.total()
    expected = []
    for row in rows:
        buckets, metrics = features[row[0]], compute_expected_metrics(*row)
        score = sum(
            log1p(target_counts[f]) - log1p(raw_counts[f] * target_fraction)
            for f in buckets
        ) / max(len(buckets), 1)
        expected.append(
            (*metrics, not metrics[-1] and score >= -0.7, pytest.approx(score))
        )
    assert {row[-3:-1] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }
    assert sorted(
        collect_rows(queries.report_quality_decisions(spark, data_dir))
    ) == sorted(expected)
