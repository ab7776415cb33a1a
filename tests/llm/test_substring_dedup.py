import random
from hashlib import sha256

import numpy as np
import pyarrow as pa

from quayside.llm import queries, substring_dedup
from quayside.llm.rolling import BASES, RabinKarp
from quayside.llm.substring_dedup import remove_repeated_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return the ID, word count, removed word count and remaining text for each document."""
    tokenized_rows = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            min_id_by_window.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    result = []
    for doc_id, words in tokenized_rows:
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[tuple(words[start : start + window_size])] < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), kept_text))
    return result


def assert_matches_brute_force(docs, rows: list[tuple], window_size: int) -> None:
    deduped_df = remove_repeated_windows(docs, window_size).select(
        "doc_id", "n_words", "n_removed", "kept_text"
    )
    actual = [
        (*row[:3], " ".join(split_words(row[3]))) for row in collect_rows(deduped_df)
    ]
    assert_same_rows(actual, brute_force_dedup(rows, window_size))


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(2**63, size=40, dtype=np.uint64)
    expected = [
        sum(
            int(value) * BASES[0] ** (4 - offset)
            for offset, value in enumerate(values[i : i + 5])
        )
        % 2**64
        for i in range(36)
    ]
    assert RabinKarp().windows(values, 5).tolist() == expected


def test_merges_windows_into_maximal_intervals_and_preserves_whitespace(spark):
    rows = [(1, "a b c d a b c"), (2, "x\na b c d\ty  z\nb c d a b c"), (3, "a b")]
    result = (
        remove_repeated_windows(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.removed)) for row in result] == [
        [],
        [(1, 5), (7, 13)],
        [],
    ]
    assert [row.kept_text for row in result] == ["a b c d a b c", "x\ny  z\n", "a b"]


def test_random_texts_with_extreme_ids_match_brute_force(harsh_spark):
    rng = random.Random(5)
    ids = [-(2**63), 2**63 - 1, *range(-20, 20), *range(65_520, 65_550)]
    rows = [(i, " ".join(rng.choices("abcde", k=rng.randrange(40)))) for i in ids]
    assert_matches_brute_force(documents(harsh_spark, rows), rows, 5)


def test_edge_case_long_and_duplicate_texts_match_brute_force(spark):
    passage = generate_text(1, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"{generate_text(2, 140_000)} {passage} end",
        *[f"{passage} x"] * 50,
    ]
    rows = [*enumerate(texts), (None, passage), (7, passage), (9, "short")]
    docs = with_conflicting_columns(
        documents(spark, rows), "source removed document n_words hash start"
    )
    assert_matches_brute_force(docs, rows, 13)


def test_periodic_text_emits_each_distinct_window_once(spark):
    for n_repeats in (100, 100_000):
        texts = ["a b c " * n_repeats] * 2
        batch = pa.record_batch({"source": [1, 2], "variant": [0, 0], "text": texts})
        packed = substring_dedup._pack_window_hashes(
            batch, list(map(RabinKarp, BASES)), 13, 8
        )
        assert len(packed["place"].flatten()) == 2 * 3
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {'a b c ' * 9_000} {generate_text(-n - 1, 20)} "
            * 2,
        )
        for n in range(6)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, 13)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []


def test_duplicate_words_report_matches_brute_force(spark, data_dir):
    expected = brute_force_dedup(
        read_sample_table(data_dir, "documents", "doc_id", "text"), 13
    )
    expected_hashed = [
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_same_rows(
        collect_rows(queries.report_duplicate_words(spark, data_dir)), expected_hashed
    )
