import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm import periodic, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows


def brute_force_runs(
    words: list[str], min_length: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, period, length) for every run by trying each period at each position."""
    symbols = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.flatnonzero(symbols[:-period] == symbols[period:]).tolist()
        for _, consecutive_matches in groupby(
            enumerate(matches), lambda item: item[1] - item[0]
        ):
            positions = [position for _, position in consecutive_matches]
            if len(positions) + period >= max(min_length, min_repeats * period):
                periods.setdefault((positions[0], len(positions) + period), period)
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def remove_repeats(words: list[str], runs: list[tuple]) -> list[str]:
    repeat_positions = {
        n
        for start, period, length in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in repeat_positions]


def make_digest_row(doc_id: int | None, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    longest = [None] * 4
    if runs:
        start, period, length = min(runs, key=lambda run: (-run[2], run))
        longest = [start, length, period, 1000 * length // period]
    texts = "".join(f"{s},{n},{p}\n" for s, p, n in runs), " ".join(
        remove_repeats(words, runs)
    )
    return (
        doc_id,
        len(runs),
        *longest,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def repetitive(seed: int) -> str:
    """Generate synthetic text with nested repetitions over a small alphabet."""
    rng = random.Random(seed)

    def generate_segment(depth: int) -> list[str]:
        if not depth:
            return rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 7))
        pattern = [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_segment(rng.randrange(depth))
        ]
        return (pattern * 7)[: rng.randint(1, 6 * len(pattern))]

    return " ".join(
        word
        for _ in range(rng.randint(1, 4))
        for word in generate_segment(rng.randint(0, 3))
    )


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_z_function_returns_common_prefix_lengths(symbols):
    prefix_lengths = [
        next(
            (n for n, (a, b) in enumerate(zip(symbols, suffix)) if a != b), len(suffix)
        )
        for suffix in (symbols[start:] for start in range(len(symbols)))
    ]
    assert periodic.z_function(symbols, 30) == prefix_lengths[:30]


@pytest.mark.parametrize("least", [(6, 4), (1, 2), (25, 3)])
def test_runs_match_brute_force(spark, least):
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [*EDGE_CASE_TEXTS, fibonacci[-1], *map(repetitive, range(400))]
    actual = periodic.collapse_runs(
        documents(spark, list(enumerate(texts))), *least
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        words = split_words(texts[row.doc_id])
        runs = brute_force_runs(words, *least)
        assert list(map(tuple, row.runs)) == runs
        assert split_words(row.collapsed_text) == remove_repeats(words, runs)


def test_detects_minimum_length_runs_at_every_offset(spark):
    rows, expected = [], []
    for period in (1, 2, 3, 4, 7, 8, 15, 16, 33):
        length = max(6, 4 * period)
        for start in range(3 * period + 2):
            prefix = [f"x{n}" for n in range(start)]
            run = [f"w{n % period}" for n in range(length)]
            rows += [
                (len(rows), " ".join(prefix + run)),
                (len(rows) + 1, " ".join(prefix + run[:-1])),
            ]
            expected += [[(start, period, length)], []]
    actual = periodic.collapse_runs(documents(spark, rows)).orderBy("doc_id").collect()
    assert [list(map(tuple, row.runs)) for row in actual] == expected


def test_long_run_is_merged_across_tiles(spark):
    pattern = " ".join(f"w{n}" for n in range(5_000))
    rows = [(1, "begin " + "again " * 40_000 + "end"), (2, f"{pattern}\n" * 9)]
    actual = periodic.collapse_runs(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(list(map(tuple, row.runs)), row.collapsed_text) for row in actual] == [
        ([(1, 1, 40_000)], "begin again end"),
        ([(0, 5_000, 45_000)], f"{pattern}\n"),
    ]


def test_handles_null_or_duplicate_ids_and_conflicting_columns(harsh_spark):
    unigram_run = "no\tno no no no no  end"
    bigram_run = "go " + "a b " * 4
    rows = [
        (1, unigram_run),
        (1, unigram_run),
        (1, bigram_run),
        (None, bigram_run),
        (None, "plain  text"),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        documents(harsh_spark, rows), "runs collapsed_text source word document"
    )
    result_df = periodic.collapse_runs(docs_df).select(
        "doc_id", "collapsed_text", "source", "document"
    )
    expected_texts = ["no\tend", "no\tend", "go a b ", "go a b ", "plain  text", None]
    assert_same_rows(
        result_df.collect(),
        [(i, text, "other", "other") for (i, _), text in zip(rows, expected_texts)],
    )
    assert periodic.collapse_runs(documents(harsh_spark, [])).collect() == []


def test_summary_reports_earliest_longest_run(spark):
    tied_runs_text = "a b " * 4 + "x " + "c " * 8
    rows = list(
        enumerate(
            [
                tied_runs_text,
                *EDGE_CASE_TEXTS,
                generate_text(1, 300),
                *map(repetitive, range(30)),
            ]
        )
    )
    expected = [make_digest_row(doc_id, split_words(text)) for doc_id, text in rows]
    assert expected[0][1:6] == (2, 0, 8, 2, 4000)
    assert_same_rows(
        queries.summarize_periodic_runs(documents(spark, rows)).collect(), expected
    )
