import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.batches import Texts
from quayside.llm.suffix_array import maximal_repeats
from quayside.llm.suffix_dedup import mark_passages, remove_repeats, repeat_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def encode_texts(rows: list[tuple]) -> list[bytes]:
    return [text.encode() if isinstance(text, str) else text or b"" for _, text in rows]


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return the ID, removed byte ranges and remaining bytes for each document."""
    texts = encode_texts(rows)
    window_hashes = [
        [hash(text[i : i + window_size]) for i in range(len(text) - window_size + 1)]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    result = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        removed_mask = np.zeros(len(text), bool)
        for i, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                removed_mask[i : i + window_size] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        result.append((doc_id, tuple(map(tuple, spans.tolist())), kept_bytes))
    return result


def brute_force_passages(rows: list[tuple]) -> list[tuple]:
    """Return each document's ID and its repeated ranges of more than 50 words or at least 400 bytes."""
    return [
        (
            doc_id,
            tuple(
                (start, end)
                for start, end in spans
                if end - start >= 400 or len(text[start:end].split()) > 50
            ),
        )
        for (doc_id, spans, _), text in zip(
            brute_force_dedup(rows, 152), encode_texts(rows)
        )
    ]


def assert_matches_brute_force(
    docs, rows: list[tuple], window_size: int, **options
) -> None:
    result = remove_repeats(docs, window_size, **options).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result
    ]
    assert_same_rows(actual, brute_force_dedup(rows, window_size))


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab\0", min_size=3, max_size=14), st.booleans(), min_size=1)
)
def test_maximal_repeats_match_brute_force(duplicate_flags):
    occurrences = defaultdict(set)
    neighbours = defaultdict(list)
    for text_idx, (text, has_duplicate) in enumerate(duplicate_flags.items()):
        for copy_idx in range(1 + has_duplicate):
            with_sentinels = [(text_idx, copy_idx), *text, (text_idx, copy_idx)]
            for start in range(len(text)):
                for end in range(start + 3, len(text) + 1):
                    occurrences[text[start:end]].add((text_idx, start, end - start))
                    neighbours[text[start:end]].append(
                        (with_sentinels[start], with_sentinels[end + 1])
                    )
    expected = [
        sorted(occurrences[substring])
        for substring, contexts in neighbours.items()
        if all(len(set(side)) > 1 for side in zip(*contexts))
    ]
    texts, has_duplicate = Texts.of(pa.array(list(duplicate_flags))), np.array(
        [*duplicate_flags.values()]
    )
    all_repeats, longest_repeats = (
        maximal_repeats(texts, has_duplicate, 3, longest_only)
        for longest_only in (False, True)
    )
    groups = defaultdict(list)
    for group, *occurrence in zip(*(column.tolist() for column in all_repeats)):
        groups[group].append(tuple(occurrence))
    assert sorted(map(sorted, groups.values())) == sorted(expected)
    longest_by_position = {
        occurrence[:2]: occurrence for occurrence in sorted(sum(expected, []))
    }
    assert sorted(zip(*longest_repeats[1:])) == sorted(longest_by_position.values())


@pytest.mark.parametrize("size, max_segments", [(24, 2), (1, 512)])
def test_splitting_skewed_anchors_finds_all_repeats(harsh_spark, size, max_segments):
    rng = random.Random(size)
    fragments = [
        "".join(rng.choices("abcdé", k=rng.randrange(3, 40))) for _ in range(12)
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=4)) + chr(0x3000 + i)) for i in range(120)
    ]
    assert_matches_brute_force(
        documents(harsh_spark, rows), rows, size, max_segments=max_segments
    )


def test_edge_case_long_periodic_and_duplicate_texts_match_brute_force(spark):
    short_text, exact_text, split_text = (
        generate_text(seed, 200, "ka lo mi nu") for seed in (1, 2, 3)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{delimiter}{short_text[:399]}{delimiter}{exact_text[:400]}{delimiter}"
            for delimiter in "XY"
        ),
        *(split_text[:300], split_text[300:600], split_text[:600]),
        *(
            "z" * 400,
            "y" * 401,
            f"<{'ab' * 201}>",
            "q" * 300_000,
            generate_text(4, 60) * 3,
        ),
        generate_text(5, 100_000),
        *[generate_text(6, 150)] * 30,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(7, 99)),
        (7, generate_text(8, 300)),
        *[(99, generate_text(9, 99))] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "source removed bytes kept_bytes anchor copies"
    )
    assert_matches_brute_force(docs, rows, 400)


def test_repeat_groups_include_all_occurrences(spark):
    passage = generate_text(1, 30, "ka lo mi nu")
    texts = [f"{n}{passage[: 60 + 20 * (n % 3)]}{n}" for n in range(9)]
    groups = defaultdict(list)
    for row in repeat_groups(documents(spark, list(enumerate(texts))), 50).collect():
        groups[row.group].append((row.doc_id, texts[row.doc_id][row.start : row.end]))
    assert {len(members) for members in groups.values()} == {3, 6, 9}
    for members in groups.values():
        [repeat] = {repeat for _, repeat in members}
        assert sorted(n for n, _ in members) == [
            n for n in range(9) if repeat in texts[n]
        ]


def test_whole_characters_option_removes_partial_utf8_characters(spark):
    # In UTF-8, 'é' and 'ĩ' end in the same byte; 'é' and 'è' begin with the same byte.
    docs = documents(spark, [(1, "aé shared text éb"), (2, "cĩ shared text èd")])
    result = remove_repeats(docs, 8, whole_characters=True).orderBy("doc_id").collect()
    assert [(*row.removed[0], bytes(row.kept_bytes)) for row in result] == [
        (2, 17, b"ab"),
        (2, 17, b"cd"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_marks_passages_that_meet_word_or_byte_threshold(spark):
    repeats = [
        generate_text(1, 51, "k l m n"),
        generate_text(2, 50, "k l m n"),
        generate_text(3, 120).replace(" ", "-"),
    ]
    texts = [
        f"{delimiter}{repeat}{delimiter}" for repeat in repeats for delimiter in "XY"
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, generate_text(4, 80))]
    result = mark_passages(
        with_conflicting_columns(documents(spark, rows), "removed source")
    ).collect()
    actual = [(row.doc_id, tuple(map(tuple, row.removed))) for row in result]
    assert_same_rows(actual, brute_force_passages(rows))
    assert {doc_id for doc_id, spans in actual if spans} == {0, 1, 4, 5}


def test_duplicate_bytes_report_matches_brute_force(spark, data_dir):
    deduped_rows = brute_force_dedup(
        read_sample_table(data_dir, "documents", "doc_id", "text"), 400
    )
    expected = []
    passages = brute_force_passages(
        [(doc_id, kept_bytes) for doc_id, _, kept_bytes in deduped_rows]
    )
    for (doc_id, spans, kept_bytes), (_, residual_spans) in zip(deduped_rows, passages):
        n_removed, n_residual = (
            sum(end - start for start, end in ranges)
            for ranges in (spans, residual_spans)
        )
        digest = sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                digest,
                n_residual,
            )
        )
    assert any(residual_spans for _, residual_spans in passages)
    assert_same_rows(
        collect_rows(queries.report_duplicate_bytes(spark, data_dir)), expected
    )
