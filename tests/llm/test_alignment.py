import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm import alignment, pieces, queries, spill_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

TOKENIZER_EDGE_CASES = [
    " ",
    "ends with a space ",
    "  many     spaces" + " " * 40 + "and\t\ttabs \n \n  ",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "the mark ▁ cannot be told from a space",
    "it's 12345, isn't it? ﬁ � \U0001f9eć",
]


@pytest.fixture(scope="module")
def piece_model():
    return pieces.load_piece_model()


@pytest.fixture(scope="module")
def groups_of(tokenizer):
    """Return a reference aligner that runs both libraries on a full text and groups their IDs."""
    tokenizer_a = Tokenizer.from_str(tokenizer.to_str())
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL))
    )

    def piece_to_bytes(piece: str) -> bytes:
        is_byte = tokenizer_b.is_byte(tokenizer_b.piece_to_id(piece))
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list[int], list[int]]]:
        tokens_b = [
            piece_to_bytes(piece)
            for piece in tokenizer_b.encode(text or "", out_type=str)
        ]
        if not text or b"".join(tokens_b) != f" {text}".encode():
            return []
        encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        # Byte-level tokens represent each byte as one character.
        ends_a = dict(zip(accumulate(map(len, encoding_a.tokens)), encoding_a.ids))
        ends_b = dict(zip(accumulate(map(len, tokens_b)), tokenizer_b.encode(text)))
        groups = [([], [])]
        for end in sorted(ends_a | ends_b):
            for token_ids, ends in zip(groups[-1], (ends_a, ends_b)):
                token_ids += [ends[end]] if end in ends else []
            if end in ends_a and end in ends_b:
                groups.append(([], []))
        return groups[:-1]

    return align_text


def format_groups(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, token_ids)) for token_ids in group)
        for group in groups
    )


def summarize_links(links: list[list[tuple]]) -> tuple[list[tuple], list[tuple]]:
    """Return (n_links, n_best, count_sum) per document and (a, b, count, is_best) per pair."""
    counts = Counter(link for doc_links in links for link in doc_links)
    max_count_by_b = Counter()
    for (_, b), n in counts.items():
        max_count_by_b[b] = max(max_count_by_b[b], n)
    best_links = {link for link, n in counts.items() if n == max_count_by_b[link[1]]}
    scores = [
        (
            len(doc_links),
            sum(x in best_links for x in doc_links),
            sum(map(counts.get, doc_links)),
        )
        for doc_links in links
    ]
    return scores, [(*link, n, link in best_links) for link, n in counts.items()]


def test_tokens_and_groups_match_reference_tokenizers(
    spark, vocabulary, piece_model, groups_of
):
    rng = random.Random(1)
    random_texts = (
        "".join(rng.choices(" \n\tab'sé漢😀1.", k=rng.randrange(30)))
        for _ in range(300)
    )
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *TOKENIZER_EDGE_CASES,
                *random_texts,
                generate_text(1, 200_000),
                None,
            ]
        )
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "ids_a links groups")
    aligned = (
        alignment.align_tokens(docs_df, vocabulary, piece_model)
        .orderBy("doc_id")
        .collect()
    )
    for row, (_, text) in zip(aligned, rows, strict=True):
        groups = groups_of(text)
        assert row.groups == format_groups(groups)
        assert np.frombuffer(row.ids_a, "<u4").tolist() == [
            n for a, _ in groups for n in a
        ]
        assert np.frombuffer(row.ids_b, "<u4").tolist() == [
            n for _, b in groups for n in b
        ]
        assert np.frombuffer(row.links, "<u4").tolist() == [
            x[-1] for g in groups for x in g
        ]


@pytest.mark.parametrize(
    "options", [{}, {"spill_records": 1, "radix_bits": 1, "fan_in": 3}]
)
def test_counts_do_not_depend_on_spills_or_merge_passes(harsh_spark, options):
    rng = random.Random(2)
    links = [
        [(0, 0)] * 5
        + [(rng.randrange(4), rng.randrange(70)) for _ in range(rng.randrange(40))]
        for _ in range(100)
    ]
    tied_links = [(1, 70_000), (2, 70_000), (1, 70_000), (2, 70_000), (3, 70_000)]
    links += [[], links[0], tied_links, [(a, 99) for a in range(3000)]]
    doc_ids = [None, None, 7, 7, *range(4, len(links))]
    rows = [
        (i, np.array(doc_links, "<u4").tobytes())
        for i, doc_links in zip(doc_ids, links)
    ] + [(-1, None)]
    links_df = table(harsh_spark, rows, "doc_id long, links binary")
    counts = alignment.count_links(
        with_conflicting_columns(links_df, "spill place document n_best"), **options
    )

    scores, pairs = summarize_links([*links, []])
    assert_same_rows(counts.pairs().collect(), pairs)
    assert_same_rows(
        counts.documents()
        .select("doc_id", "spill", "n_links", "n_best", "count_sum")
        .collect(),
        [(i, "other", *score) for i, score in zip([*doc_ids, -1], scores)],
    )
    assert scores[links.index(tied_links)] == (5, 4, 9)


def test_handles_more_documents_than_spill_limit(spark):
    n_rows = spill_runs.MAX_DOCUMENTS + 5_000
    links_df = spark.range(0, n_rows, 1, 1).selectExpr(
        "id", "X'0100000002000000' AS links"
    )
    scored_df = alignment.count_links(links_df).documents()
    assert (
        scored_df.filter(f"n_best = 1 AND count_sum = {n_rows}").distinct().count()
        == n_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_has_no_links(spark, vocabulary, piece_model, rows):
    counts = alignment.count_links(
        alignment.align_tokens(documents(spark, rows), vocabulary, piece_model)
    )
    assert counts.pairs().collect() == []
    scored_df = counts.documents().select(
        "doc_id", "text", "groups", "n_links", "n_best", "count_sum"
    )
    assert_same_rows(scored_df.collect(), [(*row, "", 0, 0, 0) for row in rows])


def test_query_matches_brute_force(spark, data_dir, groups_of):
    doc_ids, texts = zip(*read_sample_table(data_dir, "documents", "doc_id", "text"))
    aligned = [groups_of(text) for text in texts]
    scores, _ = summarize_links(
        [[(a[-1], b[-1]) for a, b in groups] for groups in aligned]
    )
    expected = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            *score,
            sha256(format_groups(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups, score in zip(doc_ids, aligned, scores)
    ]
    assert_same_rows(
        queries.report_token_alignments(spark, data_dir).collect(), expected
    )
