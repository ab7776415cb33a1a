import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from quayside.llm import packing, queries
from quayside.llm.hilbert import hilbert_keys
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)


def collect_in_stream_order(segments_df) -> list:
    return sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )


def assert_contiguous(segments: list, sequence_length: int) -> None:
    position = 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        position += segment.length
    assert all(prev.curve_key <= curr.curve_key for prev, curr in pairwise(segments))


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_exactly_once_for_edge_case_rows(
    harsh_spark, vocabulary, tokenizer
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), *[generate_text(2, 30)] * 40]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "another text")]
    docs_df = with_conflicting_columns(
        documents(harsh_spark, rows), "ids start position range checksum"
    )
    segments = collect_in_stream_order(
        packing.pack_documents(docs_df, vocabulary, 1, 64)
    )
    assert_contiguous(segments, 64)
    reconstructed = []
    for segment in segments:
        if segment.start == 0:
            reconstructed.append((segment.doc_id, []))
        assert segment.start == len(reconstructed[-1][1])
        reconstructed[-1][1].extend(np.frombuffer(segment.ids, "<u4").tolist())
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    assert sorted(reconstructed, key=str) == sorted(expected, key=str)


def test_similar_documents_are_adjacent_regardless_of_partitioning(
    spark, harsh_spark, vocabulary
):
    topics = ["ka lo mi", "sun day rain", "12 34 56", "zig bor wuf"]
    rows = [
        (doc_id, generate_text(doc_id, 300, topics[doc_id % 4]))
        for doc_id in range(120)
    ]
    segments = collect_in_stream_order(
        packing.pack_documents(documents(spark, rows, 1), vocabulary, 1)
    )
    assert segments == collect_in_stream_order(
        packing.pack_documents(documents(harsh_spark, rows, 5), vocabulary, 1)
    )
    n_topic_changes = sum(
        prev.doc_id % 4 != curr.doc_id % 4 for prev, curr in pairwise(segments)
    )
    assert n_topic_changes < 15, "a random order changes topic about 90 times"


@pytest.mark.parametrize(
    "n_documents, last", [(12, [1] * 4), (11, [1, 1, 1, 9, 9, 9, 9, 9])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, n_documents, last
):
    segments_df = packing.pack_documents(
        documents(spark, [(n, "") for n in range(n_documents)]), vocabulary, 1, 8
    )
    sequences = (
        packing.assemble_sequences(segments_df, 9, 8).orderBy("sequence_id").collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [1] * 8,
        last,
    ]


def test_empty_input_returns_no_segments(spark, vocabulary):
    assert packing.pack_documents(documents(spark, []), vocabulary, 1).collect() == []


def test_query_packs_every_document(spark, data_dir, tokenizer):
    segments = collect_in_stream_order(queries.report_sequence_packing(spark, data_dir))
    assert_contiguous(segments, 2048)
    segments_by_doc = defaultdict(list)
    for segment in segments:
        segments_by_doc[segment.doc_id].append(segment)
    for doc_id, text in read_sample_table(data_dir, "documents", "doc_id", "text"):
        token_ids = np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        assert sum(segment.length for segment in segments_by_doc[doc_id]) == len(
            token_ids
        )
        for segment in segments_by_doc[doc_id]:
            assert segment.doc_tokens == len(token_ids)
            assert segment.ids_crc32 == zlib.crc32(
                token_ids[segment.start : segment.start + segment.length]
            )
