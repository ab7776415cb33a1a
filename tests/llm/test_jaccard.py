import random
from itertools import combinations

import pytest

from quayside.llm import jaccard, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def brute_force_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    clusters = [{n} for n in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if (
                100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
                and j not in clusters[i]
            ):
                clusters[i] |= clusters[j]
                for member in clusters[j]:
                    clusters[member] = clusters[i]
    doc_ids = [doc_id for doc_id, _ in rows]
    component_ids = (
        min((doc_ids[n] for n in cluster if doc_ids[n] is not None), default=None)
        for cluster in clusters
    )
    return list(zip(doc_ids, map(len, shingle_sets), component_ids))


def edited(
    text: str, n_edits: int, rng: random.Random, n_new_words: int = 10**9
) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        replacement = [f"n{rng.randrange(n_new_words)}"] * rng.randrange(2)
        words[position : position + rng.randrange(2)] = replacement
    return " ".join(words)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


@pytest.mark.parametrize(
    "shingle, percent, n_fragments", [(3, 90, 8), (1, 55, 1), (5, 80, 3)]
)
def test_clusters_match_brute_force(spark, shingle, percent, n_fragments):
    rng = random.Random(percent)
    texts = list(EDGE_CASE_TEXTS * 2)
    for seed in range(40):
        variants = [generate_text(seed, rng.choice([4, 12, 40, 75, 150, 300]))]
        for _ in range(rng.choice([0, 1, 5, 45])):
            variants.append(
                edited(rng.choice(variants), rng.randrange(7), rng, n_new_words=5)
            )
        texts += variants
    texts += [
        f"{generate_text(99, 100)} {generate_text(seed, seed % 14)}"
        for seed in range(100, 200)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = jaccard.cluster_similar_documents(
        documents(spark, rows), shingle, percent, n_fragments
    )
    assert_same_rows(result_df.collect(), brute_force_groups(rows, shingle, percent))


def test_similarity_threshold_is_inclusive_at_every_size(spark):
    rows = []
    for size in range(10, 700, 10):
        for start, n_removed in (
            (size * 2_000, size // 10),
            (size * 2_000 + 1_000, size // 10 + 1),
        ):
            original = make_numbered_words(start, start + size)
            truncated = make_numbered_words(start, start + size - n_removed)
            rows += [(start, original), (start + 1, truncated)]
    actual = jaccard.cluster_similar_documents(
        documents(spark, rows), shingle=1, percent=90
    ).collect()
    assert sorted(row.doc_id for row in actual if row.doc_id != row.component_id) == [
        size * 2_000 + 1 for size in range(10, 700, 10)
    ]


def test_handles_edge_cases_long_texts_and_transitive_matches(harsh_spark):
    long_text = generate_text(1, 60_000)
    rows = [
        *((100 - n, make_numbered_words(4 * n, 4 * n + 100)) for n in range(12)),
        *(
            (1, "Same Three Words"),
            (1, "same three\nwords"),
            (None, "SAME three words"),
        ),
        *((None, "only null ids"), (None, "only null ids"), (2, "École"), (3, "école")),
        *(
            (4, long_text),
            (5, f"{long_text} more"),
            (4, "a shared id links nothing"),
            (6, ""),
            (7, None),
        ),
    ]
    docs_df = with_conflicting_columns(
        documents(harsh_spark, rows), "source variant size set_id component_id"
    )
    actual = jaccard.cluster_similar_documents(docs_df, shingle=3, percent=90).collect()
    assert_same_rows(actual, brute_force_groups(rows, 3, 90))
    assert {row.component_id for row in actual if (row.doc_id or 0) > 80} == {89}


def test_large_cluster_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_candidates = jaccard._SimilarityJoin._candidates

    def spy_candidates(*args):
        pairs_df = original_candidates(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard._SimilarityJoin, "_candidates", spy_candidates)
    rng = random.Random(1)
    base_text = generate_text(1, 200)
    boilerplate = generate_text(2, 150)
    rows = [(n, edited(base_text, 1, rng) + f" tail{n}") for n in range(1_500)]
    rows += [
        (n, f"{boilerplate} {make_numbered_words(n * 100, n * 100 + 12)}")
        for n in range(1_500, 3_000)
    ]
    actual = jaccard.cluster_similar_documents(
        documents(spark, rows), shingle=3, percent=90
    ).collect()
    assert all(
        row.component_id == (0 if row.doc_id < 1_500 else row.doc_id) for row in actual
    )
    assert len(actual) == len(rows) and sum(pair_counts) < 10 * len(rows)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard.cluster_similar_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="percent"):
        jaccard.cluster_similar_documents(documents(spark, []), percent=0)


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_groups(
        read_sample_table(data_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert_same_rows(
        queries.report_similar_documents(spark, data_dir).collect(), expected
    )
