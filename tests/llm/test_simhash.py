import numpy as np
import pytest
import xxhash

from quayside.distributed.graphs import connected_groups
from quayside.llm import bk_tree, queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.scans import capture_stages


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    ids: list[int], fingerprints: list[int], radius: int
) -> list[int]:
    """Label connected components by propagating the minimum ID across all pairs within the Hamming radius."""
    points = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(points[:, None] ^ points) <= radius
    labels = np.array(ids)
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_nearby_fingerprints(seed: int, n: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few bits of earlier ones.

    The result contains chains, clusters and isolated points.
    """
    rng = np.random.default_rng(seed)
    points = rng.integers(2**64, size=5, dtype=np.uint64).tolist()
    while len(points) < n:
        flipped_bits = rng.choice(64, rng.integers(1, 8), replace=False).tolist()
        points.append(
            points[rng.integers(len(points))] ^ sum(1 << bit for bit in flipped_bits)
        )
    return rng.permutation(np.unique(np.array(points, np.uint64))).view(np.int64)


@pytest.mark.parametrize("radius", [0, 4, 30])
def test_bk_tree_radius_search_matches_brute_force(radius):
    points = generate_nearby_fingerprints(1, 400)[:380]
    offsets = np.array([0, 1, 80, 380])
    tree_ids = np.arange(len(points)) % 3
    levels = bk_tree.search(
        points, offsets, bk_tree.build_trees(points, offsets), points, tree_ids, radius
    )
    expected = [
        (query_idx, point_idx)
        for query_idx, tree_id in enumerate(tree_ids)
        for point_idx in range(offsets[tree_id], offsets[tree_id + 1])
        if (int(points[query_idx] ^ points[point_idx]) % 2**64).bit_count() <= radius
    ]
    assert sorted(pair for level in levels for pair in zip(*level)) == expected


def test_sharding_buckets_preserves_connected_components(harsh_spark):
    points = generate_nearby_fingerprints(2, 600).tolist()
    edges_df = simhash.find_near_duplicate_edges(
        table(harsh_spark, list(zip(points)), "fingerprint long"), 4, 6
    )
    roots = dict(collect_rows(connected_groups(edges_df)))
    assert [roots.get(point, point) for point in points] == brute_force_components(
        points, points, 4
    )


def test_edge_case_long_and_duplicate_texts_match_brute_force(spark):
    base_text = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "é",
        "É",
        "a b c d e",
        generate_text(2, 200_000),
        *[base_text] * 40,
    ]
    rows = [*enumerate([*texts, *(f"{base_text} {n}" for n in range(30))]), (3, "one")]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint root count component_id"
    )
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1]) for row in rows]
    actual = [
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in collect_rows(
            simhash.cluster_near_duplicates(docs)
        )
    ]
    assert_same_rows(
        actual, zip(ids, fingerprints, brute_force_components(ids, fingerprints, 4))
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(seed, 2000) for seed in (1, 2, 3))
    rows = [
        (5, text_a),
        (2, f"{text_a} x"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (None, text_c),
        (7, "other"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (8, None), (9, "")]), "id row checksum repeat"
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        values(deduped_df, "doc_id", "text"),
        [*(rows[n] for n in (1, 3, 5, 6)), (8, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.cluster_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_report_matches_brute_force(spark, data_dir):
    ids, texts = zip(*read_sample_table(data_dir, "documents", "doc_id", "text"))
    fingerprints = list(map(fingerprint, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        brute_force_components(ids, fingerprints, 4),
    )
    assert_same_rows(
        collect_rows(queries.report_near_duplicates(spark, data_dir)), expected
    )


def test_unique_documents_are_not_shuffled(spark, tmp_path):
    rows = [(n, generate_text(min(n, 390), 2_000)) for n in range(400)]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    deduped_df = simhash.drop_near_duplicates(
        spark.read.parquet(str(tmp_path / "docs"))
    )
    actual = []
    stages = capture_stages(spark, lambda: actual.extend(deduped_df.collect()))
    assert sorted(actual) == rows[:391]
    n_bytes = sum(len(text) for _, text in rows)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < n_bytes / 20
