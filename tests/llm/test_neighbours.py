from math import inf, nan

import numpy as np

from quayside.llm import neighbours, queries, vp_tree
from tests.llm.support import read_sample_table, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.scans import capture_stages

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows: list[tuple], query_ids, k: int) -> list[tuple]:
    vectors = {
        vec_id: np.array(vector) / np.abs(vector).max() for vec_id, vector in rows
    }
    results = []
    for query_id in query_ids:
        query = vectors[query_id]
        scored = sorted(
            (
                -(query * candidate).sum()
                / np.sqrt((query**2).sum() * (candidate**2).sum()),
                vec_id,
            )
            for vec_id, candidate in vectors.items()
            if vec_id != query_id and len(candidate) == len(query)
        )
        results += [
            (query_id, rank, i, float(-s)) for rank, (s, i) in enumerate(scored[:k], 1)
        ]
    return results


def test_relaxation_of_one_is_exact_across_shards_blocks_and_ties(harsh_spark):
    vectors = np.random.default_rng(0).standard_normal((900, 4))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = table(harsh_spark, rows, SCHEMA)
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df, 5, relaxation=1, part_values=1500
    )
    expected = brute_force_neighbours(rows, range(0, 900, 7), 5)
    assert_same_rows(collect_rows(result_df.filter("query_id % 7 = 0")), expected)


def test_higher_relaxation_prunes_more_within_approximation_bound():
    rng = np.random.default_rng(1)
    points = vp_tree.Vectors.of(np.arange(20_000), rng.standard_normal((20_000, 5)))
    query_vectors = vp_tree.Vectors.of(np.full(100, -1), rng.standard_normal((100, 5)))
    tree = vp_tree.build_tree(points)
    exact, relaxed = (
        vp_tree.search(tree, points, query_vectors, 5, relaxation)
        for relaxation in (1, 2)
    )
    assert (exact.ids == np.argsort(-query_vectors.units @ points.units.T)[:, :5]).all()
    assert relaxed.n_compared.sum() < 0.7 * exact.n_compared.sum() < 0.1 * 100 * 20_000
    assert (1 - relaxed.scores <= 2**2 * (1 - exact.scores)).all()
    assert (
        np.mean([np.isin(*pair).mean() for pair in zip(exact.ids, relaxed.ids)]) >= 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        valid_rows[0],
        (1, [2.0, 5.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "shard block vector score rank"
    )
    assert_same_rows(
        collect_rows(neighbours.find_nearest_neighbours(vectors_df, vectors_df)),
        brute_force_neighbours(valid_rows, [1, 2, 3, 4], 5),
    )


def test_clustered_queries_prune_most_shards_and_limit_shuffle_size(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))[rng.integers(40, size=12_000)]
    vectors = centres + 0.02 * rng.standard_normal(centres.shape)
    rows = list(enumerate(vectors.tolist()))
    vectors_df = table(spark, rows, SCHEMA)
    actual = []
    index = neighbours.Index.of(vectors_df, part_values=500 * 16)
    stages = capture_stages(
        spark,
        lambda: actual.extend(collect_rows(index.search(vectors_df, 5, relaxation=1))),
    )
    expected = brute_force_neighbours(rows, range(0, 12_000, 1_000), 5)
    assert_same_rows([row for row in actual if row[0] % 1_000 == 0], expected)
    # Replicating every query to all 24+ shards would alone shuffle 24 times the vectors' size.
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 16 * vectors.nbytes

    exact, *_, most_relaxed = sorted(
        index.measure(vectors_df, 5, n_queries=100).collect()
    )
    assert exact.recall == 1 >= most_relaxed.recall
    assert most_relaxed.n_compared < exact.n_compared < 0.2 * 100 * len(rows)


def test_handles_vectors_larger_than_shard_size(spark):
    rows = list(
        enumerate(np.random.default_rng(3).standard_normal((8, 50_000)).tolist())
    )
    vectors_df = table(spark, rows, SCHEMA)
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df, 3, relaxation=1, part_values=40_000
    )
    assert_same_rows(collect_rows(result_df), brute_force_neighbours(rows, range(8), 3))


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], SCHEMA)
    assert neighbours.find_nearest_neighbours(empty_df, empty_df).collect() == []


def test_query_meets_recall_target_against_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_sample_table(data_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0], 5
    )
    result_df = queries.report_nearest_neighbours(spark, data_dir)
    expected_df = table(
        spark, expected, "query_id long, rank int, vec_id long, score double"
    )
    assert result_df.dtypes == expected_df.dtypes
    assert neighbours.recall(result_df, expected_df) >= 0.9
    assert neighbours.recall(result_df.filter("rank = 1"), expected_df) <= 0.2
