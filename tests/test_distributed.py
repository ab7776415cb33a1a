"""Tests comparing the skew-resistant primitives with plain joins and brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from quayside.distributed import graphs, joins, sizing
from quayside.distributed.ordering import with_running_total
from quayside.distributed.scratch import (
    materialize,
    scratch_scope,
    get_shared_root,
    run_concurrently,
)
from tests.support.compare import assert_same_rows, local, collect_rows


@pytest.fixture
def unadaptive(harsh_spark):
    """Return a session with AQE and auto-broadcast disabled to preserve planned partitioning."""
    session = harsh_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_skewed_lines(spark, n_rows=20_000):
    """Build lines where 75% share key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 4 > 0 THEN 0 WHEN id % 100 > 0 THEN id % 999 END AS key"
    return spark.range(n_rows).selectExpr("1L AS batch_id", "id AS line_id", key_expr)


def get_max_partition_share(df) -> float:
    sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(sizes.values()) / sizes.total()


def links(spark, edges):
    return spark.createDataFrame(pa.table(list(zip(*edges)), names=["node", "target"]))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(harsh_spark, how):
    lines_df = make_skewed_lines(harsh_spark, 2_000)
    lookup_df = harsh_spark.range(600).selectExpr("id % 500 AS key", "id AS value")
    assert_same_rows(
        collect_rows(joins.lookup_join(lines_df, lookup_df, ["key"], how)),
        collect_rows(lines_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("hot_keys", [None, [0]])
def test_salted_lookup_spreads_hot_key_across_partitions(unadaptive, hot_keys):
    lines_df = make_skewed_lines(unadaptive)
    lookup_df = unadaptive.range(500).toDF("key")
    assert get_max_partition_share(lines_df.join(lookup_df, "key")) > 0.75
    salted_df = joins.lookup_join(
        lines_df, lookup_df, ["key"], "inner", hot_keys=hot_keys
    )
    assert get_max_partition_share(salted_df) < 0.3
    assert salted_df.count() == lines_df.join(lookup_df, "key").count()


def test_join_group_aggregates_reduces_skew_and_preserves_rows(unadaptive, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    lines_df = make_skewed_lines(unadaptive)
    counts_df = lines_df.groupBy("key").count()
    joined_df = joins.join_group_aggregates(lines_df, counts_df, ["key"], "count")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(lines_df.join(counts_df, "key", "left"))
    )
    assert get_max_partition_share(joined_df) < 0.3


def test_fits_broadcast_respects_threshold(spark):
    assert sizing.fits_broadcast(spark.range(1_000))
    assert not sizing.fits_broadcast(spark.range(100_000_000))


def test_is_clustered_by_distinguishes_ordered_from_scattered_keys(spark, monkeypatch):
    monkeypatch.setattr(sizing, "has_few_splits", lambda _: False)
    df = spark.range(0, 1_000, 1, 8).selectExpr(
        "id DIV 50 AS in_order", "id % 20 AS scattered"
    )
    assert sizing.is_clustered_by(df, ["in_order"])
    assert not sizing.is_clustered_by(df, ["scattered"])


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_running_total_handles_dense_and_sparse_keys(request, session):
    rng = random.Random(3)
    keys = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (5, 20, 43, 63)
        for _ in range(60)
    }
    rows = [(rng.choice("aab"), key, rng.randrange(9)) for key in sorted(keys)]
    expected = []
    for group in "ab":
        group_rows = [row for row in rows if row[0] == group]
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]
    rng.shuffle(rows)
    table = pa.table(list(zip(*rows)), names=["part", "key", "n"])
    df = request.getfixturevalue(session).createDataFrame(table)
    totals_df = with_running_total(df, ["part"], ["key"], "n", "so_far", total="whole")
    assert_same_rows(collect_rows(totals_df), expected)


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_resolves_terminal_nodes_and_detects_cycles(request, session):
    rng = random.Random(5)
    targets = {node: rng.randrange(130) for node in range(120)}
    targets |= {node: node + 1 for node in range(200, 240)} | {
        300: 301,
        301: 302,
        302: 301,
    }

    def traverse(node):
        path = [node]
        while path[-1] in targets and len(path) <= len(targets):
            path.append(targets[path[-1]])
        return (
            (node, None, None)
            if path[-1] in targets
            else (node, path[-1], len(path) - 1)
        )

    resolved_df = graphs.resolve_terminal_nodes(
        links(request.getfixturevalue(session), targets.items())
    )
    assert_same_rows(collect_rows(resolved_df), map(traverse, targets))


def test_finds_connected_components_in_path_star_and_random_graphs(
    harsh_spark, monkeypatch
):
    monkeypatch.setattr(graphs, "_ARROW_BATCHES_PER_CONTRACTION", 1)
    rng = random.Random(7)
    path = rng.sample(range(1_000, 2_000), 20)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(900, 950)), (500, 500)]
    edges += [(rng.randrange(100), rng.randrange(100)) for _ in range(40)]
    rng.shuffle(edges)
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = [(node, min(component)) for node, component in components.items()]
    assert_same_rows(
        collect_rows(graphs.connected_groups(links(harsh_spark, edges))), expected
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file = local(scoped_df.inputFiles()[0].replace("file://", "file:"))
        assert file.is_relative_to(local(get_shared_root(spark)))
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_cluster_session({}))
