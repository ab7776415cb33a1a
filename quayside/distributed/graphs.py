"""Graph algorithms for resolving terminal nodes and finding connected components.

Both need a number of iterations logarithmic in the longest path. Each iteration is written to
the shared checkpoint directory, which truncates lineage and protects against executor loss.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from quayside.distributed.joins import fits_broadcast, lookup_join
from quayside.distributed.scratch import materialize

# Broadcast joins need no shuffle, so several pointer jumps per iteration are cheap.
_BROADCAST_JUMPS = 3

_ARROW_BATCHES_PER_CONTRACTION = 50


def resolve_terminal_nodes(links: DataFrame) -> DataFrame:
    """Resolve each node to its terminal node, the first on its path with no outgoing edge.

    Uses pointer jumping: each path is extended by the path that starts at its current target.

    Args:
        links: Edges with non-null ``node`` (unique) and ``target`` columns.

    Returns:
        ``node``, ``end`` and ``hops``; the last two are null if the path enters a cycle.
    """
    pending = materialize(
        links.select("node", "target", lit(1).cast("long").alias("hops"))
    ).withColumn("arrived", lit(False))
    resolved: list[DataFrame] = []
    n_pending = None
    while n_pending != 0:
        extended = materialize(
            _jump_pointers(pending, reduce(DataFrame.unionByName, resolved, pending))
        )
        resolved.append(extended.filter("arrived"))
        pending = extended.filter("NOT arrived")
        n_previous, n_pending = n_pending, pending.count()
        # Every iteration resolves the shortest acyclic path, so no progress means only cycles remain.
        if n_pending == n_previous:
            break
    return reduce(DataFrame.unionByName, resolved, pending).select(
        "node",
        when(col("arrived"), col("target")).alias("end"),
        when(col("arrived"), col("hops")).alias("hops"),
    )


def _jump_pointers(pending: DataFrame, all_paths: DataFrame) -> DataFrame:
    successors = all_paths.selectExpr(
        "node AS target",
        "target AS next_target",
        "hops AS next_hops",
        "arrived AS next_arrived",
    )
    for _ in range(_BROADCAST_JUMPS if fits_broadcast(successors) else 1):
        pending = lookup_join(
            pending, successors, ["target"], spread_by=["node"]
        ).selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_arrived, true) AS arrived",
        )
    return pending


def connected_groups(links: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component, ignoring edge direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither adds edges or collects a node's neighbours in one task.

    Args:
        links: Edges with non-null ``node`` and ``target``; duplicates and self-loops are allowed.

    Returns:
        ``node`` and ``root``, one row per node.
    """
    links = links.select("node", "target")
    contracted = materialize(links.mapInArrow(_contract_locally, links.schema))
    edges = contracted.filter("node <> target")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    self_loops = contracted.select("node", col("node").alias("target"))
    return (
        edges.unionByName(self_loops).groupBy("node").agg(F.min("target").alias("root"))
    )


def _contract_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on bounded chunks of edges, mapping each node to its component's minimum.

    Like a partial aggregation, this is only an optimization that reduces work in later iterations.
    """
    for chunk in batched(batches, _ARROW_BATCHES_PER_CONTRACTION):
        parents: dict = {}
        for edge in zip(*pa.Table.from_batches(chunk).to_pydict().values()):
            low, high = sorted(_find_root(parents, endpoint) for endpoint in edge)
            parents[high] = low
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]], chunk[0].schema
        )


def _find_root(parents: dict, node):
    while parents.setdefault(node, node) != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its smaller endpoint.

    Here and below, every edge is oriented so that ``node`` is greater than ``target``.
    """
    min_neighbours = edges.groupBy(col("node").alias("lower")).agg(
        F.min("target").alias("lowest")
    )
    joined = lookup_join(
        edges.withColumnRenamed("target", "lower"),
        min_neighbours,
        ["lower"],
        "left",
        ["node"],
    )
    return joined.select("node", coalesce("lowest", "lower").alias("target")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("target").alias("lowest"))
    neighbours = lookup_join(
        edges, min_neighbours, ["node"], "inner", ["target"]
    ).filter("target <> lowest")
    return (
        min_neighbours.union(neighbours.select("target", "lowest"))
        .toDF("node", "target")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, target, false) AS (node, links_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(links_down) AND count(*) > 1 AS tangled")
    )
    return degrees.filter("tangled").isEmpty()
