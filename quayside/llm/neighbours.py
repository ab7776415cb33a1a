"""Cosine nearest-neighbour search using one vantage-point tree per shard.

A small vantage-point tree fitted on a sample, the *router*, partitions the space into cells. Each
cell is hash-partitioned into shards according to its size, so duplicate vectors do not cause skew.
Each shard is stored once, as a single row containing its tree. A search runs in two passes:

1. Each query searches one shard of its own cell to get a lower bound on its k-th best score.
2. It then searches the remaining shards of all cells that the router cannot prune with that bound.

On clustered data, a query searches few shards. On uniform high-dimensional data, pruning is
ineffective: a query is sent to nearly every shard and compared with most of its rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from quayside.distributed.joins import join_group_aggregates
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import deal_out
from quayside.llm import vp_tree
from quayside.llm.batches import to_list_array
from quayside.llm.sharing import broadcast_model
from quayside.llm.staging import bounded_sample
from quayside.llm.vp_tree import VPTree, Vectors
from quayside.sinks.files import group_consecutive_rows

# Maximum number of vector components per shard and in the router's sample: 16 MB as doubles.
VALUES_PER_PARTITION = 2**21

RELAXATIONS = (1.0, 1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0)

_SAMPLES_PER_CELL = 16

_CELL_KEY = ["dimensions", "cell"]
_QUERY_KEY = ["query_id", "relaxation"]
_TREE_SCHEMA = (
    "shard long, ids array<long>, values array<double>, "
    "order array<long>, vantages array<long>, radii array<double>"
)
_RESULT_SCHEMA = "query_id long, relaxation double, n_compared long, ids array<long>, scores array<double>"


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    relaxation: float | None = None,
    part_values: int = VALUES_PER_PARTITION,
) -> DataFrame:
    """Return each query's top ``k`` candidates by cosine similarity, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if
    its id is null, or its vector is null, empty, zero or has a null or non-finite component.
    Vectors may have any dimension, but are only compared with others of the same dimension.
    Duplicate ids are deduplicated by keeping the lexicographically smallest vector.

    Args:
        relaxation: 1 gives the exact result. A larger factor prunes more, and may miss a neighbour
            that is at most that factor nearer than the k-th one found. By default it is chosen by
            :meth:`Index.choose_relaxation`.

    Returns:
        ``query_id``, ``rank`` (1-based; ties go to the smaller id), ``vec_id`` and ``score``, the
        cosine similarity of the original vectors in double precision.
    """
    if k < 1 or (relaxation is not None and relaxation < 1):
        raise ValueError("k and the relaxation must be at least 1")
    index = Index.of(candidates, part_values)
    return index.search(queries, k, relaxation or index.choose_relaxation(queries, k))


def recall(results: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours (relaxation 1) that appear in ``results``."""
    join_keys = ["query_id", "vec_id"]
    matched = exact.select(*join_keys).join(
        results.select(*join_keys, "rank"), join_keys, "left"
    )
    n_found, n_true = matched.agg(count("rank"), count("*")).first()
    return n_found / n_true if n_true else 1.0


@dataclass(frozen=True)
class Index:
    """Materialized vantage-point trees over all valid candidates, reusable across searches."""

    _routers: Broadcast
    _cells: DataFrame
    _trees: DataFrame

    @classmethod
    def of(
        cls, candidates: DataFrame, part_values: int = VALUES_PER_PARTITION
    ) -> "Index":
        """Index all rows. Only the router uses a sample, of at most ``part_values`` components."""
        points = materialize(_prepare_vectors(candidates))
        routers = broadcast_model(
            candidates.sparkSession, _fit_routers(points, part_values)
        )
        assigned = materialize(_assign_cells(points, routers))
        n_shards = ceil(col("count") * col("dimensions") / part_values).alias(
            "n_shards"
        )
        cells = materialize(assigned.groupBy(*_CELL_KEY).count().select("*", n_shards))
        with_counts = join_group_aggregates(
            assigned, cells, _CELL_KEY, "count", "inner", ["vec_id"]
        )
        shards = deal_out(
            with_counts.select(_shard_id("vec_id"), "vec_id", "vector"), "shard"
        )
        return cls(
            routers,
            cells,
            materialize(
                shards.groupBy("shard").applyInArrow(_build_shard_tree, _TREE_SCHEMA)
            ),
        )

    def search(self, queries: DataFrame, k: int, relaxation: float) -> DataFrame:
        """Return each query's top ``k`` neighbours. See :func:`find_nearest_neighbours`."""
        top_k = _select_top_k(
            self._findings(_prepare_vectors(queries), k, [relaxation]), k
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def measure(
        self,
        queries: DataFrame,
        k: int,
        n_queries: int = 200,
        relaxations: Sequence = RELAXATIONS,
    ) -> DataFrame:
        """Compute ``recall`` and ``n_compared`` pairs per ``relaxation`` on a sample of queries."""
        sample = bounded_sample(
            materialize(_prepare_vectors(queries)), n_queries, "vec_id"
        )
        shard_results = materialize(
            self._findings(sample, k, sorted({1, *relaxations}))
        )
        top_k = _select_top_k(shard_results, k)
        exact = top_k.filter("relaxation = 1").select("query_id", "vec_id")
        hits = top_k.join(exact, exact.columns).groupBy("relaxation").count()
        costs = shard_results.groupBy("relaxation").agg(
            F.sum("n_compared").alias("n_compared")
        )
        recall_expr = f"nvl(try_divide(nvl(count, 0), {exact.count()}), 1) AS recall"
        return costs.join(hits, "relaxation", "left").selectExpr(
            *costs.columns, recall_expr
        )

    def choose_relaxation(
        self, queries: DataFrame, k: int, min_recall: float = 0.96
    ) -> float:
        """Return the largest relaxation that reaches ``min_recall`` in :meth:`measure`."""
        eligible = self.measure(queries, k).filter(col("recall") >= min_recall)
        return eligible.agg(F.max("relaxation")).first()[0] or 1.0

    def _findings(
        self, queries: DataFrame, k: int, relaxations: Sequence[float]
    ) -> DataFrame:
        """Run both search passes and return per-shard results for each query and relaxation."""
        relaxation_col = explode(lit([float(factor) for factor in relaxations])).alias(
            "relaxation"
        )
        assigned = _assign_cells(queries, self._routers).withColumnRenamed(
            "vec_id", "query_id"
        )
        # Safe to broadcast: at most one cell per sampled vector, plus one per unsampled dimension.
        cells = broadcast(self._cells)
        home_queries = materialize(
            assigned.join(cells, _CELL_KEY, "left").select(
                "query_id",
                relaxation_col,
                "dimensions",
                "vector",
                _shard_id("query_id"),
            )
        )
        home_results = materialize(
            self._visit(home_queries.withColumn("floor", lit(-np.inf)), k)
        )
        lower_bounds = (
            _select_top_k(home_results, k)
            .filter(col("rank") == k)
            .select(*_QUERY_KEY, "score")
        )
        bounded = home_queries.join(lower_bounds, _QUERY_KEY, "left").selectExpr(
            *_QUERY_KEY,
            "dimensions",
            "vector",
            "shard AS home",
            "nvl(score, double('-inf')) AS floor",
        )
        routed = _assign_cells(bounded, self._routers).join(cells, _CELL_KEY)
        fanout_queries = routed.withColumn(
            "part", expr("explode(sequence(0, n_shards - 1))")
        )
        fanout_queries = fanout_queries.withColumn(
            "shard", xxhash64(*_CELL_KEY, "part")
        ).filter("shard <> home")
        return home_results.unionByName(self._visit(fanout_queries, k))

    def _visit(self, shard_queries: DataFrame, k: int) -> DataFrame:
        """Co-partition trees and queries, and search. Each tree is sent once, to a single task."""
        trees = self._trees.selectExpr("shard", "struct(* EXCEPT (shard)) AS tree")
        combined = trees.unionByName(
            shard_queries.select("shard", *_QUERY_KEY, "floor", "vector"), True
        )
        ordered = deal_out(combined, "shard").sortWithinPartitions(
            "shard", isnull("tree")
        )
        return ordered.mapInArrow(partial(_search_shards, k), _RESULT_SCHEMA)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid = df.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector").filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> abs(double(x)) < double('Infinity'))"
    )
    deduplicated = valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return deduplicated.withColumn("dimensions", size("vector"))


def _shard_id(id_column: str) -> Column:
    return xxhash64(*_CELL_KEY, pmod(xxhash64(id_column), "n_shards")).alias("shard")


def _select_top_k(shard_results: DataFrame, k: int) -> DataFrame:
    pairs = shard_results.selectExpr(
        *_QUERY_KEY, "inline(arrays_zip(ids, scores)) AS (vec_id, score)"
    )
    rank = row_number().over(
        Window.partitionBy(*_QUERY_KEY).orderBy(desc("score"), "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= k)


def _fit_routers(
    points: DataFrame, part_values: int
) -> dict[int, tuple[VPTree, Vectors]]:
    """Fit one router per vector length in the sample. Other lengths get a single cell."""
    n_values, max_dimensions = points.agg(
        F.sum("dimensions"), F.max("dimensions")
    ).first()
    if not n_values or n_values <= part_values:
        return {}
    n_cells = -(-n_values // part_values)
    sample_size = max(
        min(_SAMPLES_PER_CELL * n_cells, part_values // max_dimensions), 1
    )
    sample = (
        bounded_sample(points, sample_size, "vec_id")
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    groups = {
        n: _to_vectors(rows, "vec_id")
        for batch in sample
        for n, rows in _group_by_dimensions(batch)
    }
    return {
        n: (vp_tree.build_tree(group, max(sample_size // n_cells, 2)), group)
        for n, group in groups.items()
    }


def _assign_cells(df: DataFrame, routers: Broadcast) -> DataFrame:
    """Add each row's ``cell``. Given a ``floor`` column, emit one row per unpruned cell instead."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimensions, group in (
            item for batch in batches for item in _group_by_dimensions(batch)
        ):
            assignments = [(0, np.arange(len(group)))]
            if dimensions in routers.value:
                bounds = [
                    group[n].to_numpy() for n in ("floor", "relaxation") if n in columns
                ]
                assignments = vp_tree.route_queries_to_leaves(
                    *routers.value[dimensions], _to_vectors(group, columns[0]), *bounds
                )
            for cell, row_indices in assignments:
                yield group.take(row_indices).append_column(
                    "cell", pa.array(np.full(len(row_indices), cell))
                )

    columns = df.columns
    return df.mapInArrow(route_batches, df.selectExpr("*", "0L AS cell").schema)


def _group_by_dimensions(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = batch["dimensions"].to_numpy()
    return (
        (int(length), batch.filter(lengths == length)) for length in np.unique(lengths)
    )


def _to_vectors(batch: pa.RecordBatch, id_column: str) -> Vectors:
    values = batch["vector"].flatten().cast(pa.float64()).to_numpy()
    return Vectors.of(batch[id_column].to_numpy(), values.reshape(len(batch), -1))


def _build_shard_tree(shard: pa.Table) -> pa.Table:
    [batch] = shard.sort_by("vec_id").combine_chunks().to_batches()
    points = _to_vectors(batch, "vec_id")
    tree_row = shard.select(["shard"]).slice(0, 1)
    arrays = {
        "ids": points.ids,
        "values": points.values.ravel(),
        **vp_tree.build_tree(points)._asdict(),
    }
    for name, array in arrays.items():
        tree_row = tree_row.append_column(name, to_list_array([0, len(array)], array))
    return tree_row


def _search_shards(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run each shard's queries against its tree: the first row, unless the shard has no vectors."""
    for _, slices in group_consecutive_rows(batches, "shard"):
        first_batch = next(slices)
        if not first_batch["tree"][0].is_valid:
            continue
        ids, values, *tree_arrays = (
            field.values.to_numpy() for field in first_batch["tree"][0].values()
        )
        points = Vectors.of(ids, values.reshape(len(ids), -1))
        for queries in filter(len, chain([first_batch.slice(1)], slices)):
            bounds = queries["relaxation"].to_numpy(), queries["floor"].to_numpy()
            top_k = vp_tree.search(
                VPTree(*tree_arrays),
                points,
                _to_vectors(queries, "query_id"),
                k,
                *bounds,
            )
            is_found = np.isfinite(top_k.scores)
            offsets = np.append(0, is_found.sum(axis=1).cumsum())
            list_arrays = [
                to_list_array(offsets, matrix[is_found])
                for matrix in (top_k.ids, top_k.scores)
            ]
            columns = [
                *queries.select(_QUERY_KEY).columns,
                top_k.n_compared,
                *list_arrays,
            ]
            yield pa.record_batch(columns, [*_QUERY_KEY, "n_compared", "ids", "scores"])
