"""Parallel FP-growth for class association rules, pruning extensions that cannot raise confidence.

As in Li et al., "PFP: Parallel FP-Growth for Query Recommendation" (2008), Spark builds each item's
conditional pattern base, and one task mines the rules in which that item is the least frequent.
Spark's built-in FPGrowth cannot prune this way: it enumerates all ``2**k`` subsets of ``k`` items
that frequently co-occur.

If a base has too many or too long paths for a single task, Spark repeatedly splits it by its next
item until every base is small enough.

An item that excludes none of a rule's counterexamples cannot raise the confidence of that rule or
any extension of it. Pruning such items loses no rule with higher confidence than all its sub-rules.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, expr
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.distributed.joins import join_group_aggregates
from quayside.distributed.metrics import materialize_and_count
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import deal_out

# A base is mined in a single task only if its paths have at most this many subsets in total.
MAX_SUBSETS = 2**20

_RULE_SCHEMA = pa.schema(
    {
        "items": pa.list_(pa.string()),
        "n": pa.int64(),
        "confidence": pa.float64(),
        "label": pa.bool_(),
    }
)

# A base is keyed by its rule and carries its parent's best confidence and counterexample count.
_PATTERN_BASE_COLUMNS = ["items", "label", "to_beat", "n_to_shut_out"]

_RULES_PER_ARROW_BATCH = 10_000


def mine_class_rules(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float,
    max_subsets: int = MAX_SUBSETS,
) -> DataFrame:
    """Mine rules with a support count ``n >= min_support`` and at least ``min_confidence``.

    The result includes every such rule with higher confidence than all of its sub-rules.

    Args:
        baskets: A boolean ``label`` and consistently sorted ``items``, ideally most frequent first.
        max_subsets: Limits the work a single task does on one pattern base.

    Returns:
        One row per rule, with ``items``, ``n``, ``confidence`` and ``label``.
    """

    def mine_base(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (items, label, best_confidence), pos_paths, neg_paths = (
            (k.as_py() for k in key),
            Counter(),
            Counter(),
        )
        for batch in batches:
            columns = batch.select(["path", "n_for", "n_against"]).to_pydict().values()
            for path, n_pos, n_neg in zip(*columns):
                pos_paths[tuple(path)], neg_paths[tuple(path)] = n_pos, n_neg
        extensions = _mine_extensions(
            items, +pos_paths, +neg_paths, min_support, best_confidence
        )
        for chunk in batched(extensions, _RULES_PER_ARROW_BATCH):
            yield pa.record_batch([*zip(*chunk), [label] * len(chunk)], _RULE_SCHEMA)

    pending_paths = (
        baskets.groupBy("items", "label")
        .count()
        .selectExpr(
            "items AS path",
            "stack(2, label, count, 0L, NOT label, 0L, count) AS (label, n_for, n_against)",
            "cast(array() AS array<string>) AS items",
            "0D AS best",
            "bigint(NULL) AS n_opposed",
        )
    )
    rule_dfs, n_oversized = [], 1
    while n_oversized:
        paths = materialize(_project_pattern_bases(pending_paths))
        bases, n_oversized = materialize_and_count(
            _score_and_prune_bases(paths, min_support, max_subsets), "is_heavy"
        )
        extendable_bases = bases.where("n_opposed > 0").drop("n", "confidence")
        scored_paths = join_group_aggregates(
            paths,
            extendable_bases,
            _PATTERN_BASE_COLUMNS[:2],
            "n_paths",
            "inner",
            ["path"],
        )
        small_bases = deal_out(
            scored_paths.where("NOT is_heavy"), *_PATTERN_BASE_COLUMNS[:2]
        ).groupBy(*_PATTERN_BASE_COLUMNS[:2], "best")
        rule_dfs += [
            bases.where("confidence IS NOT NULL").select(_RULE_SCHEMA.names),
            small_bases.applyInArrow(mine_base, from_arrow_schema(_RULE_SCHEMA)),
        ]
        pending_paths = scored_paths.where("is_heavy")
    return reduce(DataFrame.union, rule_dfs).where(col("confidence") >= min_confidence)


def _project_pattern_bases(paths: DataFrame) -> DataFrame:
    """Project each base's paths into one conditional pattern base per additional item."""
    return (
        paths.selectExpr("*", "posexplode(path) AS (depth, item)")
        .groupBy(
            array_append("items", col("item")).alias("items"),
            "label",
            col("best").alias("to_beat"),
            col("n_opposed").alias("n_to_shut_out"),
            F.slice("path", 1, col("depth")).alias("path"),
        )
        .agg(F.sum("n_for").alias("n_for"), F.sum("n_against").alias("n_against"))
    )


def _score_and_prune_bases(
    paths: DataFrame, min_support: float, max_subsets: int
) -> DataFrame:
    """Score the bases, dropping those that are infrequent or exclude no more counterexamples.

    ``confidence`` is null unless the base's rule improves on all of its ancestors.
    """
    return (
        paths.groupBy(*_PATTERN_BASE_COLUMNS)
        .agg(
            F.sum("n_for").alias("n"),
            F.sum("n_against").alias("n_opposed"),
            count("*").alias("n_paths"),
            expr("sum(pow(2, size(path))) AS n_subsets"),
        )
        .where(f"n >= {min_support} AND NOT n_opposed <=> n_to_shut_out")
        .withColumn("best", expr("greatest(n / (n + n_opposed), to_beat)"))
        .selectExpr(
            *("items", "label", "n", "n_opposed", "n_paths", "best"),
            "nullif(best, to_beat) AS confidence",
            f"n_opposed > 0 AND n_subsets > {max_subsets} AS is_heavy",
        )
    )


def _mine_extensions(
    items: list[str],
    pos_paths: Counter,
    neg_paths: Counter,
    min_support: float,
    best_confidence: float,
) -> Iterator[tuple[list[str], int, float]]:
    """Recursively mine a rule's extensions from its positive and negative path counts."""
    n_neg = neg_paths.total()
    neg_counts = _count_items(neg_paths)
    extendable = {}
    for item, support in _count_items(pos_paths).items():
        if support >= min_support and neg_counts[item] < n_neg:
            if (confidence := support / (support + neg_counts[item])) > best_confidence:
                yield [*items, item], support, confidence
            if neg_counts[item]:
                extendable[item] = max(confidence, best_confidence)
    pos_bases = _build_conditional_bases(pos_paths, extendable)
    neg_bases = _build_conditional_bases(neg_paths, extendable)
    for item, branch_best in extendable.items():
        yield from _mine_extensions(
            [*items, item],
            pos_bases.pop(item),
            neg_bases.pop(item),
            min_support,
            branch_best,
        )


def _count_items(paths: Counter) -> Counter:
    counts = Counter()
    for path, n in paths.items():
        for item in path:
            counts[item] += n
    return counts


def _build_conditional_bases(
    paths: Counter, candidates: Collection[str]
) -> dict[str, Counter]:
    """Build each candidate item's conditional pattern base, keeping only candidates in paths."""
    bases = defaultdict(Counter)
    for path, n in paths.items():
        filtered_path = tuple(item for item in path if item in candidates)
        for depth, item in enumerate(filtered_path):
            bases[item][filtered_path[:depth]] += n
    return bases
