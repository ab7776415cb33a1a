"""Cluster documents by word shingles, using an exact, vertically partitioned set similarity join.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017): the global shingle order, rarest first, is partitioned into *fragments*, which split every
set into *segments*. A pair's overlap is counted per fragment and then summed.

These steps prune candidate pairs without changing the result:

1. Identical sets are deduplicated, so any number of duplicates costs the same as one document.
2. Similar sets differ in few shingles, and therefore in few ranges of a much finer partitioning. A
   set with more unique ranges than that cannot have a match, and its shingles are never shuffled.
3. Similar sets share one of their rarest shingles (prefix filtering). Each such shingle defines a
   *bucket*, within which sizes, positions and a parity sketch bound the overlap of a pair.
4. Only pairs in different components need comparing. A few pivots per bucket are compared with its
   other members, then many more are sampled from those still unconnected, and so on. A cluster of
   near-duplicates is connected by its first pivots, so its pairs are never fully enumerated.

Shingles are compared as 64-bit hashes. This affects an overlap only if two different shingles
collide within the same pair of documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from quayside.distributed.bloom import KeyFilter
from quayside.distributed.graphs import connected_groups
from quayside.distributed.joins import join_group_aggregates, lookup_join
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import deal_out
from quayside.llm.batches import to_list_array, slice_batches
from quayside.llm.shingles import DEPTH_MASK, ShingleSets
from quayside.llm.spans import SOURCE_KEY, split_by_bitmap_filter
from quayside.llm.staging import lot, checkpoint_stage

# The two halves of a set's 128-bit digest.
_DIGEST_COLUMNS = ["high", "low"]

# One column per 64-bit word of a set's parity sketch; each shared shingle flips one sketch bit.
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(8)]

# The number of pivots grows by this factor with each pass over the buckets.
_PIVOT_GROWTH = 32

# A shingle's global sort key holds its log frequency in this many high bits, followed by hash bits.
_FREQUENCY_BITS = 7


def cluster_similar_documents(
    docs: DataFrame, shingle: int = 5, percent: int = 80, n_fragments: int = 8
) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least ``percent``.

    Each document is represented by the distinct shingles of its full text, with A-Z lowercased. A
    text shorter than a shingle counts as one shingle. A text that is null or has no words matches
    nothing. The threshold is inclusive. Rows with a null or duplicate ``doc_id`` are still treated
    as documents; a component with only null ids has a null ``component_id``. Other columns are not
    read. Task memory is proportional to the task's longest text.

    Args:
        n_fragments: The number of roughly balanced fragments to partition the shingle order into.
            Does not affect the result.

    Returns:
        Each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its component.
    """
    if shingle < 1 or n_fragments < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle and n_fragments must be positive, and percent from 1 to 100"
        )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(bigint(doc_id), 0L) AS source",
        "xxhash64(text) AS variant",
        "text",
    )
    return checkpoint_stage(
        docs.sparkSession,
        partial(_SimilarityJoin(shingle, percent, n_fragments).groups, texts),
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """The join described in the module docstring. ``set_id`` is a set's lowest row number."""

    shingle: int
    percent: int
    n_fragments: int

    def groups(self, texts: DataFrame) -> DataFrame:
        spark = texts.sparkSession
        schema = (
            "doc_id long, source long, variant long, size long, high long, low long, "
            "n_depths long, signatures array<long>"
        )
        signatures = texts.mapInArrow(
            partial(_compute_signatures, self.shingle, self.percent), schema
        )
        docs = materialize(
            signatures.withColumn("row_no", monotonically_increasing_id())
        )
        sets = materialize(
            docs.filter("size > 0")
            .groupBy(*_DIGEST_COLUMNS, "size", "n_depths")
            .agg(
                F.min("row_no").alias("set_id"),
                *(min_by(name, "row_no").alias(name) for name in SOURCE_KEY),
                F.min("doc_id").alias("least_id"),
                count("*").alias("n_rows"),
            )
        )
        candidate_sets = checkpoint_stage(spark, partial(self._sociable, docs, sets))
        roots = checkpoint_stage(spark, partial(self._roots, texts, candidate_sets))

        matched_sets = materialize(
            sets.join(roots, "set_id", "left").filter("n_rows > 1 OR root >= 0")
        )
        matched_sets = matched_sets.withColumn("root", coalesce("root", "set_id"))
        components = matched_sets.groupBy("root").agg(
            F.min("least_id").alias("component_id"), count("*").alias("n_sets")
        )
        assignments = join_group_aggregates(
            matched_sets, components, ["root"], "n_sets", "inner", _DIGEST_COLUMNS
        )
        assignments = assignments.select(*_DIGEST_COLUMNS, "component_id", "n_rows")
        members = docs.select(
            "doc_id", "row_no", *_DIGEST_COLUMNS, col("size").alias("n_shingles")
        )
        return join_group_aggregates(
            members, assignments, _DIGEST_COLUMNS, "n_rows", "left", ["row_no"]
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )

    def _sociable(self, docs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the sets that may still have a match after signature filtering (step 2)."""
        duplicate_sets = sets.filter("n_rows > 1").select(
            *_DIGEST_COLUMNS, "set_id", "n_rows"
        )
        signatures = docs.select("row_no", *_DIGEST_COLUMNS, "signatures")
        possible_duplicates, unique_docs = KeyFilter.of(
            duplicate_sets, _DIGEST_COLUMNS, duplicate_sets.count()
        ).split(signatures)
        unique_range_counts = (
            join_group_aggregates(
                possible_duplicates,
                duplicate_sets,
                _DIGEST_COLUMNS,
                "n_rows",
                "left",
                ["row_no"],
            )
            .filter("set_id IS NULL OR set_id = row_no")
            .unionByName(unique_docs, allowMissingColumns=True)
            .selectExpr("row_no", "explode(signatures) AS signature")
            .groupBy("signature")
            .agg(F.min("row_no").alias("set_id"), count("*").alias("n_sets"))
            .filter("n_sets = 1")
            .groupBy("set_id", col("signature").bitwiseAND(DEPTH_MASK))
            .count()
            .groupBy("set_id")
            .agg(count("*").alias("n_cuts"), F.min("count").alias("n_own"))
        )
        is_isolated = f"n_cuts = n_depths AND n_own * {self.percent} > size * {100 - self.percent}"
        candidate_sets = sets.join(unique_range_counts, "set_id", "left").filter(
            f"({is_isolated}) IS NOT TRUE"
        )
        return candidate_sets.select("set_id", *SOURCE_KEY, "size")

    def _roots(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the connected component ``root`` of every ``set_id`` that has a match."""
        spark = sets.sparkSession
        sorted_sets = checkpoint_stage(
            spark, partial(self._in_global_order, texts, sets)
        )
        segments = materialize(self._segments(sorted_sets))
        set_stats = sorted_sets.drop("places")
        # Prefix filter: a match shares this many shingles, so one is at least as far from the end.
        min_overlap = f"(size * {self.percent} + 99) DIV 100"
        members = sorted_sets.selectExpr(
            "set_id",
            "set_id AS root",
            "size - n_shared AS n_own",
            f"posexplode(slice(places, 1, int(n_shared - {min_overlap} + 1))) AS (position, bucket)",
        )
        roots = members.select("set_id", "root").limit(0)
        n_pivots = 1
        while not (
            unresolved := checkpoint_stage(
                spark, partial(_select_unresolved_buckets, members, n_pivots)
            )
        ).isEmpty():
            edges = checkpoint_stage(
                spark, partial(self._links, unresolved, set_stats, segments)
            )
            if not edges.isEmpty():
                all_edges = edges.union(roots).toDF("node", "target")
                roots = checkpoint_stage(
                    spark, partial(connected_groups, all_edges)
                ).toDF("set_id", "root")
            non_pivots = unresolved.filter("NOT is_pivot").drop("root", "is_pivot")
            members = non_pivots.join(roots, "set_id", "left")
            members = members.withColumn("root", coalesce("root", "set_id"))
            n_pivots *= _PIVOT_GROWTH
        return roots

    def _in_global_order(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return each set's shared shingles as ascending sort keys (``places``), plus their sketch.

        Sets that share too few shingles with other sets to have a match are dropped.
        """
        candidates = split_by_bitmap_filter(texts.drop("doc_id"), sets)[
            0
        ].dropDuplicates(SOURCE_KEY)
        set_texts = deal_out(
            candidates.join(sets, SOURCE_KEY).select("set_id", "text"), "set_id"
        )
        set_hashes = set_texts.mapInArrow(
            partial(_compute_shingle_hashes, self.shingle),
            "set_id long, hashes array<long>",
        )
        set_shingles = materialize(set_hashes).selectExpr(
            "set_id", "explode(hashes) AS shingle"
        )
        shared_shingles = set_shingles.groupBy("shingle").count().filter("count > 1")
        sort_key = expr(
            f"shiftleft(bigint(log2(count)), {64 - _FREQUENCY_BITS})"
            f" | shiftrightunsigned(shingle, {_FREQUENCY_BITS})"
        )
        word_index = pmod(shiftright("shingle", 6), len(_SKETCH_COLUMNS))
        bit_mask = expr("shiftleft(1L, int(shingle & 63))")
        return (
            join_group_aggregates(
                set_shingles, shared_shingles, ["shingle"], "count", "inner", ["set_id"]
            )
            .repartition("set_id")
            .groupBy("set_id")
            .agg(
                sort_array(collect_list(sort_key)).alias("places"),
                count("*").alias("n_shared"),
                *(
                    bit_xor(when(word_index == i, bit_mask).otherwise(0)).alias(name)
                    for i, name in enumerate(_SKETCH_COLUMNS)
                ),
            )
            .join(sets.select("set_id", "size"), "set_id")
            .filter(f"100 * n_shared >= {self.percent} * size")
        )

    def _segments(self, sorted_sets: DataFrame) -> DataFrame:
        """Range-partition shingles into balanced fragments, with one row per set and fragment."""
        quantiles = [n / self.n_fragments for n in range(self.n_fragments)]
        sort_keys = sorted_sets.selectExpr("explode(places) AS place")
        boundaries = sorted(
            {0, *map(int, sort_keys.approxQuantile("place", quantiles, 0.01)[1:])}
        )
        segment_exprs = (
            f"filter(places, place -> place BETWEEN {low}L AND {high - 1}L)"
            for low, high in zip(boundaries, [*boundaries[1:], 2**63])
        )
        explode_expr = (
            f"posexplode(array({', '.join(segment_exprs)})) AS (fragment, segment)"
        )
        return sorted_sets.selectExpr("set_id", explode_expr).filter(
            "size(segment) > 0"
        )

    def _links(
        self, members: DataFrame, set_stats: DataFrame, segments: DataFrame
    ) -> DataFrame:
        """Return the candidate pairs whose overlap, summed over fragments, meets the threshold."""
        pairs = materialize(self._candidates(members.join(set_stats, "set_id")))
        left, right = (
            segments.toDF(side, "fragment", f"of_{side}") for side in ("one", "other")
        )
        pairs_with_left = lookup_join(pairs, left, ["one"], "inner", ["other"])
        return (
            lookup_join(pairs_with_left, right, ["other", "fragment"], "inner", ["one"])
            .groupBy("one", "other", "n_needed")
            .agg(F.sum(size(array_intersect("of_one", "of_other"))).alias("overlap"))
            .filter("overlap >= n_needed")
            .select("one", "other")
        )

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Pair each pivot with bucket members in other components that could meet the threshold."""
        pivots = members.filter("is_pivot").select("bucket", struct("*").alias("pivot"))
        min_overlap = f"((size + pivot.size) * {self.percent} + {99 + self.percent}) DIV {100 + self.percent}"
        # This bound holds in the bucket of the pair's first shared shingle, which is sufficient.
        max_overlap = "least(n_shared - position, pivot.n_shared - pivot.position)"
        hamming_distance = " + ".join(
            f"bit_count({word} ^ pivot.{word})" for word in _SKETCH_COLUMNS
        )
        return (
            lookup_join(members, materialize(pivots), ["bucket"], "inner", ["set_id"])
            .withColumn("n_needed", expr(min_overlap))
            .filter(f"root <> pivot.root AND {max_overlap} >= n_needed")
            .filter(f"n_shared + pivot.n_shared - ({hamming_distance}) >= 2 * n_needed")
            .selectExpr(
                "least(set_id, pivot.set_id) AS one",
                "greatest(set_id, pivot.set_id) AS other",
                "n_needed",
            )
            .distinct()
        )


def _select_unresolved_buckets(members: DataFrame, n_pivots: int) -> DataFrame:
    """Return members of multi-component buckets, flagging about ``n_pivots`` per bucket as pivots.

    A single pivot is the member with the fewest unique shingles, as it is likely to be similar to
    most others. Later pivots are sampled from outside the bucket's largest component. Sampling is
    deterministic by ``set_id``, so the same sets are favoured in every bucket.
    """
    components = members.groupBy("bucket", "root").agg(
        count("*").alias("n"), F.min("n_own").alias("n_own")
    )
    buckets = components.groupBy("bucket").agg(
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_apart"),
        max_by("root", col("n") + lot("root")).alias("largest"),
        min_by("root", col("n_own") + lot("root")).alias("central"),
    )
    is_sampled = (col("root") != col("largest")) & (
        lot("set_id") * col("n_apart") < n_pivots
    )
    is_pivot = is_sampled if n_pivots > 1 else col("root") == col("central")
    joined = join_group_aggregates(
        members,
        buckets.filter("n_apart > 0"),
        ["bucket"],
        "n_members",
        "inner",
        ["set_id"],
    )
    return joined.select(*members.columns, is_pivot.alias("is_pivot"))


def _compute_signatures(
    shingle: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the size, digest and signatures of each text's shingle set.

    A pair is partitioned at the depth of its smaller set, into 25% more ranges than it may differ
    in. Each set therefore gets signatures at the depths of all sizes a smaller match could have.
    """

    def compute_depth(sizes: np.ndarray) -> np.ndarray:
        max_differences = sizes * (100 - percent) // percent
        return np.frexp(max_differences + max_differences // 4)[1].astype(np.int64)

    for batch in slice_batches(batches):
        sets = ShingleSets.of(batch["text"], shingle)
        min_depth = compute_depth(-(-sets.sizes * percent // 100))
        n_depths = compute_depth(sets.sizes) - min_depth + 1
        new_columns = {
            "size": sets.sizes,
            **dict(zip(_DIGEST_COLUMNS, sets.digests())),
            "n_depths": n_depths,
            "signatures": to_list_array(*sets.signatures(min_depth, n_depths)),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", *SOURCE_KEY)} | new_columns
        )


def _compute_shingle_hashes(
    shingle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = ShingleSets.of(batch["text"], shingle)
        hashes = to_list_array(sets.offsets, sets.hashes.view(np.int64))
        yield pa.record_batch({"set_id": batch["set_id"], "hashes": hashes})
