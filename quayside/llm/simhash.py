"""Cluster near-duplicate documents using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The bits are split into
blocks, and two fingerprints within the Hamming radius differ in at most ``radius`` blocks (Manku,
Jain and Das Sarma, 2007). Bucketing by each combination of matching blocks therefore puts every
near-duplicate pair in at least one shared bucket. Buckets are split into shards of bounded size,
each shard is indexed as a BK-tree, and every pair of shards in a bucket is compared. No match is
missed, and the full pair list is never materialized: each task keeps only connected components.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from quayside.distributed.graphs import connected_groups
from quayside.distributed.joins import join_group_aggregates, lookup_join
from quayside.distributed.scratch import materialize
from quayside.llm import bk_tree
from quayside.llm.batches import (
    Texts,
    add_columns,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from quayside.llm.bk_tree import BITS
from quayside.llm.spans import SOURCE_KEY, split_by_bitmap_filter
from quayside.llm.staging import checkpoint_stage

SHARD_SIZE = 512

_SEED = 42
_COMPARISONS_PER_SLICE = 2**20

# Row v holds the eight bits of byte value v, least significant first.
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Add a long ``fingerprint`` column: the bits set in more than half of the shingle hashes.

    A shingle is ``shingle_size`` consecutive words, ASCII-lowercased, joined by spaces and hashed
    with XXH64 (seed 42). Repeated shingles count each time. A shorter text is a single shingle, and
    a text without words has fingerprint zero. Task memory is proportional to the longest text.
    """
    return add_columns(
        docs,
        lambda batch: [_compute_fingerprints(batch, shingle_size)],
        "fingerprint long",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    radius: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Find connected components of documents whose fingerprints differ in at most ``radius`` bits.

    Texts without words are clustered like any others. Rows with a null or duplicate ``doc_id``
    count as separate documents. A cluster with only null ids has a null ``component_id``.

    Args:
        shard_size: Limits the work per task without affecting the result.

    Returns:
        ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's minimum id) for each row.
    """

    def build_clusters() -> DataFrame:
        members = _assign_clusters(
            docs.select("doc_id", "text"), shingle_size, radius, shard_size
        )
        clusters = members.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), count("*").alias("size")
        )
        labelled = join_group_aggregates(
            members, clusters.filter("size > 1"), ["root"], "size", "left", ["doc_id"]
        )
        return labelled.select(
            "doc_id",
            "fingerprint",
            coalesce("component_id", "doc_id").alias("component_id"),
        )

    return checkpoint_stage(docs.sparkSession, build_clusters)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per cluster from :func:`cluster_near_duplicates`.

    A row with a null id is kept only if all ids in its cluster are null. All columns are
    preserved, and rows without duplicates are not shuffled.
    """
    keyed_docs = docs.selectExpr(
        "struct(*) AS row",
        f"coalesce(bigint(doc_id), {2**63 - 1}) AS source",
        "xxhash64(text, doc_id) AS variant",
    )

    def flag_duplicates() -> DataFrame:
        members = _assign_clusters(
            keyed_docs.select(*SOURCE_KEY, "row.text"), shingle_size, radius, SHARD_SIZE
        )
        clusters = members.groupBy("root").agg(
            F.min(struct(*SOURCE_KEY)).alias("first"), count("*").alias("size")
        )
        duplicates = join_group_aggregates(
            members, clusters.filter("size > 1"), ["root"], "size", "inner", SOURCE_KEY
        )
        return duplicates.selectExpr(
            *SOURCE_KEY, "first <> (source, variant) AS goes"
        ).distinct()

    duplicate_flags = checkpoint_stage(docs.sparkSession, flag_duplicates)
    candidates, unique_docs = split_by_bitmap_filter(keyed_docs, duplicate_flags)
    row_number = F.row_number().over(Window.partitionBy(*SOURCE_KEY).orderBy("source"))
    distinct_candidates = candidates.withColumn("repeat", row_number).filter(
        "repeat = 1"
    )
    retained = distinct_candidates.join(
        duplicate_flags.filter("goes"), SOURCE_KEY, "left_anti"
    )
    return retained.select("row.*").union(unique_docs.select("row.*"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return (``node``, ``target``) edges with the same components as all pairs within ``radius``.

    Args:
        fingerprints: A materialized DataFrame of distinct ``fingerprint`` values.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    masks = _bucket_masks(fingerprints.count(), radius, shard_size)
    buckets = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    entries = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    shard = pmod(xxhash64("fingerprint"), ceil(col("count") / shard_size)).alias(
        "shard"
    )
    shards = (
        join_group_aggregates(
            entries, bucket_sizes, ["bucket"], "count", "inner", ["fingerprint"]
        )
        .groupBy("bucket", shard)
        .agg(collect_list("fingerprint").alias("points"))
    )
    trees = materialize(
        shards.mapInArrow(
            _build_bk_trees,
            "bucket long, shard long, points array<long>, parents array<int>",
        )
    )
    # Distance is symmetric, so each shard probes only its own tree and those of earlier shards.
    probes = trees.selectExpr(
        "bucket",
        "shard AS home",
        "explode(sequence(0L, shard)) AS shard",
        "points AS probes",
    )
    shard_pairs = lookup_join(
        probes, trees, ["bucket", "shard"], "inner", spread_by=["home"]
    )
    return shard_pairs.mapInArrow(
        lambda batches: _probe_bk_trees(batches, radius), "node long, target long"
    )


def _assign_clusters(
    docs: DataFrame, shingle_size: int, radius: int, shard_size: int
) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``root``, the cluster's minimum fingerprint."""
    fingerprints = materialize(with_fingerprints(docs, shingle_size).drop("text"))
    fingerprint_counts = materialize(fingerprints.groupBy("fingerprint").count())
    roots = connected_groups(
        find_near_duplicate_edges(fingerprint_counts, radius, shard_size)
    )
    # A unique fingerprint with no edges is a singleton cluster and does not need to be joined.
    clustered = fingerprint_counts.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    clustered = clustered.filter("root IS NOT NULL OR count > 1")
    members = join_group_aggregates(
        fingerprints, clustered, ["fingerprint"], "count", "left", fingerprints.columns
    )
    return materialize(
        members.withColumn("root", coalesce("root", "fingerprint")).drop("count")
    )


def _compute_fingerprints(batch: pa.RecordBatch, shingle_size: int) -> np.ndarray:
    words = Texts.of(pc.ascii_lower(batch["text"])).words()
    space, empty = (pa.scalar(value, words.strings.type) for value in (b" ", b""))
    padded_words = Texts.of(pc.binary_join_element_wise(words.strings, space, empty))
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_size + 1, 1))
    rows = np.repeat(np.arange(len(batch)), counts)
    shingle_starts = concat_ranges(words.offsets[:-1], counts)
    byte_starts = memoryview(padded_words.offsets[shingle_starts])
    byte_ends = memoryview(
        padded_words.offsets[
            np.minimum(shingle_starts + shingle_size, words.offsets[rows + 1])
        ]
        - 1
    )
    data = padded_words.data.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(data[a:b], _SEED) for a, b in zip(byte_starts, byte_ends)),
        "<u8",
    )
    # Deriving bit counts from per-byte histograms is cheaper than counting all 64 bits directly.
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(batch) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _bucket_masks(n_fingerprints: int, radius: int, shard_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    More blocks give more masks but smaller buckets. Use the fewest blocks for which unrelated
    fingerprints fill at most half a shard. The block count does not affect which pairs are found.
    """
    for n_blocks in range(radius + 1, min(radius + 4, BITS) + 1):
        if (
            n_fingerprints / 2 ** (BITS * (n_blocks - radius) / n_blocks)
            <= shard_size / 2
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points, offsets = _flatten_lists(batch["points"])
        yield batch.append_column(
            "parents", to_list_array(offsets, bk_tree.build_trees(points, offsets))
        )


def _probe_bk_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_comparisons = np.diff(_flatten_lists(batch["points"])[1]) * np.diff(
            _flatten_lists(batch["probes"])[1]
        )
        boundaries = find_run_boundaries(
            lengths_to_offsets(n_comparisons)[:-1] // _COMPARISONS_PER_SLICE
        )
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            yield _link_matches(batch.slice(start, end - start), radius)


def _link_matches(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Probe each row's BK-tree and link every match to its component's minimum fingerprint."""
    (points, offsets), (probes, probe_offsets) = _flatten_lists(
        batch["points"]
    ), _flatten_lists(batch["probes"])
    parents = batch["parents"].flatten().to_numpy()
    tree_ids = np.repeat(np.arange(len(batch)), np.diff(probe_offsets))
    nodes, node_ids = np.unique(np.concatenate([points, probes]), return_inverse=True)
    roots = np.arange(len(nodes))
    for probe_indices, point_indices in bk_tree.search(
        points, offsets, parents, probes, tree_ids, radius
    ):
        _union_components(
            roots, node_ids[len(points) + probe_indices], node_ids[point_indices]
        )
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
    )


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge components along the edges, updating ``roots`` (each component's minimum) in place."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
