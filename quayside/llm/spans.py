"""Utilities for spans (position ranges) within documents; ``end`` is always exclusive."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quayside.distributed.joins import lookup_join
from quayside.distributed.scratch import materialize

# Composite key identifying the text a span belongs to.
SOURCE_KEY = ["source", "variant"]

# Number of 64-bit words in the bitmap filter, which caps its broadcast at this many rows (8 MB).
_BITMAP_WORDS = 2**19


def with_source_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and add non-null ``SOURCE_KEY`` columns.

    ``source`` is the ``doc_id`` and ``variant`` is zero. For null or duplicate ids, ``variant`` is
    a hash of the text, so spans found in one text are never applied to another.
    """
    wrapped_docs = docs.selectExpr("struct(*) AS document", "bigint(doc_id) AS source")
    duplicate_ids = materialize(
        wrapped_docs.groupBy("source").count().filter("count > 1")
    )
    return lookup_join(
        wrapped_docs, duplicate_ids, ["source"], spread_by=["document.text"]
    ).selectExpr(
        "document",
        "coalesce(source, 0L) AS source",
        "if(source IS NULL OR count > 1, xxhash64(document.text, source), 0L) AS variant",
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text.

    Args:
        spans: A DataFrame with the ``SOURCE_KEY`` columns, ``start`` and ``end``.

    Returns:
        One row per ``SOURCE_KEY`` with ``removed``, its merged spans in ascending order. Each group
        is one document, so its size is bounded by that document's length.
    """
    window = Window.partitionBy(*SOURCE_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_id = count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", run_id)
        .groupBy(*SOURCE_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*SOURCE_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )


def with_removed_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Unwrap documents from :func:`with_source_key` and add their :func:`merge_spans` results."""
    candidates, unmatched = split_by_bitmap_filter(docs, merged_spans)
    joined = candidates.join(merged_spans, SOURCE_KEY, "left").unionByName(
        unmatched, True
    )
    return joined.select(
        col("document").dropFields("removed").alias("document"),
        coalesce("removed", array()).alias("removed"),
    ).select("document.*", "removed")


def split_by_bitmap_filter(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite non-matches of ``keys`` on ``SOURCE_KEY``.

    Only possible matches need to be shuffled for a join. The filter is a fixed-size bitmap of
    hashed keys: false positives increase with the number of keys, but there are no false negatives.
    """
    word_index = pmod(xxhash64(*SOURCE_KEY), _BITMAP_WORDS).alias("word")
    bit_mask = expr(f"shiftleft(1L, hash({', '.join(SOURCE_KEY)}) & 63)")
    bitmap = keys.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    probed = docs.select("*", word_index).join(broadcast(bitmap), "word", "left")
    is_candidate = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(is_candidate).select(docs.columns), probed.filter(
        ~is_candidate
    ).select(docs.columns)


def flatten_spans(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row indices, starts and ends."""
    row_indices = np.repeat(
        np.arange(len(span_lists)), pc.list_value_length(span_lists).to_numpy()
    )
    spans = span_lists.flatten()
    return row_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()


def total_length(spans_col: str) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
