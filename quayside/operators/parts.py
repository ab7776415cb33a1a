"""Reconcile the numbered workbooks of multi-part batches and detect missing or duplicate parts.

Users copy, email and save these files individually. Without reconciliation, a missing part would
look like a smaller batch and a duplicate part would go unreported.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from quayside.distributed.joins import join_group_aggregates
from quayside.functions.text import format_template
from quayside.layout import SUPERSEDED_SHEET

PART_KEY = ("batch_id", "file_no")

# SQL predicate for parts whose rows are missing from the batch.
IS_MISSING_OR_REJECTED = "status IN ('rejected', 'absent')"


def mark_superseded(files: DataFrame) -> DataFrame:
    """Add ``superseded_by``: the ``path`` of a part's latest version, or null for that version.

    Args:
        files: Rows with :data:`PART_KEY`, ``modified_at``, ``path`` and a unique ``file_id``.
    """
    latest = F.max(struct("modified_at", "path", "file_id")).alias("_last")
    duplicates = (
        files.groupBy(*PART_KEY).agg(latest, count("*").alias("_n")).filter("_n > 1")
    )
    return (
        join_group_aggregates(files, duplicates, PART_KEY, "_n", spread_by=["file_id"])
        .withColumn(
            "superseded_by", expr("IF(_last.file_id <> file_id, _last.path, NULL)")
        )
        .drop("_last", "_n")
    )


def reconcile_parts(files: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Return one row per workbook and one per range of missing parts.

    The ``status`` is 'used'; 'superseded' by a later version, even if that version is invalid;
    'rejected'; 'void', for the empty placeholder a rerun wrote over an obsolete part; or 'absent'.
    A batch is expected to have every part up to its highest part number or highest declared
    ``n_parts``, whichever is greater.

    Args:
        files: The result of :func:`mark_superseded`.
        file_metadata: The ``file_id``, ``sheet``, ``n_parts`` and rejection ``reason``, if any, of
            each part's latest version.

    Returns:
        ``batch_id``, the part range ``file_no`` to ``last_file_no``, ``file_id``, ``path``,
        ``status`` and ``reason``.
    """
    status = (
        when(isnotnull("superseded_by"), "superseded")
        .when(isnull("reason"), "used")
        .when(col("sheet") == SUPERSEDED_SHEET, "void")
        .otherwise("rejected")
    )
    reason = (
        when(
            status == "superseded",
            format_template("a later save counts: {superseded_by}"),
        )
        .when(status == "void", "emptied by a later run")
        .otherwise(col("reason"))
    )
    classified = files.join(file_metadata, "file_id", "left").withColumns(
        {"status": status, "reason": reason, "last_file_no": col("file_no")}
    )
    parts = classified.select(
        *PART_KEY, "last_file_no", "file_id", "path", "status", "reason"
    )
    return parts.unionByName(
        _find_missing_ranges(classified.filter("status IN ('used', 'rejected')")), True
    )


def batch_completeness(parts: DataFrame) -> DataFrame:
    """Return ``n_used_parts`` and the sorted ``lost_parts`` array (null if empty) for each batch.

    A range of missing parts is one entry, so the array is at most twice the batch's part count.
    """
    lost_part = when(
        expr(IS_MISSING_OR_REJECTED),
        struct("file_no", "last_file_no", "status", "path", "reason"),
    )
    lost_parts = sort_array(collect_list(lost_part))
    return parts.groupBy("batch_id").agg(
        expr("count_if(status = 'used') AS n_used_parts"),
        when(size(lost_parts) > 0, lost_parts).alias("lost_parts"),
    )


def _find_missing_ranges(parts: DataFrame) -> DataFrame:
    """Find gaps before, between and after the parts. Window partitions have one row per number."""
    sentinel_no = greatest(F.max("file_no"), F.max("n_parts")) + 1
    sentinels = parts.groupBy("batch_id").agg(sentinel_no.alias("file_no"))
    prev_file_no = lag("file_no", 1, 0).over(
        Window.partitionBy("batch_id").orderBy("file_no")
    )
    return (
        parts.select(*PART_KEY)
        .union(sentinels)
        .select(
            "batch_id",
            (prev_file_no + 1).alias("first"),
            expr("file_no - 1 AS last_file_no"),
        )
        .filter("first <= last_file_no")
        .withColumnRenamed("first", "file_no")
        .withColumns(
            {"status": lit("absent"), "reason": lit("no workbook has this number")}
        )
    )
