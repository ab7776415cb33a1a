"""Running totals and row numbers within groups too large for one task.

A window partitioned by batch would sort a whole batch in one task. Instead, each group is split
into ordered blocks. A window runs within each block, and each block's starting offset comes from
a running total over the block subtotals, computed recursively.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from quayside.distributed.sizing import fits_broadcast
from quayside.functions.text import column

# With a unique integer key, a block holds at most 2**18 rows, a region 2**23 blocks, and a group
# 2**23 regions. This bounds every window partition for any distribution of 64-bit keys.
BLOCK_BITS = 18
_REGION_BITS = 23


def with_running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    weight: Column | str,
    name: str,
    block: Column | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    ``df`` is scanned twice, so materialize it first if it is expensive to compute. A DataFrame
    small enough to broadcast fits in one task and is not split into blocks.

    Args:
        group: Non-null grouping columns.
        order: Sort columns that define a total order within each group.
        block: An integer block ID that is non-decreasing in that order. Defaults to the high
            bits of the first sort column, which must then be an integer.
        total: Optional name of an additional column for the group total.
    """
    levels = {}
    if not fits_broadcast(df):
        block = shiftright(order[0], BLOCK_BITS) if block is None else block
        levels = {"_region": shiftright(block, _REGION_BITS), "_block": block}
    weighted = df.withColumns({"_weight": column(weight), **levels})
    summed = _accumulate(weighted, group, list(levels), order)
    renames = {"_sum": name, "_total": total} if total else {"_sum": name}
    return summed.select(*df.columns, *renames).withColumnsRenamed(renames)


def with_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    block: Column | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group; see :func:`with_running_total`."""
    return with_running_total(df, group, order, lit(1), name, block, total)


def _accumulate(
    df: DataFrame, group: Sequence[str], levels: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the running ``_sum`` and group ``_total`` of ``_weight``, partitioning by ``levels``."""
    partition_cols = [*group, *levels]
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = F.sum("_weight").over(window)
    if not levels:
        group_total = F.sum("_weight").over(Window.partitionBy(*group))
        return df.withColumns({"_sum": running_sum, "_total": group_total})
    subtotals = df.groupBy(*partition_cols).agg(F.sum("_weight").alias("_weight"))
    offsets = _accumulate(subtotals, group, levels[:-1], levels[-1:]).selectExpr(
        *partition_cols, "_sum - _weight AS _start", "_total"
    )
    return df.join(offsets, partition_cols).withColumn(
        "_sum", col("_start") + running_sum
    )
