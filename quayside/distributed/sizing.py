"""Broadcast and partitioning heuristics based on DataFrame size and data layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, spark_partition_id, struct

from quayside.distributed.scratch import materialize


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and does not trigger a job.

    It overestimates for filters, aggregations and joins, but ignores rows added by ``explode``.
    Materialize exploded DataFrames before estimating their size.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether that estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def has_shuffle_join(df: DataFrame) -> bool:
    """Return whether the physical plan contains a sort-merge or shuffled hash join."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def ensure_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to correct a likely size overestimate, unless it is already broadcastable."""
    return df if fits_broadcast(df) else materialize(df)


def has_few_splits(df: DataFrame) -> bool:
    """Return whether the source files are too small to provide one input split per core."""
    spark = df.sparkSession
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    return (
        size_bytes
        < spark.sparkContext.defaultParallelism * spark._jconf.filesOpenCostInBytes()
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive decoding.

    Larger inputs already have enough splits and are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if has_few_splits(df) else df


def is_clustered_by(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether a large DataFrame can be written partitioned by ``key`` without a shuffle.

    This holds for an archive appended one delivery at a time, as few splits span several batches.
    The check scans only the key columns.
    """
    if not key or has_few_splits(df):
        return False
    output_files = df.select(
        spark_partition_id().alias("split"), struct(*key).alias("folder")
    )
    is_clustered = count("*") <= 2 * (
        count_distinct("split") + count_distinct("folder")
    )
    return output_files.distinct().agg(is_clustered).first()[0]


def deal_out(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` when rows are small but expensive to process, such as files to write.

    Adaptive query execution would otherwise coalesce them into one partition. A small DataFrame
    gets one partition per core, unless dynamic allocation is enabled.
    """
    spark = df.sparkSession
    n_partitions = spark.sparkContext.defaultParallelism
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if dynamic_allocation or not has_few_splits(df):
        n_partitions = max(
            n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return df.repartition(n_partitions, *key)
