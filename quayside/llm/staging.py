"""Checkpointing of intermediate results and bounded sampling for model fitting."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from quayside.distributed.scratch import create_scratch_dir, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_stage(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Write the result of ``build`` to the shared checkpoint directory and read it back.

    Intermediate scratch tables and shuffle files are cleaned up immediately, so disk usage does
    not accumulate across an operator's stages.
    """
    path = f"{create_scratch_dir(spark, 'corpus')}/rows"
    with scratch_scope(), _enable_shuffle_cleanup(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lot(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit("lot"), *columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key_cols``, independent of partitioning.

    Rows are prefiltered by hash, so the final sort and limit see about twice ``max_rows`` rows.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(lot(*key_cols) < fraction).orderBy(lot(*key_cols)).limit(max_rows)
