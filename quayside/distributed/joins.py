"""Joins for large tables with skewed join keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quayside.distributed.bloom import KeyFilter
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import estimate_size_bytes, fits_broadcast

# Groups with more rows than this are salted across several tasks.
ROWS_PER_SALT = 250_000

_SALT = "_salt"

# Minimum number of salts when group sizes are unknown.
_MIN_SALTS = 64

# Lookup tables up to this size are replicated across all salts, saving a scan of the large side.
_MAX_REPLICATED_BYTES = 32 * 2**10

# Replication factor for the static side of a stream-static join when hot keys are unknown.
_STREAM_SALTS = 16

# Blocks of 2**6 consecutive lines share a salt, since they tend to share join keys as well.
_LINE_BLOCK_HASH = "xxhash64(batch_id, shiftright(line_id, 6))"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
    hot_keys: Collection | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, using a broadcast or salted join to avoid skew.

    ``lookup`` is broadcast if it fits the threshold. Otherwise the join key is salted to distribute
    hot keys across all partitions. Rows of a large lookup are replicated only to the salts that
    occur with their key. Without ``hot_keys``, finding those salts takes a second scan of ``df``.

    Args:
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        spread_by: Columns hashed into the salt; they should vary within a key. Defaults to the
            batch and line IDs. Hashing keeps the salts deterministic across task retries.
        hot_keys: The frequent values of a single-column join key, if known. Other non-null
            values are then not salted.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = lit(max(n_partitions, _MIN_SALTS))
    if hot_keys is not None:
        # Null keys never match, but salt them too so that they do not all go to one task.
        n_salts = when(isnull(*on) | col(*on).isin(list(hot_keys)), n_salts).otherwise(
            1
        )
        salted_lookup = _replicate_across_salts(lookup, n_salts)
    elif estimate_size_bytes(lookup) <= _MAX_REPLICATED_BYTES:
        salted_lookup = _replicate_across_salts(lookup, n_salts)
    elif df.isStreaming:
        n_salts = lit(_STREAM_SALTS)
        salted_lookup = _replicate_across_salts(lookup, n_salts)
    else:
        salted_keys = df.select(*on, _salt(spread_by, n_salts).alias(_SALT)).distinct()
        salted_lookup = salted_keys.join(lookup, list(on))
    salted = df.withColumn(_SALT, _salt(spread_by, n_salts))
    return salted.join(salted_lookup, [*on, _SALT], how).drop(_SALT)


def join_group_aggregates(
    df: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    size: str,
    how: str = "left",
    spread_by: Sequence[str] = (),
    lying_by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to its group's aggregates, as a skew-resistant alternative to a window.

    ``groups`` is materialized and broadcast if small enough. Otherwise the group sizes identify
    the hot keys, and only those are salted, in proportion to their row counts.

    Args:
        groups: Aggregates with one row per key. For a left join, must include every large group.
        size: Name of the row count column in ``groups``.
        lying_by: Clustering columns of a stored ``df``, for left joins. The result keeps this
            clustering: only possible matches are shuffled, then rebalanced by these columns.
    """
    groups = materialize(groups)
    if fits_broadcast(groups):
        return df.join(broadcast(groups), list(on), how)
    unmatched = None
    if lying_by and how == "left":
        df, unmatched = KeyFilter.of(groups, on, groups.count()).split(df)
    n_salts = ceil(col(size) / ROWS_PER_SALT)
    hot_groups = materialize(
        groups.select(*on, n_salts.alias("_n_salts")).filter("_n_salts > 1")
    )
    salted = (
        lookup_join(df, hot_groups, on, "left", spread_by)
        .withColumn(_SALT, _salt(spread_by, coalesce("_n_salts", lit(1))))
        .drop("_n_salts")
    )
    joined = salted.join(
        _replicate_across_salts(groups, n_salts), [*on, _SALT], how
    ).drop(_SALT)
    return (
        joined.hint("rebalance", *lying_by).unionByName(unmatched, True)
        if unmatched
        else joined
    )


def _salt(spread_by: Sequence[str], n_salts: Column) -> Column:
    return pmod(xxhash64(*spread_by) if spread_by else expr(_LINE_BLOCK_HASH), n_salts)


def _replicate_across_salts(df: DataFrame, n_salts: Column) -> DataFrame:
    return df.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
