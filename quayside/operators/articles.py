"""Map the supplier's article codes and validate them against the register's catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, lit, max_by, when

from quayside.distributed.bloom import MAX_KEYS, KeyFilter
from quayside.distributed.joins import ROWS_PER_SALT, join_group_aggregates, lookup_join
from quayside.distributed.metrics import materialize_and_count
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    ensure_size_stats,
)
from quayside.functions.text import strip, replace_null_markers
from quayside.layout import require_columns

# Possible results of the catalog check.
CHECKED = "Checked"
REVIEW = "Review"

# Lookup tables up to this size are cheaper to use in full than to prune.
_SMALL_LOOKUP_BYTES = 2**17

# Maximum stored size of the lines' distinct codes to broadcast when pruning the lookup tables.
_USED_CODES_BYTES = 8 * 2**20

# Maximum stored size of a lookup table per partition for a shuffle hash join.
_HASHED_BYTES = 2 * 2**20


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Return the stripped ``code`` of every catalog row that has one."""
    require_columns(catalog, ["article_code"], "article catalog")
    codes = replace_null_markers(catalog, ["article_code"]).filter(
        "article_code IS NOT NULL"
    )
    return codes.select(strip("article_code").alias("code"))


def catalog_codes(catalog: DataFrame) -> DataFrame:
    """Return the catalog's distinct stripped codes as ``code``."""
    return catalog_entries(catalog).distinct()


def substitution_entries(substitutions: DataFrame) -> DataFrame:
    """Return ``row_no``, ``article`` and ``target`` for substitutions that have both codes."""
    code_cols = ["article", "article_compose"]
    require_columns(substitutions, ["row_no", *code_cols], "article substitutions")
    return (
        replace_null_markers(substitutions, code_cols)
        .dropna(subset=code_cols)
        .select(
            "row_no",
            strip(code_cols[0]).alias("article"),
            strip(code_cols[1]).alias("target"),
        )
    )


def substitution_map(substitutions: DataFrame) -> DataFrame:
    """Deduplicate substitutions to one ``target`` per ``article``, keeping the last row."""
    entries = substitution_entries(substitutions)
    return entries.groupBy("article").agg(max_by("target", "row_no").alias("target"))


def prune_lookups(
    lines: DataFrame, mapping: DataFrame, codes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter the mapping and catalog codes to the entries needed by a small set of lines.

    Pruning only scans large lookup tables, whereas :func:`validate` would shuffle and materialize
    them in full. They are returned unchanged if they are small or the lines have too many codes.
    """
    if estimate_size_bytes(mapping) + estimate_size_bytes(codes) <= _SMALL_LOOKUP_BYTES:
        return mapping, codes
    used_codes = materialize(
        lines.select(strip("fcl_art_code").alias("article")).distinct()
    )
    if estimate_size_bytes(used_codes) > _USED_CODES_BYTES:
        return mapping, codes
    mapping = materialize(mapping.join(broadcast(used_codes), "article", "semi"))
    required_codes = used_codes.union(mapping.select("target")).toDF("code")
    return mapping, materialize(codes.join(broadcast(required_codes), "code", "semi"))


def mark_in_catalog(
    df: DataFrame,
    codes: DataFrame,
    stripped_code: Column,
    output_col: str,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Flag whether each code is in :func:`catalog_codes`. The flag is false for null codes."""
    lookup = codes.select(col("code").alias("_code"), lit(True).alias(output_col))
    joined = lookup_join(
        df.withColumn("_code", stripped_code), lookup, ["_code"], "left", spread_by
    )
    return joined.drop("_code").withColumn(output_col, isnotnull(output_col))


def find_frequent_codes(lines: DataFrame, support: float = 0.002) -> list[str]:
    """Return the stripped codes that occur in at least a ``support`` fraction of the lines.

    The result has at most ``1 / support`` codes and may include false positives.
    """
    codes = lines.select(strip("fcl_art_code").alias("code")).dropna()
    return codes.freqItems(["code"], support).first()[0]


def substitute(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each mapped code with its target, non-transitively, and add ``substituted``.

    Unmapped codes are unchanged, including any padding. If the mapping is too large to broadcast,
    only the lines that pass a Bloom filter on its keys are shuffled for the join.
    """
    candidates, unmatched, entries = _prefilter_lines(lines, mapping)
    joined = _join_mapping(candidates, entries)
    return _replace_codes(joined.unionByName(unmatched, True) if unmatched else joined)


def get_substituted_lines(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return only the lines :func:`substitute` matches, with the raw code as ``supplier_code``."""
    candidates, _, entries = _prefilter_lines(
        lines.withColumn("supplier_code", col("fcl_art_code")), mapping
    )
    return _replace_codes(_join_mapping(candidates, entries, "inner"))


def article_check(in_catalog: Column) -> Column:
    """Convert the catalog flag to a status label, treating null as not in the catalog."""
    return when(in_catalog, CHECKED).otherwise(REVIEW)


def validate(
    lines: DataFrame,
    mapping: DataFrame,
    codes: DataFrame,
    clustered_by: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`substitute`, then add ``article_check``: whether the code is in the catalog.

    If the stored lines are clustered by the ``clustered_by`` columns, that clustering is preserved.
    """
    require_columns(lines, ["fcl_art_code"], "shipment lines")
    if clustered_by and not (fits_broadcast(codes) and fits_broadcast(mapping)):
        keyed_lines = _with_join_key(lines)
        exception_codes = _find_exception_codes(keyed_lines, mapping, codes)
        joined = join_group_aggregates(
            keyed_lines,
            exception_codes,
            ["_article"],
            "_n_lines",
            lying_by=clustered_by,
        )
        in_catalog = coalesce("_known", isnotnull("_article"))
        checked = _replace_codes(
            joined.withColumn("_known", in_catalog).drop("_n_lines")
        )
    elif fits_broadcast(codes):
        substituted = substitute(lines, mapping)
        checked = mark_in_catalog(substituted, codes, strip("fcl_art_code"), "_known")
    else:
        # Nearly every line matches a large catalog, so prefiltering would not avoid the shuffle.
        # Merge the lookup tables first so the lines are shuffled only once.
        entries = _rename_mapping_columns(
            ensure_size_stats(_merge_lookups(mapping, codes))
        )
        checked = _replace_codes(_join_mapping(_with_join_key(lines), entries))
    return checked.withColumn("article_check", article_check(col("_known"))).drop(
        "_known"
    )


def _find_exception_codes(
    keyed_lines: DataFrame, mapping: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the lines' codes that are substituted, unknown or hot keys. All others are valid."""
    code_counts = keyed_lines.filter("_article IS NOT NULL").groupBy("_article").count()
    return (
        code_counts.join(_rename_mapping_columns(mapping), "_article", "left")
        .join(codes, coalesce("_target", "_article") == col("code"), "left")
        .selectExpr(
            "_article", "_target", "code IS NOT NULL AS _known", "count AS _n_lines"
        )
        .filter(f"_target IS NOT NULL OR NOT _known OR _n_lines > {ROWS_PER_SALT}")
    )


def _merge_lookups(mapping: DataFrame, codes: DataFrame) -> DataFrame:
    checked_mapping = mark_in_catalog(
        mapping, codes, col("target"), "_known", spread_by=["article"]
    )
    known_codes = codes.selectExpr("code AS article", "true AS _known")
    return checked_mapping.unionByName(
        known_codes.join(mapping, "article", "anti"), allowMissingColumns=True
    )


def _prefilter_lines(
    lines: DataFrame, mapping: DataFrame
) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Return candidate lines, definite non-matches (None if unfiltered) and the mapping entries."""
    lines = _with_join_key(lines)
    entries = _rename_mapping_columns(mapping)
    if lines.isStreaming or fits_broadcast(entries):
        return lines, None, entries
    entries, n_keys = materialize_and_count(entries)
    if fits_broadcast(entries) or n_keys > MAX_KEYS:
        return lines, None, entries
    return *KeyFilter.of(entries, ["_article"], n_keys).split(lines), entries


def _with_join_key(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_article", strip("fcl_art_code"))


def _rename_mapping_columns(mapping: DataFrame) -> DataFrame:
    return mapping.withColumnsRenamed({"article": "_article", "target": "_target"})


def _join_mapping(lines: DataFrame, entries: DataFrame, how: str = "left") -> DataFrame:
    """Join lines to the mapping. If it is large, scan for hot keys first and salt only those."""
    is_large = not lines.isStreaming and not fits_broadcast(entries)
    hot_keys = find_frequent_codes(lines) if is_large else None
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if is_large and estimate_size_bytes(entries) <= n_partitions * _HASHED_BYTES:
        # A shuffle hash join avoids sorting full rows by the join key.
        entries = entries.hint("shuffle_hash")
    return lookup_join(lines, entries, ["_article"], how, hot_keys=hot_keys)


def _replace_codes(joined: DataFrame) -> DataFrame:
    return (
        joined.withColumn("fcl_art_code", coalesce("_target", "fcl_art_code"))
        .withColumn("substituted", isnotnull("_target"))
        .drop("_article", "_target")
    )
