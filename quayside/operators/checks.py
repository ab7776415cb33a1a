"""Flag data quality issues in accepted lines. Flags never block a line from being exported."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from quayside.distributed.joins import join_group_aggregates
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import has_shuffle_join
from quayside.functions.text import match_key
from quayside.layout import LINE_KEY
from quayside.operators.articles import REVIEW
from quayside.operators.locations import with_location

# Composite key that identifies an asset in the register.
ASSET_KEY = ("article_key", "serial_key")

# The columns of a screened line that the checks and issue lists require.
CHECKED_COLUMNS = (
    *LINE_KEY,
    "fcl_art_code",
    "pcl_no_serie_lot",
    "pct_cli_code_liv",
    "mission_prefix",
)

# Issue types in ascending order of severity. Each has a flag column named ``is_<issue>``.
ISSUES = ("review", "missing_location", "duplicate")


def with_asset_key(lines: DataFrame) -> DataFrame:
    """Add the article and serial keys, normalized the way the register compares them."""
    return lines.withColumns(
        {
            "article_key": match_key("fcl_art_code"),
            "serial_key": match_key("pcl_no_serie_lot"),
        }
    )


def filter_serial_numbered(lines: DataFrame) -> DataFrame:
    """Return the lines that identify a single physical asset, with their asset key."""
    return with_asset_key(lines).filter("article_key <> '' AND serial_key <> ''")


def flag_review(validated: DataFrame) -> DataFrame:
    """Flag the lines whose article code is not in the catalog."""
    return validated.withColumn("is_review", col("article_check") == REVIEW)


def flag_missing_location(lines: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``location`` and flag the lines that have a mission code but no location."""
    is_missing = expr("location = '' AND pct_cli_code_liv IS NOT NULL")
    return with_location(lines, prefixes).withColumn("is_missing_location", is_missing)


def flag_duplicates(lines: DataFrame, clustered_by: Sequence[str] = ()) -> DataFrame:
    """Flag all lines with a duplicate article and serial in their batch, including the first.

    Lines without a serial match each other; lines without an article are never duplicates.

    A single article without serials can dominate a batch, so a window over the key would be skewed.
    Instead, keys are counted with partial aggregation and only the duplicates are joined back.
    """
    keyed_lines = with_asset_key(lines)
    key_cols = ["batch_id", *ASSET_KEY]
    duplicate_keys = (
        keyed_lines.groupBy(key_cols)
        .agg(count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    return (
        join_group_aggregates(
            keyed_lines, duplicate_keys, key_cols, "_copies", lying_by=clustered_by
        )
        .withColumn("is_duplicate", expr("_copies IS NOT NULL AND article_key <> ''"))
        .drop("_copies")
    )


def severity() -> Column:
    """Return a flagged line's most severe issue, or 'clean' if it has none."""
    issues_by_severity = (when(col(f"is_{issue}"), issue) for issue in reversed(ISSUES))
    return coalesce(*issues_by_severity, lit("clean"))


def check(
    validated: DataFrame, prefixes: DataFrame, clustered_by: Sequence[str] = ()
) -> DataFrame:
    """Add the asset key, the location, all three flags and the ``severity``.

    If the stored lines are clustered by the ``clustered_by`` columns, that clustering is preserved.
    """
    flagged = flag_missing_location(
        flag_duplicates(flag_review(validated), clustered_by), prefixes
    )
    return flagged.withColumn("severity", severity())


def compute_flags_only(validated: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Run :func:`check` for callers that need only the ``CHECKED_COLUMNS`` of each line.

    The duplicate check scans its input twice, so the input is materialized if large lookup tables
    required a shuffle join.
    """
    projected = validated.select(*CHECKED_COLUMNS, "substituted", "article_check")
    return check(
        materialize(projected) if has_shuffle_join(projected) else projected, prefixes
    )
