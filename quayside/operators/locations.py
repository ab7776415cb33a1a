"""Classify location paths and map each mission to the transit location for its assets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    col,
    count,
    count_distinct,
    lit,
    lower,
    min_by,
    regexp_substr,
    split,
    struct,
    substring,
    try_element_at,
    upper,
    when,
)

from quayside.distributed.joins import lookup_join
from quayside.functions.text import (
    WHITE_SPACE,
    column,
    null_to_empty,
    strip,
    replace_null_markers,
)
from quayside.layout import require_columns

# Path suffixes for a site's inbound transit zone and for a coordination office.
TRANSIT_IN = "VL_Transit_IN"
COORDINATION = "Coordination"

_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


def is_coordination_transit(path: Column | str) -> Column:
    """Return whether a path is a coordination office's transit zone, where shipments arrive."""
    return column(path).endswith(TRANSIT_IN) & lower(path).contains(
        COORDINATION.lower()
    )


def classify_locations(
    locations: DataFrame, path_col: str = "location_path"
) -> DataFrame:
    """Add ``location_type`` and ``mission_code`` to transit zones and coordination offices.

    The code is the first two characters of the site name, which is the last path segment for an
    office and the second to last for a transit zone. Both columns are null for other locations.
    """
    segments = split(path_col, "/")
    is_transit = col(path_col).endswith(TRANSIT_IN) & col(path_col).contains("/")
    is_office = col(path_col).endswith(COORDINATION)
    site = try_element_at(segments, when(is_transit, -2).when(is_office, -1))
    return locations.withColumns(
        {
            "location_type": when(is_transit, "Transit In").when(
                is_office, "Coordination"
            ),
            "mission_code": upper(substring(site, 1, 2)),
        }
    )


def deployed_locations(locations: DataFrame, allowed: DataFrame) -> DataFrame:
    """Return the classified locations whose mission is on the allowlist."""
    classified = classify_locations(locations).filter("mission_code IS NOT NULL")
    missions = allowed.withColumnRenamed("mission_prefix", "mission_code")
    deployed = lookup_join(
        classified, missions, ["mission_code"], "left_semi", locations.columns
    )
    return deployed.select(classified.columns)


def location_prefixes(location_list: DataFrame) -> DataFrame:
    """Return the non-blank paths, trimmed, with their ``mission_prefix`` (null if there is none).

    The prefix is the two letters of the first segment that starts with two letters and a digit.
    """
    paths = replace_null_markers(location_list, ["location_path"])
    is_non_blank = btrim("location_path", lit(WHITE_SPACE + _ZERO_WIDTH_SPACE)) != ""
    prefix = regexp_substr("location_path", lit("(?<=/)[A-Za-z]{2}(?=[0-9])"))
    return paths.filter(is_non_blank).withColumns(
        {"location_path": strip("location_path"), "mission_prefix": upper(prefix)}
    )


def rejected_paths(location_list: DataFrame) -> DataFrame:
    """Return the paths that have no mission prefix and therefore never match a lookup."""
    return (
        location_prefixes(location_list)
        .filter("mission_prefix IS NULL")
        .drop("mission_prefix")
    )


def build_prefix_map(
    location_list: DataFrame, order_by: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return the first ``location`` for each ``mission_prefix``, ordered by ``order_by``."""
    require_columns(location_list, ["location_path", *order_by], "location list")
    prefixed_paths = location_prefixes(location_list).filter(
        "mission_prefix IS NOT NULL"
    )
    first_path = min_by("location_path", struct(*order_by))
    return prefixed_paths.groupBy("mission_prefix").agg(first_path.alias("location"))


def audit_prefixes(location_list: DataFrame) -> DataFrame:
    """Return the prefix map with source row details, flagging prefixes with conflicting paths."""
    prefixed_paths = location_prefixes(location_list).filter(
        "mission_prefix IS NOT NULL"
    )
    return (
        prefixed_paths.groupBy("mission_prefix")
        .agg(
            min_by("location_path", "row_no").alias("location_path"),
            F.min("row_no").alias("row_no"),
            count("*").alias("n_rows"),
            count_distinct("location_path").alias("n_paths"),
        )
        .withColumn("is_ambiguous", col("n_paths") > 1)
    )


def with_location(lines: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add each line's ``location`` from the :func:`build_prefix_map` lookup, or '' if unmatched."""
    # Safe to broadcast: there are at most 676 two-letter prefixes, whatever the list's size.
    joined = lines.join(broadcast(prefixes), "mission_prefix", "left")
    return joined.withColumn("location", null_to_empty("location"))
