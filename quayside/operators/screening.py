"""Determine which shipment lines become assets and record all exclusion reasons for the rest."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    isnull,
    lit,
    replace,
    substring,
    upper,
    when,
)

from quayside.distributed.joins import lookup_join
from quayside.functions.text import is_blank, match_key, null_to_empty, quoted, strip
from quayside.layout import SCREENING_CELLS, require_columns
from quayside.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

# Reasons for excluding a line from the asset register.
NOT_ASSET = "NOT ASSET"
NOT_DEPLOYED = "NOT DEPLOYED"

DISPOSITIONS = ("imported", "kit_deployed", "kit_not_deployed", "not_deployed", "other")


def article_family(code: str = "fcl_art_code") -> Column:
    """Return the first four characters of an article code, or '' for null."""
    return null_to_empty(substring(strip(code), 1, 4))


def is_kit(stripped_code: Column | str) -> Column:
    """Return whether a stripped article code or family identifies a kit (a bundle of assets)."""
    return substring(stripped_code, 1, 1).isin("K", "k")


def mission_prefix(mission_code: str = "pct_cli_code_liv") -> Column:
    """Return a mission code's country prefix: its first two characters, uppercased."""
    return upper(substring(strip(mission_code), 1, 2))


def billed_to_customer(settings: Settings = DEFAULTS) -> Column:
    """Return whether a line is billed to the configured customer. Never null."""
    return strip("fct_cli_code_fac").eqNullSafe(settings.customer_code)


def allowlist_entries(allowlist: DataFrame) -> DataFrame:
    """Parse the allowlist into ``mission_prefix`` rows, skipping blank lines and comments."""
    require_columns(allowlist, ["line_text"], "mission allowlist")
    entries = allowlist.select(match_key("line_text").alias("mission_prefix"))
    return entries.filter(
        "mission_prefix <> '' AND NOT startswith(mission_prefix, '#')"
    )


def allowed_prefixes(allowlist: DataFrame) -> DataFrame:
    """Return the distinct ``mission_prefix`` values in the allowlist."""
    return allowlist_entries(allowlist).distinct()


def warn_if_nothing_allowed(allowed: DataFrame) -> None:
    """Log a warning if the allowlist is empty, which is valid but rarely intended."""
    if allowed.isEmpty():
        log.warning("The mission allowlist is empty, so every line will be excluded")


def screen(
    lines: DataFrame,
    allowed: DataFrame,
    settings: Settings = DEFAULTS,
    extra_rules: Sequence[tuple[Column, str]] = (),
) -> DataFrame:
    """Apply the exclusion rules to shipment lines.

    All rules are evaluated, so a line with both the wrong customer and the wrong mission lists
    ``NOT DEPLOYED`` twice. A line that matches no rule gets '' and is accepted.

    Args:
        allowed: The result of :func:`allowed_prefixes`.
        extra_rules: Additional exclusion rules, as ``(condition, reason)`` pairs.

    Returns:
        ``keep_reasons``, ``family``, every input column and ``mission_prefix``.
    """
    require_columns(lines, SCREENING_CELLS, "shipment lines")
    keyed = lines.withColumns(
        {"family": article_family(), "mission_prefix": mission_prefix()}
    )
    joined = lookup_join(
        keyed, allowed.withColumn("is_allowed", lit(True)), ["mission_prefix"]
    )
    rules = [
        (is_kit("family"), NOT_ASSET),
        (~billed_to_customer(settings), NOT_DEPLOYED),
        (isnull("is_allowed"), NOT_DEPLOYED),
        *extra_rules,
    ]
    reasons = concat_ws("; ", *(when(condition, reason) for condition, reason in rules))
    derived_cols = ("keep_reasons", "family", "mission_prefix")
    passthrough_cols = (
        quoted(name) for name in lines.columns if name not in derived_cols
    )
    screened = joined.withColumn("keep_reasons", reasons)
    return screened.selectExpr(
        "keep_reasons", "family", *passthrough_cols, "mission_prefix"
    )


def is_accepted() -> Column:
    """Return whether a line has no exclusion reasons.

    This and the functions below read ``keep_reasons`` instead of re-evaluating the rules, because
    users may edit the column.
    """
    return is_blank("keep_reasons")


def accepted(screened: DataFrame) -> DataFrame:
    """Return the lines accepted for import into the asset register."""
    return screened.filter(is_accepted())


def excluded(screened: DataFrame) -> DataFrame:
    """Return the excluded lines, the exact complement of :func:`accepted`."""
    return screened.filter(~is_accepted())


def needs_kit_breakdown() -> Column:
    """Return whether a line is excluded only for being a kit, meaning its contents are assets."""
    return strip("keep_reasons").eqNullSafe(NOT_ASSET)


def disposition() -> Column:
    """Classify a line as one of :data:`DISPOSITIONS`. Only custom reasons map to 'other'."""
    reasons = match_key("keep_reasons")
    not_asset = reasons.contains(NOT_ASSET)
    not_deployed = reasons.contains(NOT_DEPLOYED)
    return (
        when(reasons == "", "imported")
        .when(not_asset & not_deployed, "kit_not_deployed")
        .when(not_asset, "kit_deployed")
        .when(not_deployed, "not_deployed")
        .otherwise("other")
    )


def with_exclusion_class(excluded_lines: DataFrame) -> DataFrame:
    """Add ``exclusion_class``: 'kit', 'kit_not_deployed', 'not_deployed' or 'other'."""
    return excluded_lines.withColumn(
        "exclusion_class", replace(disposition(), lit("kit_deployed"), lit("kit"))
    )
