"""Report each batch's issues for manual review, in full and as a summarized attention list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from quayside.distributed.joins import lookup_join
from quayside.distributed.ordering import with_row_number
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import ensure_size_stats
from quayside.functions.text import (
    format_template,
    is_blank,
    strip_to_null,
    null_to_empty,
    format_truncated_list,
)
from quayside.operators.checks import ISSUES
from quayside.operators.screening import needs_kit_breakdown

# Sections of the attention list, highest priority first.
SECTIONS = ("kits", *ISSUES)

# Maximum number of serials or mission codes listed in a digest entry.
MAX_ITEMS_SHOWN = 5

_MESSAGES = {
    "review": "Article Code '{article_code}' (Serial '{detail}') is not in the catalog",
    "duplicate": "Article Code '{article_code}' (Serial '{detail}') is repeated within the batch",
    "missing_location": (
        "Article Code '{article_code}' (Project Code '{detail}')"
        " has no location for prefix '{mission_prefix}'"
    ),
}


def kit_lines(screened: DataFrame) -> DataFrame:
    """Return the kits delivered to a deployed mission that need manual breakdown into assets."""
    kits = screened.filter(needs_kit_breakdown()).select(
        "line_id",
        "batch_id",
        col("fcl_art_code").alias("article_code"),
        col("pct_cli_code_liv").alias("mission_code"),
        strip_to_null("qte").alias("quantity"),
    )
    template = "Article Code '{article_code}' - Mission '{mission_code}'{' - Qty ' || quantity}"
    return kits.withColumn("message", format_template(template))


def number_kits(kits: DataFrame) -> DataFrame:
    """Add ``item_no``, which numbers each batch's kits in file order."""
    return with_row_number(kits, ["batch_id"], ["line_id"], "item_no")


def issue_lines(
    flagged: DataFrame,
    issues: Sequence[str] = ISSUES,
    code_col: str = "fcl_art_code",
    serial_col: str = "pcl_no_serie_lot",
) -> DataFrame:
    """Return one row per line and flagged issue, with the offending value as ``detail``.

    Args:
        issues: The issue flags to check.
        code_col: The article code column, which has a different name in import rows.
        serial_col: The serial number column, which also has a different name in import rows.
    """
    flagged_issues = array(*(when(col(f"is_{issue}"), issue) for issue in issues))
    is_missing_location = col("issue") == "missing_location"
    return (
        flagged.withColumn("issue", explode(flagged_issues))
        .filter("issue IS NOT NULL")
        .select(
            "line_id",
            "issue",
            "batch_id",
            null_to_empty(code_col).alias("article_code"),
            null_to_empty(
                when(is_missing_location, col("pct_cli_code_liv")).otherwise(
                    col(serial_col)
                )
            ).alias("detail"),
            when(is_missing_location, col("mission_prefix")).alias("mission_prefix"),
        )
    )


def with_message(issues: DataFrame) -> DataFrame:
    """Add a ``message`` for each issue, in the wording that manifest consumers expect."""
    messages = (
        when(col("issue") == issue, format_template(template))
        for issue, template in _MESSAGES.items()
    )
    return issues.withColumn("message", coalesce(*messages))


def digest(issues: DataFrame) -> DataFrame:
    """Aggregate issue lines to one entry per batch, issue and ``subject``.

    The subject is the mission prefix for a missing location and the raw article code otherwise.
    ``group_no`` numbers the entries in order of their first line. ``detail`` lists the first few
    of an entry's ``n_values`` distinct values. For unknown codes it lists every line's serial
    instead, but only if there are few enough lines to look up individually.
    """
    group_keys = ["batch_id", "issue", "subject"]
    is_review = col("issue") == "review"
    value_counts = issues.groupBy(
        "batch_id",
        "issue",
        coalesce("mission_prefix", "article_code").alias("subject"),
        when(~is_blank("detail"), col("detail")).alias("value"),
        when(is_review, col("line_id")).alias("own_line"),
    ).agg(count("*").alias("n_rows"), F.min("line_id").alias("first_line"))
    value_counts = materialize(value_counts.drop("own_line"))

    entries = value_counts.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        count("value").alias("n_values"),
        F.min("first_line").alias("first_line"),
    )
    # Spark pushes a row_number limit below the shuffle, so very large groups stay cheap.
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("first_line")
    )
    first_values = (
        value_counts.filter("value IS NOT NULL")
        .withColumn("place", row_number)
        .filter(col("place") <= MAX_ITEMS_SHOWN)
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(struct("place", "value")))["value"].alias("shown"))
    )
    numbered = with_row_number(
        entries, ["batch_id", "issue"], ["first_line"], "group_no"
    )
    omit_detail = is_review & (col("n_rows") > MAX_ITEMS_SHOWN)
    return numbered.join(first_values, group_keys, "left").select(
        *group_keys,
        "group_no",
        "n_rows",
        "n_values",
        when(omit_detail, "")
        .otherwise(format_truncated_list("shown", "n_values"))
        .alias("detail"),
    )


def build_attention_list(kits: DataFrame, issues: DataFrame) -> DataFrame:
    """Union each batch's kits and digest entries into numbered sections with section totals."""
    kit_items = number_kits(kits).selectExpr(
        "batch_id",
        "'kits' AS section",
        "item_no",
        "article_code AS subject",
        "1L AS n_rows",
        "message AS detail",
    )
    issue_items = digest(issues).selectExpr(
        "batch_id",
        "issue AS section",
        "group_no AS item_no",
        "subject",
        "n_rows",
        "detail",
    )
    items = materialize(kit_items.unionByName(issue_items))

    priority = array_position(lit(list(SECTIONS)), col("section"))
    priority_window = Window.partitionBy("batch_id").orderBy(priority)
    sections = (
        items.groupBy("batch_id", "section")
        .agg(F.sum("n_rows").alias("section_rows"), count("*").alias("section_items"))
        .withColumn("section_no", F.row_number().over(priority_window))
    )
    return lookup_join(
        items,
        ensure_size_stats(sections),
        ["batch_id", "section"],
        "inner",
        ["item_no"],
    ).select(
        "batch_id",
        "section_no",
        "item_no",
        "section",
        "subject",
        "n_rows",
        "detail",
        "section_rows",
        "section_items",
    )
