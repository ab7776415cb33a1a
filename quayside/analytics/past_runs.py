"""Audits of manifests and edited workbooks from previous runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    size,
    struct,
    when,
)

from quayside.functions.documents import as_string, get_field
from quayside.functions.tags import date_tag
from quayside.functions.text import is_blank, null_to_empty, strip
from quayside.layout import SCREENING_CELLS, headers
from quayside.operators.screening import DISPOSITIONS, screen
from quayside.operators.summaries import disposition_counts, with_counts
from quayside.settings import DEFAULTS, Settings
from quayside.sources.manifests import ISSUE_KEYS, read_stored_issues
from quayside.sources.workbooks import (
    KEEP_HEADER,
    missing_headers,
    scan_workbooks,
    get_workbook_summaries,
    get_workbook_lines,
)

# Patterns that extract the subject and value from a manifest's issue messages.
_ASSET_MESSAGE_PATTERN = r"Article Code '([^']*)' \(Serial '([^']*)'\)"
_LOCATION_MESSAGE_PATTERN = (
    r"Article Code '[^']*' \(Project Code '([^']*)'\)[^\n]*?prefix '([^']*)'"
)


def summarize_manifest_issues(manifests: DataFrame) -> DataFrame:
    """Group issue messages from valid, completed manifests by article code or prefix.

    Messages come from the manifest itself or from the table it references, if any. Messages that
    do not match the expected pattern are grouped under a null subject so that none are lost.
    """
    completed = manifests.filter("status = 'valid' AND outcome = 'completed'")
    stored_issues = read_stored_issues(completed).selectExpr(
        "manifest_id", "issue", "int(issue_no - 1) AS pos", "message AS text"
    )
    issues_by_type = map_from_arrays(
        lit(list(ISSUE_KEYS)),
        array(
            *(
                get_field("document", key, "array<variant>")
                for key in ISSUE_KEYS.values()
            )
        ),
    )
    messages = (
        completed.select(
            "manifest_id", explode(issues_by_type).alias("issue", "entries")
        )
        .select("manifest_id", "issue", posexplode("entries"))
        .select("manifest_id", "issue", "pos", as_string("col").alias("text"))
        .filter("text IS NOT NULL")
        .unionByName(stored_issues)
    )

    def extract_group(pattern: str, group: int) -> Column:
        return when(col("text").rlike(pattern), regexp_extract("text", pattern, group))

    is_missing_location = col("issue") == "missing_location"
    subject = when(
        is_missing_location, extract_group(_LOCATION_MESSAGE_PATTERN, 2)
    ).otherwise(extract_group(_ASSET_MESSAGE_PATTERN, 1))
    value = when(
        is_missing_location, extract_group(_LOCATION_MESSAGE_PATTERN, 1)
    ).otherwise(extract_group(_ASSET_MESSAGE_PATTERN, 2))
    return (
        messages.withColumns({"subject": subject, "value": value})
        .groupBy("manifest_id", "issue", "subject")
        .agg(
            (F.min("pos") + 1).alias("first_position"),
            count("*").alias("n_rows"),
            count_distinct(when(~is_blank("value"), col("value"))).alias("n_values"),
        )
        .select(
            "manifest_id", "issue", "first_position", "subject", "n_rows", "n_values"
        )
    )


def reconcile_manifests(manifests: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Check each batch's latest manifest against the keep decisions in its latest workbook."""
    batch_key = ["feed", "date_tag"]
    manifest_counts = (
        manifests.filter("status = 'valid' AND date_tag IS NOT NULL")
        .groupBy(*batch_key)
        .agg(
            F.max(struct("modified_at", "manifest_id", "outcome", "total_rows")).alias(
                "last"
            )
        )
        .filter("last.outcome <> 'empty_extract'")
        .selectExpr(
            *batch_key,
            "last.manifest_id",
            "IF(last.outcome = 'completed', last.total_rows, 0) AS n_exported",
        )
    )
    latest_workbooks = workbooks.groupBy(
        "feed", date_tag("file_name").alias("date_tag")
    ).agg(expr("max(struct(modified_at, workbook_id)).workbook_id AS batch_id"))
    files = workbooks.withColumnRenamed("workbook_id", "batch_id").join(
        latest_workbooks, "batch_id", "semi"
    )
    scan = scan_workbooks(files)
    valid_workbooks = get_workbook_summaries(scan).filter(
        isnull("error") & (size(missing_headers([KEEP_HEADER])) == 0)
    )
    workbook_counts = with_counts(
        valid_workbooks.select("batch_id"), disposition_counts(get_workbook_lines(scan))
    )
    status = (
        when(isnull("n_total"), "no_workbook")
        .when(col("n_exported") == col("n_imported"), "match")
        .otherwise("mismatch")
    )
    return manifest_counts.join(
        latest_workbooks.join(workbook_counts, "batch_id", "left"), batch_key, "left"
    ).select(
        *batch_key,
        "manifest_id",
        col("batch_id").alias("workbook_id"),
        "n_total",
        *(f"n_{name}" for name in DISPOSITIONS),
        "n_exported",
        status.alias("status"),
    )


def find_overrides(
    scan: DataFrame, allowlist: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return workbook rows whose stored keep decision disagrees with the current rules."""
    lines = get_workbook_lines(scan, [KEEP_HEADER, *headers(SCREENING_CELLS)])
    stored_decisions = lines.withColumn(
        "stored_reasons", null_to_empty(strip("keep_reasons"))
    )
    return (
        screen(stored_decisions, allowlist, settings)
        .filter("stored_reasons <> keep_reasons")
        .selectExpr(
            "batch_id",
            "line_id",
            "fcl_art_code AS article_code",
            "stored_reasons",
            "keep_reasons AS rule_reasons",
            "CASE WHEN stored_reasons = '' THEN 'let_in' WHEN keep_reasons = '' THEN 'held_back'"
            " ELSE 'other_reason' END AS change_type",
        )
    )
