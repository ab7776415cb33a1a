"""Summaries, digests and notices for archived batches."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from quayside.distributed.ordering import with_row_number
from quayside.distributed.scratch import materialize
from quayside.operators import attention, checks, summaries
from quayside.operators.articles import validate
from quayside.operators.deliveries import filter_lines_by_batches
from quayside.operators.notices import batch_reports, notice_lines
from quayside.operators.screening import accepted
from quayside.operators.template import to_template
from quayside.plans.archive import Archive
from quayside.plans.importing import archive_store, import_archive
from quayside.plans.reporting import run_report
from quayside.queries.defaults import resolve_output_folder
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.store import BATCHES, Store


def batch_manifests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Determine each delivery's outcome and write its manifest for downstream reporting."""
    stages = ("screened", "excluded", "import")
    import_store = _build_summary_store(
        spark, data_dir, resolve_output_folder(spark, output), settings, keep=stages
    )
    count_columns = ("n_clean", *summaries.FLAG_COUNTS)
    return import_store.read(BATCHES).selectExpr(
        "batch_id",
        "feed",
        "date_tag",
        "week_tag",
        "outcome",
        "total_rows",
        *(
            f"IF(outcome = 'completed', {name}, NULL) AS {name}"
            for name in count_columns
        ),
    )


def batch_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a completion notice for each delivery and flag those that need manual review."""
    folder = resolve_output_folder(spark, output)
    report_store = Store(spark, f"{folder}/reports")
    run_report(
        _build_summary_store(spark, data_dir, f"{folder}/summaries", settings),
        report_store,
    )
    return report_store.read(BATCHES).select(
        "batch_id",
        "outcome",
        "n_kits",
        "needs_review",
        "subject",
        "status_line",
        "headline",
    )


def batch_notice_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the full text of each delivery's completion notice, one row per line of text."""
    import_store = _build_summary_store(
        spark, data_dir, resolve_output_folder(spark, output), settings
    )
    attention_df = attention.build_attention_list(
        import_store.read("kits"), import_store.read("issues")
    )
    return notice_lines(batch_reports(import_store.read(BATCHES)), attention_df)


def disposition_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each delivery's lines by disposition: imported, kit to assess, or not deployed."""
    archive = Archive(spark, data_dir, settings)
    counts_df = summaries.with_counts(
        archive.batches,
        summaries.disposition_counts(archive.screened),
        summaries.quality_counts(archive.validated, archive.prefixes),
    )
    return summaries.with_breakdown(counts_df).select(
        "batch_id",
        "n_total",
        "n_imported",
        "n_kit_deployed",
        "n_kit_not_deployed",
        "n_not_deployed",
        "n_excluded",
        "n_substituted",
        "n_checked",
        "n_review",
        "n_flagged",
    )


def kit_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the kits shipped to deployed missions that must be split into assets manually."""
    kits_df = materialize(
        attention.kit_lines(Archive(spark, data_dir, settings).screened)
    )
    return attention.number_kits(kits_df).select(
        "line_id",
        "batch_id",
        "item_no",
        "article_code",
        "mission_code",
        "quantity",
        "message",
    )


def issue_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per failed check for each imported line, numbered in file order."""
    issues_df = materialize(
        attention.issue_lines(Archive(spark, data_dir, settings).flags)
    )
    numbered_df = with_row_number(
        issues_df, ["batch_id", "issue"], ["line_id"], "issue_no"
    )
    return attention.with_message(numbered_df).select(
        "line_id",
        "issue",
        "batch_id",
        "issue_no",
        "article_code",
        "detail",
        "mission_prefix",
        "message",
    )


def review_digest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate lines with an unknown article code by batch and code."""
    flagged_df = checks.flag_review(Archive(spark, data_dir, settings).validated)
    return _build_issue_digest(flagged_df, "review").selectExpr(
        "batch_id", "subject AS article_code", "group_no", "n_rows", "detail AS serials"
    )


def missing_location_digest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate lines with a missing location by batch and mission prefix."""
    archive = Archive(spark, data_dir, settings)
    flagged_df = checks.flag_missing_location(archive.accepted, archive.prefixes)
    return _build_issue_digest(flagged_df, "missing_location").selectExpr(
        "batch_id",
        "subject AS mission_prefix",
        "group_no",
        "n_rows",
        "n_values AS n_codes",
        "detail AS mission_codes",
    )


def duplicate_digest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate duplicate lines by batch and article code, listing their serial numbers."""
    flagged_df = checks.flag_duplicates(Archive(spark, data_dir, settings).translated)
    return _build_issue_digest(flagged_df, "duplicate").selectExpr(
        "batch_id",
        "subject AS article_code",
        "group_no",
        "n_rows",
        "n_values AS n_serials",
        "detail AS serials",
    )


def attention_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each batch's numbered action items: kits, unknown codes, locations and duplicates."""
    archive = Archive(spark, data_dir, settings)
    screened_df = materialize(summaries.select_summary_columns(archive.screened))
    validated_df = validate(
        accepted(screened_df), archive.substitutions, archive.catalog_codes
    )
    issues_df = attention.issue_lines(
        checks.compute_flags_only(validated_df, archive.prefixes)
    )
    return attention.build_attention_list(attention.kit_lines(screened_df), issues_df)


def import_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile lengths and missing values per batch and import column, and derive display widths."""
    return summaries.profile_columns(
        to_template(Archive(spark, data_dir, settings).located)
    )


def _build_issue_digest(flagged_df: DataFrame, issue: str) -> DataFrame:
    return attention.digest(attention.issue_lines(flagged_df, [issue]))


def _build_summary_store(
    spark: SparkSession,
    data_dir: str,
    output: str,
    settings: Settings,
    keep: Collection[str] = (),
) -> Store:
    """Import the listed deliveries, persisting summaries, issues and the stages in ``keep``."""
    archive = Archive(spark, data_dir)
    store = archive_store(spark, output)
    deliveries_df = archive.batches
    lines_df = filter_lines_by_batches(
        archive.tables.discover("shipment_lines"), deliveries_df
    )
    import_archive(
        lines_df, deliveries_df, archive.allowed, archive.lookups, store, settings, keep
    )
    return store
