"""Queries over the artifacts of past runs: stored files, manifests and edited workbooks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.analytics.past_runs import (
    summarize_manifest_issues,
    find_overrides,
    reconcile_manifests,
)
from quayside.operators import listing
from quayside.operators.attachments import resolve_attachments, expected_attachments
from quayside.plans.archive import Archive
from quayside.queries.defaults import TODAY, resolve_output_folder
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.store import Store
from quayside.sources.manifests import parse_manifests
from quayside.sources.tables import TableReader
from quayside.sources.workbooks import scan_workbooks


def file_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Catalog the stored files by stage, date tag and week, and flag misfiled ones."""
    return _read_file_catalog(spark, data_dir, settings).select(
        "entry_id", "feed", "stage", "date_tag", "name_date", "week_tag", "misfiled"
    )


def latest_download_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest download by date tag, which is the one ingested by default."""
    return listing.latest_downloads(TableReader(spark, data_dir).read("file_listing"))


def latest_stage_artifact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the artifact that each downstream stage of a feed reads when run standalone."""
    return listing.latest_artifacts(_read_file_catalog(spark, data_dir, settings))


def restart_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer each batch's progress and the stage to resume at from its stored files."""
    return listing.restart_points(_read_file_catalog(spark, data_dir, settings))


def reference_staleness(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report the age of each feed's article and location lists, and flag missing lists."""
    return listing.list_staleness(
        TableReader(spark, data_dir).read("file_listing"), today
    )


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each stored manifest has the keys required for its outcome."""
    return _read_manifests(spark, data_dir).select(
        "manifest_id",
        "feed",
        "status",
        "outcome",
        "missing_keys",
        "week_tag",
        "date_tag",
        "total_rows",
        "n_clean",
    )


def manifest_issue_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the issue lines in stored manifests by article code or prefix without dropping any."""
    return summarize_manifest_issues(_read_manifests(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each manifest's exported row count with the rows kept in its workbook."""
    workbooks_df = TableReader(spark, data_dir).read("review_workbooks")
    return reconcile_manifests(_read_manifests(spark, data_dir), workbooks_df)


def notice_attachments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve the workbooks for each run's notice and flag those that cannot be attached.

    The ``attachments`` table also records the ``reason`` for each omitted file.
    """
    store = Store(spark, resolve_output_folder(spark, output))
    reader = TableReader(spark, data_dir)
    with store.publish() as draft:
        expected_df = expected_attachments(_read_manifests(spark, data_dir))
        draft.replace_table(
            "attachments", resolve_attachments(expected_df, reader.read("file_listing"))
        )
    return store.read("attachments").drop("reason")


def manual_override_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the workbook rows whose stored keep decision conflicts with the current rules."""
    archive = Archive(spark, data_dir)
    files_df = archive.tables.read("review_workbooks").withColumnRenamed(
        "workbook_id", "batch_id"
    )
    overrides_df = find_overrides(scan_workbooks(files_df), archive.allowed, settings)
    return overrides_df.withColumnsRenamed(
        {"batch_id": "workbook_id", "line_id": "row_no"}
    )


def _read_file_catalog(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return listing.catalog_files(
        TableReader(spark, data_dir).read("file_listing"), settings
    )


def _read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_manifests(TableReader(spark, data_dir).read("run_manifests"))
