"""Resume the import from screened workbooks with manually edited keep decisions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct

from quayside.distributed.scratch import run_concurrently
from quayside.layout import EXPORT_CELLS, headers
from quayside.operators.deliveries import with_batch_name, with_tags
from quayside.operators.parts import reconcile_parts, mark_superseded
from quayside.operators.screening import mission_prefix
from quayside.plans.archive import Lookups
from quayside.plans.delivery import deliver_workbooks
from quayside.plans.importing import write_import
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.manifests import write_manifests
from quayside.sinks.store import BATCHES, Store
from quayside.sources.workbooks import (
    KEEP_HEADER,
    validate_workbooks,
    rejection_reason,
    scan_workbooks,
    get_workbook_summaries,
    get_workbook_lines,
)

# The customer column is not required because screening is not repeated.
REQUIRED_HEADERS = (
    KEEP_HEADER,
    *headers(["fcl_art_code", "pct_cli_code_liv", *EXPORT_CELLS]),
)

_WORKBOOK_KEY = ("feed", "file_name")


def create_workbook_store(spark: SparkSession, root: str) -> Store:
    """Create a store in which a newer version of a workbook replaces the previous one."""
    return Store(spark, root, batch_key=_WORKBOOK_KEY)


def latest_saves(workbooks: DataFrame) -> DataFrame:
    """Return the latest workbook version per feed and file name, with its id as ``batch_id``."""
    latest_id = F.max(struct("modified_at", "workbook_id"))["workbook_id"]
    return workbooks.groupBy(*_WORKBOOK_KEY).agg(latest_id.alias("batch_id"))


def audit_saves(workbooks: DataFrame) -> DataFrame:
    """Report whether :func:`resume_import` would use each workbook version, and if not, why."""
    files = mark_superseded(
        workbooks.select(
            struct(*_WORKBOOK_KEY).alias("batch_id"),
            lit(1).alias("file_no"),
            col("workbook_id").alias("file_id"),
            concat_ws("/", *_WORKBOOK_KEY).alias("path"),
            "modified_at",
        )
    )
    contents = workbooks.selectExpr("workbook_id AS batch_id", "content")
    latest_ids = files.filter("superseded_by IS NULL").selectExpr("file_id AS batch_id")
    required_columns = {
        f"column_{i}": header for i, header in enumerate(REQUIRED_HEADERS)
    }
    scan = scan_workbooks(
        contents.join(latest_ids, "batch_id", "semi"), required_columns
    )
    return reconcile_parts(
        files, validate_workbooks(scan, REQUIRED_HEADERS)
    ).selectExpr("file_id AS workbook_id", "batch_id.*", "status", "reason")


def resume_import(
    workbooks: DataFrame, lookups: Lookups, store: Store, settings: Settings = DEFAULTS
) -> None:
    """Import every row whose stored keep decision is blank, treating each workbook as a batch.

    If the latest version is unreadable or lacks a required column, it is recorded in ``rejected``
    with the reason. Falling back to an older version would undo user edits, so anything previously
    imported from an older version is withdrawn.
    """
    latest = latest_saves(workbooks)
    files = workbooks.selectExpr("workbook_id AS batch_id", "content")
    with store.publish() as draft:
        latest_files = files.join(latest, "batch_id", "semi")
        scan = scan_workbooks(latest_files, date_cells=settings.date_cells).drop(
            "n_date_cells"
        )
        reasons = get_workbook_summaries(scan).select(
            "batch_id", rejection_reason(REQUIRED_HEADERS)
        )
        batches = with_tags(latest.join(reasons, "batch_id"))
        accepted = batches.filter("reason IS NULL")
        rejected = batches.filter("reason IS NOT NULL")
        rows = get_workbook_lines(scan, REQUIRED_HEADERS).withColumn(
            "mission_prefix", mission_prefix()
        )
        run_concurrently(
            store.spark,
            partial(draft.replace_table, "rejected", rejected),
            partial(
                write_import,
                draft,
                rows,
                accepted,
                lookups,
                ["excluded", "import"],
                rejected,
            ),
        )
    write_manifests(store)


def deliver_resumed(import_store: Store, workbook_store: Store) -> None:
    """Write the import workbooks of the last resumed run to a store with the same batch key."""
    batches = with_batch_name(import_store.read_last_run(BATCHES))
    deliver_workbooks(
        workbook_store, batches, {"import": import_store.read_last_run("import")}
    )
