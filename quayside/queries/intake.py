"""Queries and jobs that ingest landed extracts and saved workbooks, and run the weekly import."""

from collections.abc import Collection
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.configuration import Site
from quayside.distributed.scratch import materialize, run_concurrently
from quayside.layout import CELLS
from quayside.operators.deliveries import build_delivery_calendar, with_tags
from quayside.operators.repairs import propose_repairs
from quayside.plans.backfill import backfill
from quayside.plans.intake import FILE_COLUMNS, write_fetch, write_ingest
from quayside.plans.weekly import WeeklyRun
from quayside.queries.defaults import TODAY, resolve_output_folder
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.store import Store
from quayside.sources.extracts import (
    SUPPLIER_ENCODING,
    audit_files,
    extract_files,
    overlong_records,
    parse_records,
)
from quayside.sources.landing import read_landing, select_file_columns
from quayside.sources.record_index import find_records, index_records
from quayside.sources.tables import TableReader
from quayside.sources.workbooks import (
    scan_workbooks,
    get_workbook_summaries,
    get_workbook_lines,
)

# Index block size for single-record lookups, smaller than the size used to partition work.
INDEX_BLOCK_BYTES = 2**14


def weekly_import_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = TODAY,
    settings: Settings | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Run the weekly import from refresh to report, and return the outcome for each feed."""
    run = WeeklyRun.of(
        spark, _resolve_site(spark, data_dir, output, settings, settings_file), today
    )
    run.run()
    return run.outcomes()


def weekly_run_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = TODAY,
    settings: Settings | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Return the alerts the weekly run would raise for pulls, locations and stopped feeds."""
    run = WeeklyRun.of(
        spark, _resolve_site(spark, data_dir, output, settings, settings_file), today
    )
    run.raise_alerts()
    return run.alerts()


def weekly_stage_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = TODAY,
    settings: Settings | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Run the weekly import and return the metrics observed during each step's writes."""
    run = WeeklyRun.of(
        spark, _resolve_site(spark, data_dir, output, settings, settings_file), today
    )
    run.run()
    return run.entries().selectExpr("step", "explode(counts) AS (counter, n)")


def backfill_weekly_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = TODAY,
    settings: Settings | None = None,
    settings_file: str | None = None,
    weeks: Collection[str] | None = None,
) -> DataFrame:
    """Backfill past weekly imports using point-in-time extracts and master data.

    ``weeks`` selects runs by week tag; by default there is one run per week with a landed file.
    """
    return backfill(
        spark,
        _resolve_site(spark, data_dir, output, settings, settings_file),
        today,
        weeks,
    )


def fetch_weekly_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = TODAY,
    settings: Settings = DEFAULTS,
    landing: str | None = None,
) -> DataFrame:
    """Fetch each feed's latest extract if it is dated this week, or report why it was skipped."""
    store = Store(spark, resolve_output_folder(spark, output))
    inbox = _read_inbox(spark, data_dir, landing)
    with store.publish() as draft:
        fetched = write_fetch(draft, inbox, today, f"{store.root}/downloads", settings)
    return fetched.drop("download_path")


def ingest_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    landing: str | None = None,
) -> DataFrame:
    """Ingest all landed extracts into one table of strings, regardless of their column order.

    Files are read from the ``landing`` folder if given, otherwise from ``inbox_files``.
    """
    files = with_tags(extract_files(_read_inbox(spark, data_dir, landing), settings))
    store = Store(
        spark, resolve_output_folder(spark, output), partition_by=["week_tag"]
    )
    with store.publish() as draft:
        run_concurrently(
            spark,
            partial(write_ingest, draft, files),
            partial(draft.replace_batches, files.select(*FILE_COLUMNS)),
        )
    return store.read("ingested").selectExpr(
        "batch_id AS file_id",
        "line_id AS row_no",
        "file_name AS source_file",
        "date_tag",
        *CELLS,
    )


def extract_file_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    landing: str | None = None,
) -> DataFrame:
    """Validate the header and records of each landed extract before import."""
    files = select_file_columns(
        extract_files(_read_inbox(spark, data_dir, landing), settings), ["batch_id"]
    )
    return audit_files(files).withColumnRenamed("batch_id", "file_id")


def extract_record_index(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    landing: str | None = None,
    block_bytes: int = INDEX_BLOCK_BYTES,
) -> DataFrame:
    """Index the record offsets of each landed extract to support byte-range reads.

    Returns one row for each block in which a record starts. The header is row 0.
    """
    files = extract_files(_read_inbox(spark, data_dir, landing), settings)
    return index_records(files, block_bytes).selectExpr(
        "batch_id AS file_id",
        "n_before AS first_row_no",
        "n_records",
        "first_line",
        "start_byte",
        "end_byte",
    )


def quarantined_record_places(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    landing: str | None = None,
) -> DataFrame:
    """Return each overlong record's line number and byte offset, for reporting to the supplier.

    Row and line numbers can differ: blank lines are skipped and quoted fields may contain newlines.
    """
    files = select_file_columns(
        extract_files(_read_inbox(spark, data_dir, landing), settings), ["batch_id"]
    )
    quarantined = overlong_records(parse_records(files))
    affected_files = files.join(
        materialize(quarantined.select("batch_id").distinct()), "batch_id", "semi"
    )
    index = materialize(index_records(affected_files, INDEX_BLOCK_BYTES))
    positions = find_records(affected_files, index, quarantined, SUPPLIER_ENCODING)
    return positions.withColumnsRenamed({"batch_id": "file_id", "line_id": "row_no"})


def quarantined_record_repairs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    landing: str | None = None,
) -> DataFrame:
    """Propose corrected field values for each overlong record, inferred from all other lines."""
    files = select_file_columns(
        extract_files(_read_inbox(spark, data_dir, landing), settings), ["batch_id"]
    )
    repairs = propose_repairs(parse_records(files))
    return repairs.withColumnsRenamed({"batch_id": "file_id", "line_id": "row_no"})


def feed_delivery_calendar(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report whether the extract for each feed and week was on time, late or missing."""
    return build_delivery_calendar(
        TableReader(spark, data_dir).read("inbox_files"), today, settings
    )


def workbook_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the rows of all saved workbooks as strings, and quarantine the unreadable files."""
    workbooks = TableReader(spark, data_dir).read("review_workbooks")
    files = workbooks.withColumnRenamed("workbook_id", "batch_id")
    scan = scan_workbooks(files)
    unreadable = files.join(
        get_workbook_summaries(scan).filter("error IS NOT NULL"), "batch_id"
    )
    with Store(spark, resolve_output_folder(spark, output)).publish() as draft:
        quarantined = unreadable.selectExpr(
            "batch_id AS workbook_id", "feed", "file_name", "error"
        )
        draft.replace_table("quarantine", quarantined)
    return get_workbook_lines(scan).withColumnsRenamed(
        {"batch_id": "workbook_id", "line_id": "row_no"}
    )


def _resolve_site(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    settings: Settings | None,
    settings_file: str | None,
) -> Site:
    """Load the site configuration from the settings file, if any, and apply argument overrides."""
    site = Site.from_file(settings_file) if settings_file else Site()
    folders = {
        "data": data_dir,
        "output": resolve_output_folder(spark, output or site.paths.get("output")),
    }
    return site.updated(folders | (asdict(settings) if settings else {}))


def _read_inbox(spark: SparkSession, data_dir: str, landing: str | None) -> DataFrame:
    return (
        read_landing(spark, landing)
        if landing
        else TableReader(spark, data_dir).read("inbox_files")
    )
