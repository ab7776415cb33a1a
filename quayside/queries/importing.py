"""Queries and jobs that import archived lines, by individual stage or end to end."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quayside.distributed.scratch import materialize, scratch_scope
from quayside.layout import LINE_KEY, SCREENING_CELLS
from quayside.operators.articles import (
    catalog_codes,
    get_substituted_lines,
    substitution_map,
)
from quayside.operators.conform import conform_schema
from quayside.operators.screening import (
    allowed_prefixes,
    excluded,
    screen,
    with_exclusion_class,
)
from quayside.operators.template import IMPORT_HEADERS, to_template
from quayside.plans.archive import LOOKUP_TABLES, Archive, Lookups
from quayside.plans.delivery import FLAG_COLUMNS, deliver_workbooks
from quayside.plans.importing import (
    archive_store,
    import_archive,
    publish_stages,
    run_screening,
    run_validation,
)
from quayside.plans.redelivery import DeliveredLines, split_first_deliveries
from quayside.plans.rescreening import screen_workbooks
from quayside.plans.resume import audit_saves, resume_import, create_workbook_store
from quayside.queries.defaults import resolve_output_folder
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.store import BATCHES, Store
from quayside.sources.tables import TableReader
from quayside.sources.workbooks import read_workbook_folder


def screen_shipments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label each shipment line with its family and all reasons to exclude it from the register."""
    archive = Archive(spark, data_dir)
    store = _create_batch_store(spark, output)
    run_screening(
        archive.tables.discover("shipment_lines"), archive.allowed, store, settings
    )
    return store.read("screened").select(
        "line_id", "batch_id", "keep_reasons", "family", "mission_prefix"
    )


def validate_articles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Map accepted lines' codes, validate them against the catalog, and split off the rest."""
    archive = Archive(spark, data_dir)
    store = _create_batch_store(spark, output)
    lines, substitutions, catalog = archive.tables.discover_all(
        "shipment_lines", "article_substitutions", "article_catalog"
    )
    screened = screen(conform_schema(lines, SCREENING_CELLS), archive.allowed, settings)
    run_validation(
        screened, substitution_map(substitutions), catalog_codes(catalog), store
    )
    return store.read("accepted").selectExpr(
        "line_id",
        "batch_id",
        "fcl_art_code AS article_code",
        "substituted",
        "article_check",
    )


def substituted_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List accepted lines with a substituted code, keeping the supplier code for traceability."""
    archive = Archive(spark, data_dir, settings)
    return get_substituted_lines(archive.accepted, archive.substitutions).selectExpr(
        "line_id",
        "batch_id",
        "supplier_code",
        "fcl_art_code AS article_code",
        "pcl_no_serie_lot AS serial_number",
    )


def check_import_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each accepted line's location, data quality flags and highest severity."""
    return Archive(spark, data_dir, settings).flags.select(
        "line_id",
        "batch_id",
        "article_key",
        "serial_key",
        "location",
        "is_review",
        "is_missing_location",
        "is_duplicate",
        "severity",
    )


def asset_import(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Import the full archive, write every stage table, and return the rows for the register."""
    lines, deliveries, allowlist, *lookup_tables = TableReader(
        spark, data_dir
    ).discover_all(
        "shipment_lines", "extract_batches", "mission_allowlist", *LOOKUP_TABLES
    )
    allowed = allowed_prefixes(allowlist)
    lookups = Lookups.from_lists(*lookup_tables)
    store = archive_store(spark, resolve_output_folder(spark, output))
    import_archive(lines, deliveries, allowed, lookups, store, settings)
    return store.read("import").select(
        "line_id", "batch_id", *IMPORT_HEADERS, "severity"
    )


def excluded_rows_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the lines excluded from the import, classified by exclusion reason."""
    archive = Archive(spark, data_dir, settings)
    store = _create_batch_store(spark, output)
    publish_stages(
        store, archive.lines, excluded=with_exclusion_class(excluded(archive.screened))
    )
    return store.read("excluded").selectExpr(
        "line_id",
        "batch_id",
        "keep_reasons",
        "family",
        "fcl_art_code AS article_code",
        "pcl_no_serie_lot AS serial_number",
        "fct_cli_code_fac AS customer_code",
        "pct_cli_code_liv AS mission_code",
        "exclusion_class",
    )


def import_workbook_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each batch's import rows as XLSX workbooks and return the control totals per file."""
    archive = Archive(spark, data_dir, settings)
    store = Store(spark, resolve_output_folder(spark, output))
    batches = archive.lines.select("batch_id").distinct()
    stages = {"import": to_template(archive.located)}
    deliver_workbooks(store, batches, stages, outlines={"import": archive.accepted})
    return store.read("import_workbooks").drop("sheet", "path")


def flagged_workbook_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the import workbooks and return the file and sheet row of each flagged line."""
    archive = Archive(spark, data_dir, settings)
    store = Store(spark, resolve_output_folder(spark, output))
    with scratch_scope():
        column_exprs = (
            "fcl_art_code AS article_code",
            "pcl_no_serie_lot AS serial_number",
        )
        flags = materialize(
            archive.flags.selectExpr(*LINE_KEY, *FLAG_COLUMNS, *column_exprs)
        )
        batches = archive.lines.select("batch_id").distinct()
        stages = {"import": to_template(archive.located)}
        deliver_workbooks(store, batches, stages, outlines={"import": flags})
    return store.read("flagged_rows").select(
        "line_id",
        "batch_id",
        "file_no",
        "sheet_row",
        *FLAG_COLUMNS,
        "article_code",
        "serial_number",
    )


def review_workbook_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each batch's screened, accepted and excluded lines as workbooks for manual editing."""
    archive = Archive(spark, data_dir, settings)
    store = Store(spark, resolve_output_folder(spark, output))
    stages = {
        "screened": archive.screened,
        "accepted": archive.validated,
        "excluded": excluded(archive.screened),
    }
    batches = archive.lines.select("batch_id").distinct()
    deliver_workbooks(store, batches, stages, outlines={"accepted": archive.accepted})
    workbook_dfs = (
        store.read(f"{name}_workbooks").selectExpr(f"'{name}' AS stage", "*")
        for name in stages
    )
    return reduce(DataFrame.unionByName, workbook_dfs).drop("sheet", "path")


def replace_redelivered_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the initial deliveries, apply the corrections, and return the final table state."""
    archive = Archive(spark, data_dir, settings)
    table = DeliveredLines(spark, resolve_output_folder(spark, output))
    for deliveries in split_first_deliveries(archive.batches):
        table.apply(deliveries, archive.accepted)
    return table.state()


def saved_workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each saved workbook as used, superseded, or rejected with a reason."""
    return audit_saves(TableReader(spark, data_dir).read("review_workbooks"))


def resume_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Import the latest version of each edited workbook, using its keep decisions as they are."""
    archive = Archive(spark, data_dir)
    store = create_workbook_store(spark, resolve_output_folder(spark, output))
    resume_import(
        archive.tables.read("review_workbooks"), archive.lookups, store, settings
    )
    return store.read_last_run("import").selectExpr(
        "batch_id AS workbook_id",
        "line_id AS row_no",
        "article_code",
        "article_check",
        "location",
        "serial_number",
        "price",
        "severity",
    )


def screen_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    saved: str | None = None,
) -> DataFrame:
    """Rescreen each workbook's latest version, distinguishing empty extracts from invalid ones.

    Workbooks are read from the ``saved`` folder if given, otherwise from ``review_workbooks``. A
    workbook that is not screened yields a single placeholder row with ``row_no`` 0.
    """
    archive = Archive(spark, data_dir)
    store = create_workbook_store(spark, resolve_output_folder(spark, output))
    files = (
        read_workbook_folder(spark, saved)
        if saved
        else archive.tables.read("review_workbooks")
    )
    screen_workbooks(files, archive.allowed, store, settings)
    screened = store.read_last_run("screened").selectExpr(
        "batch_id AS workbook_id",
        "line_id AS row_no",
        "'screened' AS outcome",
        "keep_reasons",
        "family",
        "mission_prefix",
        "fcl_art_code AS article_code",
        "pcl_no_serie_lot AS serial_number",
    )
    unscreened = store.read_last_run(BATCHES).filter("outcome <> 'screened'")
    placeholders = unscreened.selectExpr(
        "batch_id AS workbook_id", "0L AS row_no", "outcome"
    )
    return screened.unionByName(placeholders, allowMissingColumns=True)


def _create_batch_store(spark: SparkSession, output: str | None) -> Store:
    return Store(spark, resolve_output_folder(spark, output), partition_by=["batch_id"])
