"""Refresh and audit queries for the article catalog, locations and substitutions."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.analytics import catalog, missions, substitutions
from quayside.distributed.scratch import materialize, run_concurrently
from quayside.operators.articles import catalog_codes
from quayside.operators.locations import audit_prefixes, rejected_paths
from quayside.plans import master_data
from quayside.plans.archive import Archive
from quayside.plans.delivery import deliver_master_data
from quayside.queries.defaults import resolve_output_folder
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.store import Store
from quayside.sources.pages import PULL_KEY, Pulls
from quayside.sources.tables import TableReader

log = logging.getLogger(__name__)


def erp_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each master data pull for bad pages and missing records, and flag the current one."""
    audit_df = Pulls(_pages(spark, data_dir)).audit()
    return audit_df.select(
        *PULL_KEY,
        "n_pages",
        "n_bad_pages",
        "n_records",
        "n_distinct_ids",
        "expected_records",
        "status",
        "is_current",
    )


def erp_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of ERP records to detect schema drift."""
    return Pulls(_pages(spark, data_dir)).field_profile()


def refresh_article_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the article catalog from each company's latest complete pull."""
    store = Store(spark, resolve_output_folder(spark, output))
    master_data.refresh_catalog(_pages(spark, data_dir), store)
    return store.read("catalog")


def refresh_location_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the location tables (all, transit-in and deployed) and return their union."""
    store = Store(spark, resolve_output_folder(spark, output))
    master_data.refresh_locations(
        _pages(spark, data_dir), Archive(spark, data_dir).allowed, store
    )
    sheet_dfs = (
        store.read(name).withColumn("sheet", lit(name))
        for name in master_data.LOCATION_TABLES
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sheet_dfs
    ).select(
        "sheet",
        "company_id",
        "position",
        "location_id",
        "location_path",
        "location_type",
        "mission_code",
    )


def master_data_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh master data, export each company's workbooks and return per-sheet totals."""
    folder = resolve_output_folder(spark, output)
    pages_df = _pages(spark, data_dir)
    catalog_store, location_store, workbook_store = (
        Store(spark, f"{folder}/{name}")
        for name in ("catalog", "locations", "workbooks")
    )
    run_concurrently(
        spark,
        partial(master_data.refresh_catalog, pages_df, catalog_store),
        partial(
            master_data.refresh_locations,
            pages_df,
            Archive(spark, data_dir).allowed,
            location_store,
        ),
    )
    deliver_master_data(catalog_store, location_store, workbook_store)
    return workbook_store.read("workbooks").drop("path")


def catalog_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the refreshed catalog into the stored one and return inserts, updates and deletes."""
    store = Store(spark, resolve_output_folder(spark, output))
    refreshed_df = master_data.fresh_catalog(Pulls(_pages(spark, data_dir), "product"))
    master_data.merge_catalog(
        refreshed_df, TableReader(spark, data_dir).read("article_catalog"), store
    )
    return store.read("changes")


def catalog_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the version history of each product, so the catalog can be queried as of any pull."""
    store = Store(spark, resolve_output_folder(spark, output))
    with store.publish() as draft:
        draft.replace_table(
            "history", catalog.build_product_history(_pages(spark, data_dir))
        )
    return store.read("history")


def stale_catalog_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the batches and codes that would validate differently against the refreshed catalog."""
    archive = Archive(spark, data_dir, settings)
    products_df = master_data.fresh_catalog(Pulls(_pages(spark, data_dir), "product"))
    refreshed_df = materialize(products_df.select("article_code"))
    current_codes = (
        archive.catalog_codes if refreshed_df.isEmpty() else catalog_codes(refreshed_df)
    )
    return catalog.diff_catalog_checks(
        archive.translated, archive.catalog_codes, current_codes
    )


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog codes that differ in letter case or attributes."""
    return catalog.find_key_conflicts(
        TableReader(spark, data_dir).read("article_catalog")
    )


def location_prefix_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the lookup from mission prefix to transit location, and store the rejected paths."""
    locations_df = TableReader(spark, data_dir).read("location_list")
    with Store(spark, resolve_output_folder(spark, output)).publish() as draft:
        draft.replace_table("rejected_paths", rejected_paths(locations_df))
        if not draft.read("rejected_paths").isEmpty():
            log.warning(
                "Some locations name no mission; see %s", draft.folder("rejected_paths")
            )
    return audit_prefixes(locations_df)


def location_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the location hierarchy to find branches missing a transit zone or a record."""
    return missions.build_location_tree(
        TableReader(spark, data_dir).read("stock_locations")
    )


def mission_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report, by mission prefix, which reference data gaps affect the most lines."""
    archive = Archive(spark, data_dir)
    locations_df = archive.tables.read("stock_locations")
    return missions.compute_prefix_coverage(
        archive.lines, archive.allowed, archive.prefixes, locations_df, settings
    )


def substitution_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit the active substitutions for overridden entries, unknown targets and usage."""
    archive = Archive(spark, data_dir, settings)
    entries_df = archive.tables.read("article_substitutions")
    return substitutions.audit_substitutions(
        entries_df, archive.catalog_codes, archive.accepted
    )


def substitution_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve substitutions transitively to detect incomplete chains and cycles."""
    archive = Archive(spark, data_dir)
    return substitutions.resolve_substitution_chains(
        archive.substitutions, archive.catalog_codes
    )


def article_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes linked by substitutions to find articles with multiple or no catalog codes."""
    archive = Archive(spark, data_dir)
    entries_df = archive.tables.read("article_substitutions")
    return substitutions.find_alias_groups(entries_df, archive.catalog_codes)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir).read("erp_pages")
