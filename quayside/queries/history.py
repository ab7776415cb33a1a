"""Asset, financial and data quality queries across all batches.

Most use only current batches, excluding deliveries that were superseded by a correction.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quayside.analytics import (
    assets,
    descriptions,
    kits,
    prices,
    quality,
    unknown_codes,
)
from quayside.functions.tags import utc_date
from quayside.operators.attention import kit_lines
from quayside.operators.deliveries import current_deliveries
from quayside.operators.summaries import quality_counts, with_counts
from quayside.plans.archive import Archive
from quayside.plans.register import load_register
from quayside.queries.defaults import TODAY, resolve_output_folder
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.store import Store


def asset_register_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the history into the asset register, merge in the last seven days, and return it."""
    lines = _current_archive(spark, data_dir, settings).located
    store = Store(spark, resolve_output_folder(spark, output))
    is_recent = utc_date("landed_at") > today - timedelta(days=7)
    load_register(lines.filter(~is_recent), store)
    load_register(lines.filter(is_recent), store)
    return store.read("register").selectExpr(
        "article_key",
        "serial_key",
        "line_id",
        "batch_id",
        "location",
        "project_code",
        "landed_at AS registered_at",
        "n_blocked",
    )


def cross_batch_duplicates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find assets reshipped in a later batch, which per-batch duplicate checks cannot detect."""
    return assets.find_reshipped_assets(
        _current_archive(spark, data_dir, settings).translated
    )


def serial_variant_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find likely duplicates whose serial numbers differ only by dropped zeros or punctuation."""
    return assets.find_serial_variants(Archive(spark, data_dir, settings).translated)


def warranty_expiry(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count registered assets with expired or expiring warranties per location and project."""
    return assets.summarize_warranty_status(
        _current_archive(spark, data_dir, settings).located, today
    )


def approx_distinct_assets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct assets shipped, by mission, by month and overall."""
    return assets.estimate_distinct_assets(
        Archive(spark, data_dir, settings).translated
    )


def kit_breakdown_proposal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose components for each kit that needs a breakdown, based on typical past contents."""
    archive = _current_archive(spark, data_dir, settings)
    return kits.propose_breakdown(kit_lines(archive.screened), archive.lines)


def nested_kit_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each packed item to its root kit in the nested kit hierarchy."""
    return kits.resolve_root_kits(Archive(spark, data_dir).lines)


def invoice_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each invoice with its imported lines, and flag reused invoice numbers."""
    return prices.reconcile_invoices(
        _current_archive(spark, data_dir, settings).screened
    )


def price_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag prices 10x above or below their article's median, e.g. from a decimal comma error."""
    return prices.find_price_outliers(
        _current_archive(spark, data_dir, settings).translated
    )


def imported_value_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up imported line counts and value by mission, project and month, with subtotals."""
    return prices.compute_value_rollup(
        _current_archive(spark, data_dir, settings).accepted
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate price quantiles per article family, as a baseline for individual prices."""
    return prices.compute_price_quantiles(Archive(spark, data_dir, settings).accepted)


def field_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price, count, date and model values that would be exported malformed or truncated."""
    return quality.audit_formats(Archive(spark, data_dir).lines)


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what each corrected extract adds, removes and changes."""
    archive = Archive(spark, data_dir)
    return quality.diff_redeliveries(archive.lines, archive.batches)


def weekly_quality_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each feed's weekly volume and flag rate with its history to detect bad exports."""
    archive = _current_archive(spark, data_dir, settings)
    batch_counts = with_counts(
        current_deliveries(archive.batches),
        archive.lines.groupBy("batch_id").count().withColumnRenamed("count", "n_total"),
        quality_counts(archive.validated, archive.prefixes),
    )
    return quality.compute_quality_trend(batch_counts)


def review_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a reproducible sample per batch and severity, for batches too large to review fully."""
    return quality.sample_for_review(Archive(spark, data_dir, settings).checked)


def review_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the codes missing from the catalog by line count, to prioritize fixes by impact."""
    validated = _current_archive(spark, data_dir, settings).validated
    return unknown_codes.rank_backlog(unknown_codes.filter_unknown_lines(validated))


def unknown_code_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a catalog code within an edit distance of one for each unknown code."""
    archive = Archive(spark, data_dir, settings)
    unknown_lines = unknown_codes.filter_unknown_lines(archive.validated)
    return unknown_codes.suggest_codes(unknown_lines, archive.catalog_codes)


def description_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match unknown codes to catalog articles by description."""
    archive = _current_archive(spark, data_dir, settings)
    unknown_lines = unknown_codes.filter_unknown_lines(archive.validated).filter(
        "article_code <> ''"
    )
    return descriptions.match_descriptions(
        unknown_codes.get_most_frequent_descriptions(unknown_lines),
        descriptions.get_catalog_descriptions(archive.tables.read("article_catalog")),
    )


def _current_archive(spark: SparkSession, data_dir: str, settings: Settings) -> Archive:
    return Archive(spark, data_dir, settings, current_only=True)
