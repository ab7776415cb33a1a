"""Article catalog analytics: key conflicts, change history and the impact of a stale catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    upper,
    when,
)

from quayside.functions.text import strip_to_null, strip, replace_null_markers
from quayside.operators.articles import article_check
from quayside.sources.pages import PULL_KEY, Pulls

ATTRIBUTES = ("article_description", "source_type", "category")


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Convert null markers to null, trim article codes and drop rows without a code."""
    columns = ["article_code", *ATTRIBUTES]
    articles = replace_null_markers(catalog.select(columns), columns)
    return articles.withColumn("article_code", strip_to_null("article_code")).dropna(
        subset=columns[:1]
    )


def find_key_conflicts(catalog: DataFrame) -> DataFrame:
    """Find duplicate article codes, ignoring case, and classify how their rows differ."""
    conflict_type = (
        when(col("n_spellings") > 1, "case_variant")
        .when(greatest("n_descriptions", "n_categories") > 1, "attributes")
        .otherwise("repeat")
    )
    return (
        clean_catalog(catalog)
        .groupBy(upper("article_code").alias("code_key"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("article_code").alias("n_spellings"),
            count_distinct(strip_to_null("article_description")).alias(
                "n_descriptions"
            ),
            count_distinct(strip_to_null("category")).alias("n_categories"),
        )
        .filter("n_rows > 1")
        .withColumn("conflict_type", conflict_type)
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the first row per article code, ordered by its attributes with nulls last."""
    sort_keys = (
        key
        for name in ATTRIBUTES
        for key in (isnull(name).alias(f"no_{name}"), col(name))
    )
    return (
        clean_catalog(catalog)
        .groupBy("article_code")
        .agg(F.min(struct(*sort_keys)).alias("row"))
        .select("article_code", *(f"row.{name}" for name in ATTRIBUTES))
    )


def diff_catalogs(old_catalog: DataFrame, new_catalog: DataFrame) -> DataFrame:
    """Label codes in two deduplicated catalogs as 'added', 'removed', 'changed' or 'unchanged'."""
    old = old_catalog.select("article_code", struct(*ATTRIBUTES).alias("old"))
    new = new_catalog.select("article_code", struct(*ATTRIBUTES).alias("new"))
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") != col("new"), "changed")
        .otherwise("unchanged")
    )
    return old.join(new, "article_code", "full").select(
        "article_code",
        change_type.alias("change_type"),
        *(coalesce("new", "old")[name].alias(name) for name in ATTRIBUTES),
    )


def build_product_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from complete pulls, with one row per product version.

    A version is valid from its first pull until the company's next complete pull without it.
    A product that is removed and later reappears gets a new version even if nothing changed.
    """
    pulls = Pulls(pages, "product")
    pull_window = Window.partitionBy("company_id", "model").orderBy("pull_id")
    complete_pulls = pulls.statuses.filter("status = 'complete'").select(
        *PULL_KEY,
        row_number().over(pull_window).alias("pull_no"),
        lead("pull_id").over(pull_window).alias("next_pull"),
    )
    product_key = ["company_id", "product_id"]
    # Deduplicate to one row per product and pull, which bounds the window partitions below.
    snapshots = (
        pulls.records(complete_pulls)
        .filter("id IS NOT NULL")
        .groupBy(
            "company_id",
            col("id").alias("product_id"),
            "pull_id",
            "pull_no",
            "next_pull",
        )
        .agg(min_by(struct("article_code", *ATTRIBUTES), "position").alias("state"))
    )
    product_window = Window.partitionBy(*product_key).orderBy("pull_no")
    is_same_version = (lag("pull_no").over(product_window) == col("pull_no") - 1) & (
        lag("state").over(product_window) == col("state")
    )
    return (
        snapshots.withColumn("starts", when(is_same_version, 0).otherwise(1))
        .withColumn("version_no", F.sum("starts").over(product_window).cast("int"))
        .select("*", "state.*")
        .groupBy(*product_key, "version_no", "article_code", *ATTRIBUTES)
        .agg(
            F.min("pull_id").alias("valid_from_pull"),
            max_by("next_pull", "pull_id").alias("valid_to_pull"),
        )
    )


def diff_catalog_checks(
    translated_lines: DataFrame, old_codes: DataFrame, new_codes: DataFrame
) -> DataFrame:
    """Return the codes in each batch whose catalog check result changes under a newer catalog."""
    changed_codes = (
        old_codes.withColumn("in_old", lit(True))
        .join(new_codes.withColumn("in_new", lit(True)), "code", "full")
        .filter("in_old IS NULL OR in_new IS NULL")
    )
    # Pre-aggregate to one row per batch and code to avoid hot keys in the join.
    code_counts = translated_lines.groupBy(
        "batch_id", strip("fcl_art_code").alias("code")
    ).agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    return code_counts.join(changed_codes, "code").select(
        "batch_id",
        col("code").alias("article_code"),
        article_check(col("in_old")).alias("old_check"),
        article_check(col("in_new")).alias("new_check"),
        "n_lines",
        "first_line_id",
    )
