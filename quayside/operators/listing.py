"""Derive the state of each feed's runs from a listing of stored files."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from quayside.functions.tags import date_tag, is_extract_name, name_date, utc_date
from quayside.operators.deliveries import with_tags
from quayside.settings import DEFAULTS, Settings

# Stage files are named ``<stage>_<extract name>`` with the stage's extension.
STAGE_EXTENSIONS = {
    "A1": ".csv",  # conformed extract
    "A2": ".txt",  # text copy of A1
    "A3": ".xlsx",  # workbook copy of A1
    "A4": ".xlsx",  # screened lines
    "A5": ".xlsx",  # accepted lines
    "A5B": ".xlsx",  # excluded lines
    "A6": ".xlsx",  # import rows
    "A3_META": ".json",
    "A5_META": ".json",
    "A6_META": ".json",
}

# Maps a manifest's stage to the batch outcome.
MANIFEST_OUTCOMES = {
    "A3_META": "empty_extract",
    "A5_META": "nothing_to_import",
    "A6_META": "completed",
}

# Lookup files rebuilt by the master data refresh.
REFRESHED_LISTS = ("articles.xlsx", "location.xlsx")


def file_stage(settings: Settings = DEFAULTS) -> Column:
    """Derive the stage from ``file_name``: 'source' for an extract, null if unrecognized."""
    file_name = col("file_name")
    stage = when(is_extract_name(file_name, settings), "source")
    for label, extension in STAGE_EXTENSIONS.items():
        matches = file_name.startswith(
            f"{label}_{settings.file_prefix}"
        ) & file_name.endswith(extension)
        stage = stage.when(matches, label)
    return stage


def is_manifest() -> Column:
    """Return whether a cataloged file is a manifest, regardless of outcome."""
    return col("stage").isin(*MANIFEST_OUTCOMES)


def catalog_files(listing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each file's stage, tags and date, and flag files outside their week's folder."""
    return with_tags(listing).withColumns(
        {
            "stage": file_stage(settings),
            "name_date": name_date("file_name"),
            "misfiled": expr(
                "week_tag IS NOT NULL AND folder IS DISTINCT FROM week_tag"
            ),
        }
    )


def latest_downloads(listing: DataFrame) -> DataFrame:
    """Return each feed's latest download, ordered by date tag as a string, then ``entry_id``."""
    tagged = listing.withColumn("date_tag", date_tag("file_name"))
    candidate = when(
        expr("area = 'downloads' AND date_tag IS NOT NULL"),
        struct("date_tag", "entry_id", "folder", "file_name"),
    )
    return (
        tagged.groupBy("feed")
        .agg(F.max(candidate).alias("last"), count(candidate).alias("n_tagged"))
        .select(
            "feed",
            "last.entry_id",
            "last.folder",
            "last.file_name",
            "last.date_tag",
            "n_tagged",
        )
    )


def latest_artifacts(catalog: DataFrame) -> DataFrame:
    """Return the latest file per feed and input kind, from the latest week folder that has one.

    Top-level files are leftovers, used only as a fallback when no folder contains that kind.
    """
    kind = when(
        expr("area = 'work' AND stage IN ('A3', 'A4', 'A5')"), col("stage")
    ).when((col("area") == "output") & is_manifest(), "manifest")
    inputs = catalog.withColumn("kind", kind).filter(
        "kind IS NOT NULL AND (folder IS NULL OR NOT contains(folder, '/'))"
    )
    # Aggregate twice because recency sorts descending and the file name tiebreaker ascending.
    recency_cols = ["folder_modified_at", "folder", "modified_at"]
    candidates = inputs.groupBy("feed", "kind", *recency_cols).agg(
        F.min(struct("file_name", "entry_id")).alias("file"),
        count_if(isnull("folder")).alias("n_flat"),
    )
    latest = candidates.groupBy("feed", "kind").agg(
        F.max(struct(isnotnull("folder"), *recency_cols, "file")).alias("best"),
        F.sum("n_flat").alias("n_flat"),
    )
    return latest.selectExpr(
        "feed",
        "kind",
        "best.file.entry_id",
        "best.folder",
        "best.file.file_name",
        "IF(best.folder IS NULL, 0, n_flat) AS n_flat_ignored",
    )


def restart_points(catalog: DataFrame) -> DataFrame:
    """Return the step to resume from, or the final outcome, for each feed and date tag.

    Zero-byte files are incomplete writes and are ignored.
    """

    def has_stage(stage: str) -> Column:
        return bool_or(col("stage") == stage)

    next_step = (
        when(bool_or(is_manifest()), "done")
        .when(has_stage("A5") & has_stage("A5B"), "export")
        .when(has_stage("A4"), "validate")
        .when(has_stage("A3"), "screen")
        .when(has_stage("source"), "ingest")
        .otherwise("fetch")
    )
    latest_manifest = F.max(
        when(is_manifest(), struct("modified_at", "entry_id", "stage"))
    )
    return (
        catalog.filter("size_bytes <> 0 AND stage IS NOT NULL AND date_tag IS NOT NULL")
        .groupBy("feed", "date_tag")
        .agg(
            count("*").alias("n_files"),
            F.max("modified_at").alias("last_modified_at"),
            next_step.alias("next_step"),
            latest_manifest["stage"].alias("outcome"),
        )
        .replace(MANIFEST_OUTCOMES, subset=["outcome"])
    )


def list_staleness(listing: DataFrame, today: date) -> DataFrame:
    """Return the update time and age of each feed's oldest lookup file, and flag missing files."""
    in_templates_root = expr("area = 'templates' AND folder IS NULL")
    modified_times = [
        F.max(when(in_templates_root & (col("file_name") == name), col("modified_at")))
        for name in REFRESHED_LISTS
    ]
    return (
        listing.groupBy("feed")
        .agg(
            least(*modified_times).alias("last_updated"),
            greatest(*map(isnull, modified_times)).alias("any_missing"),
        )
        .withColumn("age_days", datediff(lit(today), utc_date("last_updated")))
    )
