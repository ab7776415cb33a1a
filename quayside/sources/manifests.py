"""Read run manifests: the JSON batch summaries that an import produces for reporting."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    create_map,
    lit,
    map_keys,
    regexp_extract,
    when,
)

from quayside.distributed.joins import lookup_join
from quayside.distributed.ordering import with_row_number
from quayside.distributed.scratch import materialize
from quayside.functions.documents import as_integer, as_string, get_field, with_document
from quayside.sources.landing import read_landing, with_content

# Required manifest keys for each outcome. A completed batch's manifest omits the outcome.
REQUIRED_KEYS = {
    "empty_extract": ("week_tag", "date_tag", "a3_path"),
    "nothing_to_import": (
        "week_tag",
        "date_tag",
        "output_dir",
        "total_rows",
        "a5b_path",
        "a4_path",
    ),
    "completed": (
        "week_tag",
        "date_tag",
        "output_dir",
        "total_rows",
        "n_clean",
        "n_review",
        "n_missing_location",
        "n_duplicate",
        "review_rows_summary",
        "missing_location_summary",
        "duplicate_summary",
        "a6_path",
    ),
}

# The manifest key that lists the affected lines for each issue type.
ISSUE_KEYS = {
    "review": "review_rows_summary",
    "missing_location": "missing_location_summary",
    "duplicate": "duplicate_summary",
}

_STORED_ISSUES_SCHEMA = (
    "batch_id long, line_id long, issue string, message string, version string"
)

# An ``issues_path`` is a table's base path, a version partition and optional batch subfolders.
_ISSUES_PATH_PATTERN = r"(?s)^(.*)/version=([^/]+)"

_TEXT_KEYS = ("week_tag", "date_tag")
_COUNT_KEYS = ("total_rows", "n_clean", "n_review", "n_missing_location", "n_duplicate")


def read_manifest_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files in the feed subfolders, one row each, as ``run_manifests``."""
    files = read_landing(spark, folder).filter(col("file_name").endswith(".json"))
    return with_content(files).selectExpr(
        "file_id AS manifest_id",
        "feed",
        "file_name",
        "modified_at",
        "string(content) AS body",
    )


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Add each manifest's ``status``, ``outcome``, ``missing_keys``, tags and counts.

    The status is 'unreadable' if the body is not a JSON object, 'incomplete' if it lacks a key
    required for its outcome, and 'valid' otherwise. A key with a null value counts as present;
    values of the wrong type are read as null. The parsed body is kept in ``document``.
    """
    document = col("document")
    raw_outcome = as_string(get_field(document, "outcome"))
    outcome = when(raw_outcome.isin(*REQUIRED_KEYS), raw_outcome).when(
        document.isNotNull(), "completed"
    )
    required_keys = create_map(
        *(
            lit(item)
            for name, keys in REQUIRED_KEYS.items()
            for item in (name, list(keys))
        )
    )
    present_keys = map_keys(document.try_cast("map<string, variant>"))
    missing_keys = array_join(
        array_except(required_keys[col("outcome")], present_keys), ","
    )
    status = (
        when(document.isNull(), "unreadable")
        .when(col("missing_keys") == "", "valid")
        .otherwise("incomplete")
    )
    return (
        with_document(manifests, "body")
        .withColumn("outcome", outcome)
        .withColumn("missing_keys", missing_keys)
        .withColumns(
            {
                "status": status,
                **{key: as_string(get_field(document, key)) for key in _TEXT_KEYS},
                **{key: as_integer(get_field(document, key)) for key in _COUNT_KEYS},
            }
        )
    )


def read_stored_issues(manifests: DataFrame) -> DataFrame:
    """Read all issues for each parsed manifest's batch from its ``issues_path``.

    Each issues table is scanned once, however many manifests reference it.

    Returns:
        ``manifest_id``, ``issue``, ``issue_no`` (1-based, in file order), ``line_id``, ``message``.
    """
    spark = manifests.sparkSession
    path = as_string(get_field("document", "issues_path"))
    issue_refs = materialize(
        manifests.filter(
            col("body").contains("issues_path") & path.rlike(_ISSUES_PATH_PATTERN)
        ).select(
            "manifest_id",
            as_integer(get_field("document", "batch_id")).alias("batch_id"),
            regexp_extract(path, _ISSUES_PATH_PATTERN, 1).alias("table"),
            regexp_extract(path, _ISSUES_PATH_PATTERN, 2).alias("version"),
        )
    )
    scans = (
        spark.read.schema(_STORED_ISSUES_SCHEMA)
        .option("basePath", table_path)
        .parquet(*(f"{table_path}/version={version}" for version in versions))
        for table_path, versions in issue_refs.groupBy("table")
        .agg(collect_set("version"))
        .collect()
    )
    issues = reduce(
        DataFrame.unionByName, scans, spark.read.schema(_STORED_ISSUES_SCHEMA).parquet()
    )
    matched_issues = lookup_join(issues, issue_refs, ["version", "batch_id"], "inner")
    numbered_issues = with_row_number(
        matched_issues, ["manifest_id", "issue"], ["line_id"], "issue_no"
    )
    return numbered_issues.select(
        "manifest_id", "issue", "issue_no", "line_id", "message"
    )
