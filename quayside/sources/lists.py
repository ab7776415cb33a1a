"""Read manually maintained reference lists from their source files.

Each reader returns the schema of the corresponding table. A list too large for one workbook is
stored as a folder of workbooks whose names end in ``_1.xlsx``, ``_2.xlsx`` and so on.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    regexp_extract,
)

from quayside.layout import SUPERSEDED_SHEET, MissingColumnsError
from quayside.sources.workbooks import (
    missing_headers,
    scan_workbooks,
    get_workbook_summaries,
    get_workbook_lines,
)

CATALOG_HEADERS = {
    "article_code": "Article Code",
    "article_description": "Article Description",
    "source_type": "Source",
    "category": "Category",
}
SUBSTITUTION_HEADERS = {"article": "Article", "article_compose": "ArticleCompose"}

_ROWS_PER_SHEET = 2**20


def read_allowlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with one allowed mission prefix per line."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the register's article catalog workbook. Only the article code column is required."""
    return _read_sheet(spark, path, CATALOG_HEADERS, ["Article Code"]).drop("row_no")


def read_substitutions(spark: SparkSession, path: str) -> DataFrame:
    """Read a workbook that maps supplier article codes to register article codes."""
    return _read_sheet(
        spark, path, SUBSTITUTION_HEADERS, list(SUBSTITUTION_HEADERS.values())
    )


def read_location_list(spark: SparkSession, path: str) -> DataFrame:
    """Read transit location paths from a workbook's first column, regardless of its header."""
    return _read_sheet(spark, path, {"location_path": 0}, [])


# Reference list readers, keyed by table name.
LIST_READERS = {
    "article_catalog": read_catalog,
    "article_substitutions": read_substitutions,
    "location_list": read_location_list,
    "mission_allowlist": read_allowlist,
}


def _read_sheet(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str | int],
    required_headers: Sequence[str],
) -> DataFrame:
    """Read and validate a list's workbooks. Fail fast: a bad list would misclassify every line."""
    path_part_no = regexp_extract("path", r"_([0-9]{1,5})\.xlsx$", 1).try_cast("long")
    files = spark.read.format("binaryFile").load(path)
    files = files.withColumn("batch_id", coalesce(path_part_no, lit(1)))
    scan = scan_workbooks(files, columns)
    summaries = get_workbook_summaries(scan).filter(
        ~col("sheet").eqNullSafe(SUPERSEDED_SHEET)
    )
    # Part numbers have at most five digits, which bounds the set collected to the driver.
    n_files, part_numbers, n_expected, error, missing_columns = summaries.agg(
        count("*"),
        collect_set("batch_id"),
        F.max("n_parts"),
        F.max("error"),
        F.max(missing_headers(required_headers)),
    ).first()
    if error or not n_files:
        raise ValueError(f"{path} is not a readable workbook")
    if n_files > len(part_numbers):
        part_paths = files.groupBy("batch_id").agg(
            F.min("path").alias("a"), F.max("path").alias("b")
        )
        part_no, path_a, path_b = part_paths.filter("a <> b").first()
        raise ValueError(
            f"{path_a} and {path_b} are both part {part_no} of a list; number them in order"
        )
    if missing_parts := sorted(
        set(range(1, (n_expected or 0) + 1)).difference(part_numbers)
    ):
        raise ValueError(
            f"{path}: part {missing_parts[0]} of the list's {n_expected} workbooks is absent"
        )
    if missing_columns:
        raise MissingColumnsError(
            f"{path}: missing required column(s) {', '.join(missing_columns)}"
        )
    row_no = expr(f"(batch_id - 1) * {_ROWS_PER_SHEET} + line_id AS row_no")
    return get_workbook_lines(scan).select(row_no, *columns)
