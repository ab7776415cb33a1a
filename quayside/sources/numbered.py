"""Read folders of batches split across numbered workbooks, as written by the export."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    shiftrightunsigned,
    try_url_decode,
    when,
    xxhash64,
)

from quayside.distributed.joins import lookup_join
from quayside.distributed.scratch import materialize
from quayside.operators.parts import reconcile_parts, mark_superseded
from quayside.sources.landing import list_files
from quayside.sources.workbooks import (
    validate_workbooks,
    scan_workbooks,
    get_workbook_lines,
)

# Captures stage, batch name and file number. A six-digit suffix is a date tag, kept in the name.
_FILE_NAME_PATTERN = r"(?s)^(A5_EXTRACTION_)?+(.*?)(?:_([0-9]{1,5}))?\.\w+\z"

# Spreadsheet file extensions. Non-XLSX files are matched too and later reported as unreadable.
_WORKBOOK_EXTENSION_PATTERN = r"(?i)\.(xls[xmb]?|ods)\z"

# Prefix of the lock file that a spreadsheet application creates next to an open workbook.
_LOCK_PREFIX = "~$"


@dataclass(frozen=True)
class NumberedWorkbooks:
    """Result of :func:`read_numbered_workbooks`. Each field is materialized or cheap to recompute.

    Attributes:
        batches: ``batch_id`` and ``batch_name``.
        parts: Every workbook and every missing part; see ``operators.parts.reconcile_parts``.
        rows: Data rows of the accepted workbooks, keyed by ``batch_id``, ``file_no``, ``row_no``.
    """

    batches: DataFrame
    parts: DataFrame
    rows: DataFrame


def read_numbered_workbooks(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    required_headers: Sequence[str] = (),
    date_cells: bool = False,
) -> NumberedWorkbooks:
    """Recursively read the workbooks under a folder. Each one is either loaded or reported.

    ``A5_EXTRACTION_<batch>_<number>.xlsx`` identifies its batch regardless of location. Any other
    file name is scoped to its folder, which prefixes the batch name. A numeric batch name is used
    as the batch id, and a file without a number is part 1.

    Args:
        columns, date_cells: See ``scan_workbooks``.
        required_headers: A workbook missing any of these headers is rejected.
    """
    files = materialize(
        mark_superseded(_parse_workbook_paths(list_files(spark, folder)))
    )
    latest_files = files.filter("superseded_by IS NULL")
    scan_input = latest_files.selectExpr("file_id AS batch_id", "path", "size_bytes")
    scan = scan_workbooks(scan_input, columns, date_cells=date_cells)
    rows = get_workbook_lines(scan, required_headers).withColumnsRenamed(
        {"batch_id": "file_id", "line_id": "row_no"}
    )
    file_lookup = files.select("file_id", "batch_id", "file_no")
    return NumberedWorkbooks(
        files.groupBy("batch_id").agg(F.min("batch_name").alias("batch_name")),
        materialize(reconcile_parts(files, validate_workbooks(scan, required_headers))),
        lookup_join(rows, file_lookup, ["file_id"], "inner", ["row_no"]).drop(
            "file_id"
        ),
    )


def _parse_workbook_paths(listing: DataFrame) -> DataFrame:
    file_name = col("file_name")
    stage, stem, file_no = (
        regexp_extract(file_name, _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    stem = array(coalesce(try_url_decode(stem), stem))
    segments = when(stage == "", concat("folders", stem)).otherwise(stem)
    batch_name = array_join(segments, "_")
    name_hash = xxhash64(array_join(segments, "/"))
    workbooks = listing.filter(
        file_name.rlike(_WORKBOOK_EXTENSION_PATTERN)
        & ~file_name.startswith(_LOCK_PREFIX)
    )
    return workbooks.select(
        coalesce(batch_name.try_cast("long"), shiftrightunsigned(name_hash, 1)).alias(
            "batch_id"
        ),
        coalesce(file_no.try_cast("int"), lit(1)).alias("file_no"),
        batch_name.alias("batch_name"),
        "file_id",
        "path",
        "size_bytes",
        "modified_at",
    )
