"""Decode XLSX workbooks in parallel on the executors into a single table of strings."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    concat,
    count,
    isnotnull,
    lit,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.distributed.joins import lookup_join
from quayside.distributed.metrics import materialize_and_count
from quayside.distributed.sizing import repartition_small_input, ensure_size_stats
from quayside.filesystem import open_for_reading
from quayside.functions.text import format_template, replace_null_markers
from quayside.layout import CELLS, headers
from quayside.sources.landing import read_landing, with_content
from quayside.sources.sheet_cells import Cells
from quayside.sources.xlsx import READ_ERRORS, FirstSheet

KEEP_HEADER = "Keep?"
CHECK_HEADER = "Article Code Check"

# The columns that screening prepends, mapped to their headers.
DECISION_HEADERS = {"keep_reasons": KEEP_HEADER, "family": "Family"}
CELL_HEADERS = dict(zip(CELLS, headers(CELLS)))

# The columns of a screened workbook, mapped to their headers.
SCREENED_HEADERS = DECISION_HEADERS | CELL_HEADERS

HEADER_ROW = 1

_SUMMARY_COLUMNS = ("missing_columns", "error", "sheet", "n_parts")

# Data and summary rows from small workbooks are coalesced into batches of about this size.
_ARROW_BATCH_BYTES = 2**18

# Decoding this much workbook data takes a little over a second.
_BYTES_PER_TASK = 4 * 2**20


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the XLSX files in a folder's feed subfolders, using the ``review_workbooks`` schema."""
    files = read_landing(spark, folder).where(col("file_name").endswith(".xlsx"))
    return with_content(files).selectExpr(
        "file_id AS workbook_id", "feed", "file_name", "modified_at", "content"
    )


def scan_workbooks(
    files: DataFrame,
    columns: Mapping[str, str | int] = SCREENED_HEADERS,
    known_headers: Collection[str] | None = None,
    date_cells: bool = False,
) -> DataFrame:
    """Read the first sheet of every workbook in bounded batches and materialize the result.

    Each workbook produces one row per non-empty sheet row, followed by a summary row with its
    ``sheet``, its declared ``n_parts``, and its ``missing_columns`` or the ``error`` that made it
    unreadable. A file that fails partway through produces only its summary row. Split the result
    with :func:`get_workbook_summaries` and :func:`get_workbook_lines`.

    Args:
        files: ``batch_id`` and ``content``. With ``path`` and ``size_bytes`` instead of
            ``content``, files are streamed from storage and never fully loaded into memory.
        columns: Maps each output column to its exact header or its zero-based position.
        known_headers: If given, rows also get ``extra_cells``: the name and value of every column
            whose header is not in this collection, in sheet order.
        date_cells: Convert date-formatted numbers to ``YYYY-MM-DD HH:MM:SS``, using each file's
            own formats and date system, and count them per row in ``n_date_cells``.
    """
    schema = pa.schema(
        {
            "batch_id": pa.int64(),
            "line_id": pa.int64(),
            "missing_columns": pa.list_(pa.string()),
            "error": pa.string(),
            "sheet": pa.string(),
            "n_parts": pa.int32(),
            "is_torn": pa.bool_(),
            "n_date_cells": pa.int32(),
            "extra_cells": pa.list_(
                pa.struct({"name": pa.string(), "value": pa.string()})
            ),
            **dict.fromkeys(columns, pa.string()),
        }
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            _to_record_batch(batch_id, values, schema)
            for batch in batches
            for batch_id, file in _open_files(batch)
            for values in _decode_workbook(file, columns, known_headers, date_cells)
        )

    scan_df = replace_null_markers(
        _repartition_files(files).mapInArrow(
            decode_partition, from_arrow_schema(schema)
        ),
        columns,
    )
    unused_columns = ["extra_cells"] * (known_headers is None) + ["n_date_cells"] * (
        not date_cells
    )
    materialized_df, n_corrupt = materialize_and_count(
        scan_df.drop(*unused_columns), "is_torn"
    )
    return (
        _drop_corrupt_workbook_rows(materialized_df) if n_corrupt else materialized_df
    ).drop("is_torn")


def get_workbook_summaries(scan_df: DataFrame) -> DataFrame:
    """Return one summary row per workbook."""
    return scan_df.where(col("line_id") == HEADER_ROW).select(
        "batch_id", *_SUMMARY_COLUMNS
    )


def validate_workbooks(
    scan_df: DataFrame, required_headers: Sequence[str]
) -> DataFrame:
    """Return each workbook's ``file_id``, ``sheet``, ``n_parts`` and :func:`rejection_reason`."""
    summaries = get_workbook_summaries(scan_df).withColumnRenamed("batch_id", "file_id")
    return summaries.select(
        "file_id", "sheet", "n_parts", rejection_reason(required_headers)
    )


def get_workbook_lines(
    scan_df: DataFrame, required_headers: Sequence[str] = ()
) -> DataFrame:
    """Return the data rows of the workbooks that have all required headers."""
    has_required_headers = size(missing_headers(required_headers)) == 0
    return scan_df.where((col("line_id") > HEADER_ROW) & has_required_headers).drop(
        *_SUMMARY_COLUMNS
    )


def missing_headers(required_headers: Sequence[str]) -> Column:
    """Return the required headers that are missing from a scanned row's workbook."""
    return array_intersect(
        lit(list(required_headers)).cast("array<string>"), "missing_columns"
    )


def rejection_reason(required_headers: Sequence[str]) -> Column:
    """Return the ``reason`` a summary row's workbook is rejected, or null if it is valid."""
    missing = array_join(missing_headers(required_headers), ", ")
    return (
        when(isnotnull("error"), format_template("unreadable: {error}"))
        .when(missing != "", concat(lit("missing columns: "), missing))
        .alias("reason")
    )


def _drop_corrupt_workbook_rows(scan_df: DataFrame) -> DataFrame:
    """Drop the data rows of workbooks that failed partway through, keeping their summary rows."""
    corrupt_df = scan_df.where("is_torn")
    remaining_df = lookup_join(
        scan_df,
        ensure_size_stats(corrupt_df.select("batch_id")),
        ["batch_id"],
        "left_anti",
    )
    return remaining_df.unionByName(corrupt_df)


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files across tasks. For path-only input, scale the partition count by size."""
    if "content" in files.columns:
        return repartition_small_input(files.select("batch_id", "content"))
    n_files, n_bytes = files.agg(count("*"), F.sum("size_bytes")).first()
    n_partitions = min((n_bytes or 0) // _BYTES_PER_TASK, 2 * n_files)
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.select("batch_id", "path").repartition(
        max(n_partitions, parallelism), "path"
    )


def _open_files(files: pa.RecordBatch) -> Iterator[tuple[int, bytes | BinaryIO]]:
    for index, batch_id in enumerate(files["batch_id"].to_pylist()):
        if "content" in files.schema.names:
            yield batch_id, files["content"][index].as_py() or b""
        else:
            with open_for_reading(files["path"][index].as_py()) as file:
                yield batch_id, file


def _decode_workbook(
    file: bytes | BinaryIO,
    columns: Mapping[str, str | int],
    known_headers: Collection[str] | None,
    date_cells: bool,
) -> Iterator[dict]:
    """Yield blocks of data rows, then the summary, since corruption may only surface at the end."""
    selectors = list(columns.values())
    positions = [
        selector if isinstance(selector, int) else None for selector in selectors
    ]
    missing = [selector for selector in selectors if isinstance(selector, str)]
    extra_columns = []
    summary = {"line_id": pa.array([HEADER_ROW]), "is_torn": False}
    has_emitted_rows = False
    try:
        sheet = FirstSheet(file)
        summary |= {"sheet": sheet.name, "n_parts": sheet.n_parts}
        for rows in _split_header_rows(sheet.blocks(date_cells)):
            if rows.row_nos[0] == HEADER_ROW:
                header_cells = sorted(zip(rows.column.tolist(), rows.text.to_pylist()))
                header_indices = {text: index for index, text in reversed(header_cells)}
                positions = [
                    header_indices.get(selector, default)
                    for selector, default in zip(selectors, positions)
                ]
                missing = [name for name in missing if name not in header_indices]
                if known_headers is not None:
                    extra_columns = [
                        cell for cell in header_cells if cell[1] not in known_headers
                    ]
                continue
            n_dates = np.bincount(rows.row[rows.is_date], minlength=len(rows.row_nos))
            yield {
                "line_id": pa.array(rows.row_nos),
                "missing_columns": missing,
                "is_torn": False,
                "n_date_cells": pa.array(n_dates, pa.int32()),
                "extra_cells": (
                    _build_extra_cells(rows, extra_columns) if extra_columns else []
                ),
                **dict(zip(columns, map(rows.in_column, positions))),
            }
            has_emitted_rows = True
    except READ_ERRORS as error:
        summary |= {
            "error": f"{type(error).__name__}: {error}",
            "is_torn": has_emitted_rows,
        }
    yield summary | {"missing_columns": missing}


def _split_header_rows(blocks: Iterator[Cells]) -> Iterator[Cells]:
    """Drop empty rows and split each header row into its own block."""
    for block in map(Cells.without_empty_rows, blocks):
        header_indices = np.flatnonzero(block.row_nos == HEADER_ROW)
        bounds = sorted({0, *header_indices, *(header_indices + 1), len(block.row_nos)})
        yield from map(block.between, bounds, bounds[1:])


def _build_extra_cells(rows: Cells, extra_columns: list[tuple[int, str]]) -> pa.Array:
    """Build each row's list of (name, value) structs for the extra columns."""
    n_rows, (positions, names) = len(rows.row_nos), zip(*extra_columns)
    row, column = np.divmod(np.arange(n_rows * len(extra_columns)), len(extra_columns))
    values = pa.concat_arrays(list(map(rows.in_column, positions))).take(
        column * n_rows + row
    )
    pairs = pa.StructArray.from_arrays(
        [pa.array(names).take(column), values], ["name", "value"]
    )
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * len(extra_columns), pairs)


def _to_record_batch(batch_id: int, values: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns. Scalars repeat for every row; missing columns are null."""
    values, n_rows = values | {"batch_id": batch_id}, len(values["line_id"])
    arrays = [
        (
            value
            if isinstance(value, pa.Array)
            else pa.repeat(pa.scalar(value, dtype), n_rows)
        )
        for value, dtype in zip(map(values.get, schema.names), schema.types)
    ]
    return pa.record_batch(arrays, schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= _ARROW_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
