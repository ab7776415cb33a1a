"""Write DataFrames of lines to XLSX workbooks in parallel, one or more per batch."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, count, takewhile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.distributed.joins import lookup_join
from quayside.distributed.metrics import materialize_and_count
from quayside.distributed.ordering import BLOCK_BITS, with_row_number
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import deal_out
from quayside.filesystem import is_file, open_for_writing
from quayside.functions.text import quoted
from quayside.layout import LINE_KEY, SUPERSEDED_SHEET
from quayside.sinks.files import group_consecutive_rows
from quayside.sinks.xlsx import Rows, get_value_bytes, write_workbook

# A sheet has 1,048,576 rows, one of which is the header.
MAX_DATA_ROWS = 1_048_575

# An array column that expands to one sheet column per ``name`` and ``value`` pair.
EXTRA_CELLS = "extra_cells"

FORBIDDEN_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

# Bytes that never start the UTF-8 encoding of a forbidden character.
_XML_SAFE_BYTES = bytes({*b"\t\n\r", *range(0x20, 0x100)} - {0xEF})

_WRITE_STATS_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "file_no": pa.int32(),
        "sheet": pa.string(),
        "n_rows": pa.int64(),
        "n_cells": pa.int64(),
        "n_chars": pa.int64(),
        "first_label": pa.string(),
        "last_label": pa.string(),
        "path": pa.string(),
    }
)


@dataclass(frozen=True)
class SheetLayout:
    """The layout of a sheet.

    Attributes:
        headers: Mapping of column name to header, in output order. ``EXTRA_CELLS`` supplies its
            own headers, which must be the same for every row in a file.
        label: The column whose first and last values identify the range of rows in a file.
        name: The sheet name. Defaults to the file name.
    """

    headers: Mapping[str, str]
    label: str
    name: str | None = None


def with_file_no(
    lines: DataFrame, max_rows: int = MAX_DATA_ROWS, outline: DataFrame | None = None
) -> DataFrame:
    """Assign each line to a workbook by adding ``file_no``, from 1 to its batch's ``n_files``.

    Row numbers are computed on the keys alone, and only for batches that need several files.
    Lines are then matched to files by id range, which avoids shuffling full rows.

    Args:
        outline: A DataFrame of the same lines whose keys are cheaper to scan.
    """
    line_keys = (outline or lines).select(*LINE_KEY)
    batch_sizes = line_keys.groupBy("batch_id").count()
    large_batches, n_large = materialize_and_count(
        batch_sizes.where(f"count > {max_rows}")
    )
    if not n_large:
        return lines.withColumns({"file_no": lit(1), "n_files": lit(1)})
    block = shiftright("line_id", BLOCK_BITS).alias("_block")
    large_batch_keys = materialize(
        lookup_join(line_keys, large_batches, ["batch_id"], "inner")
    )
    file_no, n_files = (
        expr(f"int(({n} - 1) DIV {max_rows}) + 1") for n in ("row_no", "count")
    )
    id_ranges = (
        with_row_number(large_batch_keys, ["batch_id"], ["line_id"], "row_no")
        .groupBy("batch_id", block, file_no.alias("file_no"), n_files.alias("n_files"))
        .agg(F.min("line_id").alias("_low"), F.max("line_id").alias("_high"))
    )
    return (
        lookup_join(
            lines.select("*", block), materialize(id_ranges), ["batch_id", "_block"]
        )
        .where("file_no IS NULL OR line_id BETWEEN _low AND _high")
        .fillna({"file_no": 1, "n_files": 1})
        .drop("_block", "_low", "_high")
    )


def write_workbooks(
    sheets: Sequence[tuple[SheetLayout, DataFrame]], folder: str, stem: Column
) -> DataFrame:
    """Lazily write ``<folder>/<stem>_<file_no>.xlsx`` for every batch.

    The files are written when an action runs on the result, which has one row of control totals
    per file and sheet. Each workbook is streamed by a single task, so the sheet row limit also
    bounds a task's work.

    Args:
        sheets: Pairs of layout and DataFrame. Each DataFrame needs ``batch_id``, ``line_id`` and
            ``file_no``. If present, ``n_files`` is stored in each workbook so that readers can
            detect a missing file.
        stem: The file name prefix that identifies a batch; may include subfolders. Sanitize
            values from the data with ``files.path_segment`` first.
    """
    sheet_dfs = (
        df.withColumn("_stem", stem).selectExpr(
            "concat(_stem, '_', file_no) AS name",
            *LINE_KEY,
            "file_no",
            "n_files" if "n_files" in df.columns else "int(NULL) AS n_files",
            f"{sheet_no} AS sheet_no",
            f"string({quoted(sheet.label)}) AS label",
            *(
                name if name == EXTRA_CELLS else f"string({quoted(name)}) AS c{index}"
                for index, name in enumerate(sheet.headers)
            ),
        )
        for sheet_no, (sheet, df) in enumerate(sheets)
    )
    all_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sheet_dfs
    )
    return (
        deal_out(all_rows, "batch_id", "file_no")
        .sortWithinPartitions("batch_id", "file_no", "sheet_no", "line_id")
        .mapInArrow(
            partial(
                _write_partition, folder=folder, layouts=[sheet for sheet, _ in sheets]
            ),
            from_arrow_schema(_WRITE_STATS_SCHEMA),
        )
    )


def blank_stale_workbooks(batches: DataFrame, folder: str) -> None:
    """Overwrite leftover workbooks numbered above a batch's ``n_files`` with empty ones.

    This prevents stale data from being loaded by mistake without deleting any files.

    Args:
        batches: Each batch's ``stem``, as passed to :func:`write_workbooks`, and its ``n_files``.
    """

    def blank_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for stem, n_files in zip(*record_batch.to_pydict().values()):
                paths = (
                    f"{folder}/{stem}_{file_no}.xlsx" for file_no in count(n_files + 1)
                )
                for path in takewhile(is_file, paths):
                    with open_for_writing(path) as stream:
                        write_workbook(stream, [(SUPERSEDED_SHEET, [])])
            yield record_batch

    stems = batches.select("stem", "n_files")
    stems.mapInArrow(blank_partition, stems.schema).write.format("noop").mode(
        "append"
    ).save()


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, layouts: list[SheetLayout]
) -> Iterator[pa.RecordBatch]:
    for name, file_batches in group_consecutive_rows(batches, "name"):
        first_batch = next(file_batches)
        path = f"{folder}/{name}.xlsx"
        [base_stats] = (
            first_batch.select(["batch_id", "file_no"]).slice(0, 1).to_pylist()
        )
        base_stats |= {"path": path, "n_rows": 0, "n_cells": 0, "n_chars": 0}
        sheet_stats = [
            {**base_stats, "sheet": layout.name or name.rpartition("/")[2]}
            for layout in layouts
        ]
        with open_for_writing(path) as stream:
            sheets = _iter_sheets(
                chain([first_batch], file_batches), layouts, sheet_stats
            )
            write_workbook(stream, sheets, first_batch["n_files"][0].as_py())
        yield pa.RecordBatch.from_pylist(sheet_stats, _WRITE_STATS_SCHEMA)


def _iter_sheets(
    batches: Iterator[pa.RecordBatch],
    layouts: list[SheetLayout],
    sheet_stats: list[dict],
) -> Iterator[tuple[str, Iterator[Rows]]]:
    """Yield a file's sheets, including empty ones, updating ``sheet_stats`` as rows are written."""
    groups = group_consecutive_rows(batches, "sheet_no")
    next_sheet_no, group = next(groups)
    for sheet_no, (layout, stats) in enumerate(zip(layouts, sheet_stats)):
        yield stats["sheet"], _iter_row_batches(
            group if sheet_no == next_sheet_no else iter(()), layout, stats
        )
        if sheet_no == next_sheet_no:
            next_sheet_no, group = next(groups, (None, None))


def _iter_row_batches(
    batches: Iterator[pa.RecordBatch], layout: SheetLayout, stats: dict
) -> Iterator[Rows]:
    first_batch = next(batches, None)
    if first_batch is None:
        yield [pa.array([header]) for header in layout.headers.values()]
        return
    headers = _strip_invalid_xml_chars(
        pa.array([header for header, _ in _iter_columns(first_batch, layout)])
    )
    yield [headers.slice(index, 1) for index in range(len(headers))]
    for batch in chain([first_batch], batches):
        columns = [
            _strip_invalid_xml_chars(values)
            for _, values in _iter_columns(batch, layout)
        ]
        labels = _strip_invalid_xml_chars(
            batch["label"].take([0, batch.num_rows - 1])
        ).to_pylist()
        lengths = pc.utf8_length(pa.chunked_array(columns))
        stats["n_rows"] += batch.num_rows
        stats["n_cells"] += pc.sum(pc.greater(lengths, 0), min_count=0).as_py()
        stats["n_chars"] += pc.sum(lengths, min_count=0).as_py()
        stats.setdefault("first_label", labels[0] or None)
        stats["last_label"] = labels[1] or None
        yield columns


def _iter_columns(
    batch: pa.RecordBatch, layout: SheetLayout
) -> Iterator[tuple[str, pa.Array]]:
    """Yield the header and values of each sheet column."""
    for index, (name, header) in enumerate(layout.headers.items()):
        if name != EXTRA_CELLS:
            yield header, batch[f"c{index}"]
            continue
        for position, extra_cell in enumerate(batch[name][0].as_py()):
            yield extra_cell["name"], pc.list_element(batch[name], position).field(
                "value"
            )


def _strip_invalid_xml_chars(text: pa.Array) -> pa.Array:
    unsafe_bytes = bytes(get_value_bytes(text)).translate(None, _XML_SAFE_BYTES)
    return (
        pc.replace_substring_regex(text, FORBIDDEN_IN_XML, "") if unsafe_bytes else text
    )
