"""Export tables as XLSX workbooks: import rows for the register, all other tables for users.

Users open these files directly, bypassing the store, so each batch has a fixed folder. A rerun
overwrites each of the batch's workbooks atomically and blanks any stale ones.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    nullif,
    regexp_replace,
)

from quayside.distributed.joins import lookup_join
from quayside.distributed.ordering import with_row_number
from quayside.distributed.scratch import run_concurrently
from quayside.distributed.sizing import ensure_size_stats
from quayside.filesystem import FileSystem
from quayside.layout import LINE_KEY
from quayside.operators.checks import ISSUES
from quayside.operators.template import IMPORT_HEADERS
from quayside.sinks.extracts import SOURCE_HEADER
from quayside.sinks.files import path_segment
from quayside.sinks.store import Draft, Store
from quayside.sinks.workbooks import (
    EXTRA_CELLS,
    FORBIDDEN_IN_XML,
    MAX_DATA_ROWS,
    SheetLayout,
    blank_stale_workbooks,
    with_file_no,
    write_workbooks,
)
from quayside.sources.lists import CATALOG_HEADERS
from quayside.sources.workbooks import (
    CELL_HEADERS,
    CHECK_HEADER,
    HEADER_ROW,
    SCREENED_HEADERS,
)

# File name prefix for each stage table.
STAGE_NUMBERS = {
    "ingested": "A3",
    "screened": "A4",
    "accepted": "A5",
    "excluded": "A5B",
    "import": "A6",
}

# Columns that import rows need, in addition to the template's, to report flagged rows.
FLAG_COLUMNS = ("severity", *(f"is_{issue}" for issue in ISSUES))

# Columns placed last in a stage's sheet, if present in its table.
_TRAILING_HEADERS = {
    EXTRA_CELLS: "",
    "file_name": SOURCE_HEADER,
    "article_check": CHECK_HEADER,
}

# Internal columns added by jobs. They are not source data, so they are omitted from all sheets.
_METADATA_COLUMNS = (
    *LINE_KEY,
    "feed",
    "date_tag",
    "week_tag",
    "mission_prefix",
    "substituted",
)

_TRANSIT_HEADERS = {"location_path": "Location Path", "full_name": "Full Location Name"}
_LOCATION_HEADERS = {
    "location_id": "ID",
    "location_name": "Name",
    "location_path": "Complete Name",
    "location_usage": "Usage",
}
_DEPLOYED_HEADERS = {
    "location_path": "Location",
    "location_type": "Type",
    "mission_code": "Mission Code",
}


def stage_sheet(stage: str, lines: DataFrame) -> SheetLayout:
    """Return the register's template for the import stage, or a layout of all data columns."""
    if stage == "import":
        # The register requires this exact sheet name.
        return SheetLayout(IMPORT_HEADERS, "serial_number", "Sheet1")
    leading = CELL_HEADERS if stage == "ingested" else SCREENED_HEADERS
    known_columns = {*leading, *_TRAILING_HEADERS, *_METADATA_COLUMNS}
    extra = {name: name for name in lines.columns if name not in known_columns}
    trailing = {
        name: header
        for name, header in _TRAILING_HEADERS.items()
        if name in lines.columns
    }
    return SheetLayout(leading | extra | trailing, "pcl_no_serie_lot")


def workbook_folder(store: Store, stage: str) -> Column:
    """Return a column expression for each batch's workbook folder at the given stage."""
    return concat_ws(
        "/", lit(_stage_root(store, stage)), *map(_folder_segment, store.batch_key)
    )


def write_stage_workbooks(
    draft: Draft,
    stage: str,
    lines: DataFrame,
    batches: DataFrame,
    max_rows: int = MAX_DATA_ROWS,
    sheet: SheetLayout | None = None,
    outline: DataFrame | None = None,
) -> None:
    """Overwrite a stage's workbooks and record them in the ``<stage>_workbooks`` table.

    If import rows include :data:`FLAG_COLUMNS`, those that are not clean are also written to
    ``flagged_rows`` with their workbook ``path`` and ``sheet_row``.

    Args:
        batches: All batches to overwrite, including empty ones, identified by the store's batch
            key. Files are named after ``batch_name`` if present, otherwise ``batch_id``.
        outline: A cheaper-to-read table of the same lines, used for row numbering. Flagged rows
            also come from it, so it needs the flags, code and serial; ``lines`` can omit the flags.
    """
    store = draft.store
    folder = _stage_root(draft.store, stage)
    name_col = "batch_name" if "batch_name" in batches.columns else "batch_id"
    base_name = concat(
        lit(f"{STAGE_NUMBERS[stage]}_EXTRACTION_"), _folder_segment(name_col)
    )
    stem = concat_ws("/", *map(_folder_segment, store.batch_key), base_name)
    stems = batches.select("batch_id", stem.alias("_stem"))

    def with_stem(rows: DataFrame) -> DataFrame:
        if {name_col, *store.batch_key} == {"batch_id"}:
            return rows.withColumn("_stem", stem)
        return lookup_join(rows, ensure_size_stats(stems), ["batch_id"], "inner")

    def write_files() -> None:
        numbered = with_file_no(lines, max_rows, outline)
        sheets = [(sheet or stage_sheet(stage, lines), with_stem(numbered))]
        files = write_workbooks(sheets, folder, col("_stem"))
        renames = {"first_label": "first_serial", "last_label": "last_serial"}
        draft.write_details(
            f"{stage}_workbooks", files.withColumnsRenamed(renames), ["file_no"]
        )

    def write_flagged_rows() -> None:
        path = format_string("%s/%s_%d.xlsx", lit(folder), "_stem", "file_no")
        rows = with_stem(_flagged_rows(outline or lines, max_rows)).withColumn(
            "path", path
        )
        draft.write_details("flagged_rows", rows.drop("_stem"))

    is_rerun = FileSystem(store.spark, folder).exists(folder)
    has_flags = stage == "import" and "severity" in (outline or lines).columns
    run_concurrently(store.spark, write_files, *[write_flagged_rows] * has_flags)
    if is_rerun:
        _void_stale_workbooks(stems, draft.read(f"{stage}_workbooks"), folder)


def deliver_workbooks(
    store: Store,
    batches: DataFrame,
    stages: Mapping[str, DataFrame],
    max_rows: int = MAX_DATA_ROWS,
    outlines: Mapping[str, DataFrame] | None = None,
) -> None:
    """Overwrite all workbooks of ``batches`` with the contents of the given stage tables.

    Args:
        outlines: Optional ``outline`` per stage, passed to :func:`write_stage_workbooks`.
    """
    with store.publish() as draft:
        write_stage = partial(
            write_stage_workbooks, draft, batches=batches, max_rows=max_rows
        )
        run_concurrently(
            store.spark,
            partial(draft.replace_batches, batches),
            *(
                partial(write_stage, stage, lines, outline=(outlines or {}).get(stage))
                for stage, lines in stages.items()
            ),
        )


def deliver_master_data(
    article_store: Store,
    location_store: Store,
    store: Store,
    max_rows: int = MAX_DATA_ROWS,
) -> None:
    """Write each company's refreshed lists as workbooks and record their sheets in ``workbooks``.

    The transit locations are the first sheet, so that ``sources.lists`` can read both files back.
    """

    def to_sheet_rows(records: DataFrame) -> DataFrame:
        file_no = f"int((position - 1) DIV {max_rows}) + 1 AS file_no"
        return records.selectExpr(
            "*", "company_id AS batch_id", "position AS line_id", file_no
        )

    def build_location_sheet(
        name: str, headers: Mapping[str, str], table: str
    ) -> tuple[SheetLayout, DataFrame]:
        records = location_store.read(table).withColumn(
            "full_name", col("location_path")
        )
        return SheetLayout(headers, "location_path", name), to_sheet_rows(records)

    catalog_sheet = SheetLayout(CATALOG_HEADERS, "article_code", "Articles")
    workbooks = {
        "articles": [(catalog_sheet, to_sheet_rows(article_store.read("catalog")))],
        "location": [
            build_location_sheet(
                "Transit In Locations", _TRANSIT_HEADERS, "transit_in"
            ),
            build_location_sheet("All Locations", _LOCATION_HEADERS, "all"),
            build_location_sheet("Deployed Locations", _DEPLOYED_HEADERS, "deployed"),
        ],
    }
    folder = f"{store.root}/xlsx"
    stems = {name: concat(lit(f"{name}_"), "batch_id") for name in workbooks}
    with store.publish() as draft:
        catalogs, location_lists = (
            write_workbooks(sheets, folder, stems[name])
            for name, sheets in workbooks.items()
        )
        all_sheets = catalogs.unionByName(location_lists).withColumnRenamed(
            "batch_id", "company_id"
        )
        draft.replace_table("workbooks", all_sheets)
        if store.has_table("workbooks"):
            previous = (
                store.read("workbooks").selectExpr("company_id AS batch_id").distinct()
            )
            written = draft.read("workbooks").withColumnRenamed(
                "company_id", "batch_id"
            )
            for name, [(first_sheet, _), *_] in workbooks.items():
                current = written.filter(col("sheet") == first_sheet.name)
                _void_stale_workbooks(
                    previous.withColumn("_stem", stems[name]), current, folder
                )


def _stage_root(store: Store, stage: str) -> str:
    return f"{store.root}/{stage}_xlsx"


def _folder_segment(name: str) -> Column:
    return col(name).cast("string") if name == "batch_id" else path_segment(name)


def _void_stale_workbooks(stems: DataFrame, written: DataFrame, folder: str) -> None:
    file_counts = written.groupBy("batch_id").agg(F.max("file_no").alias("n_files"))
    batches = stems.join(file_counts, "batch_id", "left").fillna({"n_files": 0})
    blank_stale_workbooks(batches.withColumnRenamed("_stem", "stem"), folder)


def _flagged_rows(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return flagged import rows with their workbook position, and code and serial as written."""
    sanitized_columns = (
        nullif(regexp_replace(name, FORBIDDEN_IN_XML, ""), lit("")).alias(name)
        for name in ("article_code", "serial_number")
    )
    projected = rows.select(*LINE_KEY, *FLAG_COLUMNS, "article_code", "serial_number")
    return (
        with_row_number(projected, ["batch_id"], ["line_id"], "place")
        .filter("severity <> 'clean'")
        .select(
            *LINE_KEY,
            expr(f"int((place - 1) DIV {max_rows}) + 1 AS file_no"),
            expr(f"(place - 1) % {max_rows} + {HEADER_ROW + 1} AS sheet_row"),
            *FLAG_COLUMNS,
            *sanitized_columns,
        )
    )
