"""Builders for small test inputs: shipment lines, lists, extracts, workbooks and data folders."""

import csv
import io
import json
import zipfile
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.layout import CELLS, headers
from quayside.sources.tables import SCHEMAS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

_ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


BANGUI_LOCATION = "ORG/CAR/CF101-Bangui-Coordination/VL_Transit_IN"
ABUJA_LOCATION = "ORG/NGA/NG111-Abuja coordination/VL_Transit_IN"

# Reference lists in which missions CF, NG and SS are deployed; SS has no location.
DEFAULT_LISTS = {
    "mission_allowlist": [(1, "CF"), (2, "NG"), (3, "SS")],
    "article_catalog": [("ELAP001",), ("PGEN002",), ("KHID003",)],
    "article_substitutions": [(1, "HIDE003", "KHID003")],
    "location_list": [(1, BANGUI_LOCATION), (2, ABUJA_LOCATION)],
}


def make_january_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2027, 1, day, hour, tzinfo=UTC)


def make_delivery(
    batch_id: int, date_tag: str = "270104", feed: str = "N", day: int = 4
) -> tuple:
    """Build an ``extract_batches`` row, or the leading fields of an ``inbox_files`` row."""
    return (
        batch_id,
        feed,
        f"EXTRACTION_{feed}_{date_tag}.csv",
        make_january_timestamp(day),
    )


def make_page(
    page_id: int, pull_id: int, records: list[dict], model="product", length=None
) -> tuple:
    """Build an ``erp_pages`` row for company 1; the pull is partial if ``length > len(records)``."""
    body = json.dumps(
        {"result": {"length": length or len(records), "records": records}}
    )
    return page_id, 1, model, pull_id, 0, make_january_timestamp(1), body


def make_line(
    article="ELAP001", serial="S1", customer="ES001MES", mission="CF160MES", **cells
) -> dict:
    """Build the cells of a shipment line that is accepted and clean by default."""
    base_cells = {
        "fcl_art_code": article,
        "pcl_no_serie_lot": serial,
        "fct_cli_code_fac": customer,
        "pct_cli_code_liv": mission,
    }
    return {**base_cells, **cells}


def make_batch(
    batch_id: int, lines: list[dict], first_id: int | None = None
) -> list[dict]:
    start = batch_id * 100 + 1 if first_id is None else first_id
    return [
        {"line_id": n, "batch_id": batch_id, **cells}
        for n, cells in enumerate(lines, start)
    ]


def make_arrow_table(name: str, rows: list[dict | tuple]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: list[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: list[dict | tuple]) -> str:
    """Append a Parquet file to each given table and initialize other missing tables as empty."""
    for name in SCHEMAS:
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_no = len(list(table_dir.iterdir()))
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                table_dir / f"{part_no}.parquet",
            )
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_extract(lines: list[dict], cells=CELLS) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";")
    writer.writerows(
        [headers(cells), *([row.get(cell) for cell in cells] for row in lines)]
    )
    return buffer.getvalue().encode("latin-1")


def make_xlsx_package(
    sheet_data: str,
    shared_strings: str | None = None,
    sheet_path: str = "worksheets/sheet1.xml",
    styles: str | None = None,
    properties: str = "",
) -> bytes:
    """Build an XLSX file from raw row XML, with a second sheet that readers must ignore."""

    def render_rels(*entries: tuple[str, str, str]) -> str:
        items = (
            f'<Relationship Id="{i}" Type="{RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
            for i, k, t in entries
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(items)}</Relationships>'

    def render_sheet(rows: str) -> str:
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    relationships = [
        ("rId1", "worksheet", "worksheets/notes.xml"),
        ("rId7", "worksheet", sheet_path),
    ]
    parts = {
        "_rels/.rels": render_rels(("rId1", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>'
            '<sheet name="Lines" sheetId="9" r:id="rId7"/>'
            '<sheet name="Notes" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/worksheets/notes.xml": render_sheet(
            '<row r="2"><c r="A2"><v>99</v></c></row>'
        ),
        sheet_path[1:] if sheet_path[0] == "/" else f"xl/{sheet_path}": render_sheet(
            sheet_data
        ),
    }
    if shared_strings is not None:
        relationships.append(("rId2", "sharedStrings", "sharedStrings.xml"))
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
    if styles is not None:
        relationships.append(("rId3", "styles", "styles.xml"))
        parts["xl/styles.xml"] = (
            f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>'
        )
    parts["xl/_rels/workbook.xml.rels"] = render_rels(*relationships)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook(rows: list[list[str | None]]) -> bytes:
    """Build an XLSX file of text cells, with the first row as the header."""

    def render_cell(column: int, row_no: int, text: str) -> str:
        value = f'<t xml:space="preserve">{escape(text, {chr(13): "&#13;"})}</t>'
        return f'<c r="{chr(65 + column)}{row_no}" t="inlineStr"><is>{value}</is></c>'

    def render_row(row_no: int, texts: list[str | None]) -> str:
        cells = (
            render_cell(n, row_no, text)
            for n, text in enumerate(texts)
            if text is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return make_xlsx_package(
        "".join(render_row(row_no, texts) for row_no, texts in enumerate(rows, 1))
    )


def make_screened_workbook(lines: list[dict], cells=CELLS) -> bytes:
    rows = (
        [row.get("keep"), None, *(row.get(cell) for cell in cells)] for row in lines
    )
    return workbook([["Keep?", "Family", *headers(cells)], *rows])
