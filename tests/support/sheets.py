"""A minimal, independent XLSX reader to catch bugs shared by the library's reader and writer."""

import io
import re
import zipfile
from xml.dom import minidom

Cells = dict[str, str]


def read_sheets(content: bytes) -> dict[str, dict[int, Cells]]:
    """Read all sheets in order as ``{sheet name: {row number: {column letters: value}}}``."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        parts = {
            name: minidom.parseString(package.read(name)) for name in package.namelist()
        }

    def find_all(node, tag: str) -> list:
        return node.getElementsByTagNameNS("*", tag) if node else []

    def read_text(node, tag: str = "t") -> str:
        text = "".join(
            part.data for element in find_all(node, tag) for part in element.childNodes
        )
        return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)

    shared_strings = [
        read_text(item) for item in find_all(parts.get("xl/sharedStrings.xml"), "si")
    ]

    def read_value(cell) -> str:
        raw = read_text(cell, "v")
        return (
            shared_strings[int(raw)]
            if cell.getAttribute("t") == "s"
            else raw or read_text(cell)
        )

    def read_cells(row) -> Cells:
        cells = {
            re.sub("[0-9]", "", c.getAttribute("r")): read_value(c)
            for c in find_all(row, "c")
        }
        return {letters: value for letters, value in cells.items() if value}

    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_all(parts["xl/_rels/workbook.xml.rels"], "Relationship")
    }
    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r")): read_cells(row)
            for row in find_all(parts[targets[sheet.getAttribute("r:id")]], "row")
        }
        for sheet in find_all(parts["xl/workbook.xml"], "sheet")
    }


def key_cells_by_header(sheet: dict[int, Cells]) -> dict[int, Cells]:
    """Key the cells of non-empty data rows by header; duplicate headers use the first column."""
    columns = {
        header: letters for letters, header in reversed(sheet.get(1, {}).items())
    }
    return {
        row_no: {
            header: cells[letters]
            for header, letters in columns.items()
            if letters in cells
        }
        for row_no, cells in sheet.items()
        if row_no > 1 and cells
    }
