"""Read cell values from the first sheet of an XLSX file. Runs on executors, once per workbook."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, islice
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from quayside.layout import PARTS_PROPERTY
from quayside.sources.date_cells import DateCells
from quayside.sources.shared_strings import SharedStrings
from quayside.sources.sheet_cells import Cells, IrregularXmlError

# Errors raised by the zip and XML readers for truncated, encrypted or non-XLSX files.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_BLOCK_BYTES = 2 * 2**20
_ROWS_PER_BLOCK = 2_000

# Matches a UTF-8 sheet up to its rows, with no comment or declaration that could affect parsing.
_SHEET_START_PATTERN = re.compile(
    rb"""(?:\xef\xbb\xbf)?(?:<\?xml(?:\s+\w+=["'](?i:1\.0|utf-8|yes|no)["'])+\s*\?>)?\s*"""
    rb'(?P<root><worksheet(?=[^<>]*\sxmlns="[^"])[^<>]*>)\s*'
    rb"(?:<(?![!?]|[^<]*sheetData)[^<]*)*<sheetData>"
)

# Spreadsheets escape characters that are invalid in XML as _xHHHH_.
_ESCAPE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


class FirstSheet:
    """Streams the first sheet, keeping little in memory beyond the compressed shared strings.

    Attributes:
        name: The name of the sheet.
        n_parts: The number of workbooks the table was split into, if the file declares it.
    """

    def __init__(self, file: bytes | BinaryIO):
        self._package = zipfile.ZipFile(
            io.BytesIO(file) if isinstance(file, bytes) else file
        )
        package_rels = self._relationships("")
        self._inner = self._relationships(package_rels["officeDocument"])
        self._workbook = self._small_part(package_rels["officeDocument"])
        sheet = self._workbook.findall("{*}sheets/{*}sheet")[0]
        [self._link] = [
            value for name, value in sheet.attrib.items() if name.endswith("}id")
        ]
        self.name = sheet.get("name")
        properties = self._small_part(package_rels.get("custom-properties"))
        raw_n_parts = properties.findtext(
            f"{{*}}property[@name='{PARTS_PROPERTY}']/*", ""
        )
        self.n_parts = (
            int(raw_n_parts) if re.fullmatch("[0-9]{1,5}", raw_n_parts) else None
        )

    def rows(self, date_cells: bool = False) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each row's number and its non-empty cells, as text keyed by zero-based column.

        Args:
            date_cells: Return date-formatted numbers as ``DateText`` instead of raw values.
        """
        shared_strings, date_parser = self._meanings(date_cells)
        row_no = 0
        parse_column_index = lru_cache(_parse_column_index)
        for row in self._children(self._inner[self._link], "sheetData", "row"):
            row_no = int(row.get("r", row_no + 1))
            cells, index = {}, -1
            for cell in row:
                address = cell.get("r")
                index = (
                    parse_column_index(address.rstrip("0123456789"))
                    if address
                    else index + 1
                )
                if value := _value(cell, shared_strings, date_parser):
                    cells[index] = value
            yield row_no, cells

    def blocks(self, date_cells: bool = False) -> Iterator[Cells]:
        """Yield the same data as :meth:`rows` in blocks, with a fast path for the standard layout.

        Falls back to :meth:`rows` from the first unsupported block; it also raises any read errors.
        """
        n_emitted = 0
        try:
            for block in self._regular_blocks(date_cells):
                n_emitted += len(block.row_nos)
                yield block
            return
        except READ_ERRORS:
            rows = islice(self.rows(date_cells), n_emitted, None)
        # Yield the first row separately, so the header is available even if the next row is corrupt.
        yield from (Cells.of_rows([row]) for row in islice(rows, 1))
        yield from map(Cells.of_rows, batched(rows, _ROWS_PER_BLOCK))

    def _regular_blocks(self, date_cells: bool) -> Iterator[Cells]:
        def parse_cells(rows_xml: str) -> list[str | None]:
            sheet = ElementTree.fromstring(
                preamble["root"] + rows_xml.encode() + b"</worksheet>"
            )
            return [_value(cell, *lookups) for row in sheet for cell in row]

        with self._package.open(self._inner[self._link]) as stream:
            xml, prev_row_no = stream.read(_BLOCK_BYTES), 0
            if not (preamble := _SHEET_START_PATTERN.match(xml)):
                raise IrregularXmlError
            xml, lookups = xml[preamble.end() :], self._meanings(date_cells)
            while (end := xml.rfind(b"</row>")) >= 0:
                end += len(b"</row>")
                yield (block := Cells.of_xml(xml[:end], prev_row_no, parse_cells))
                xml, prev_row_no = (
                    xml[end:] + stream.read(_BLOCK_BYTES),
                    block.row_nos[-1],
                )
            empty_rows, *trailer = (xml + stream.read(_BLOCK_BYTES)).partition(
                b"</sheetData>"
            )
            worksheet = ElementTree.fromstring(b"".join([preamble[0], *trailer]))
            if stream.read(1) or worksheet.find(".//{*}row") is not None:
                raise IrregularXmlError
            if empty_rows.strip(b" \t\r\n"):
                yield Cells.of_xml(empty_rows, prev_row_no, parse_cells)

    def _meanings(self, date_cells: bool) -> tuple[SharedStrings, DateCells | None]:
        """Load the shared string table and optional date parser used to resolve cell values."""
        sst_part = self._inner.get("sharedStrings")
        date_parser = None
        shared_strings = SharedStrings(
            map(_extract_text, self._children(sst_part, "sst", "si"))
            if sst_part
            else ()
        )
        if date_cells:
            date_parser = DateCells.of(
                self._workbook, self._small_part(self._inner.get("styles"))
            )
        return shared_strings, date_parser

    def _small_part(self, part: str | None) -> Element:
        return (
            ElementTree.fromstring(self._package.read(part))
            if part
            else Element("absent")
        )

    def _relationships(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship id and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._small_part(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _children(
        self, part: str, parent_tag: str, child_tag: str
    ) -> Iterator[Element]:
        """Stream the ``child_tag`` elements under ``parent_tag``, freeing each after use."""
        parent, qualified_tag = None, None
        with self._package.open(part) as stream:
            for event, element in ElementTree.iterparse(stream, ("start", "end")):
                if element.tag == qualified_tag and event == "end":
                    yield element
                    parent.clear()
                elif qualified_tag is None and element.tag.endswith(f"}}{parent_tag}"):
                    parent, qualified_tag = (
                        element,
                        element.tag.removesuffix(parent_tag) + child_tag,
                    )


def _value(
    cell: Element, shared_strings: SharedStrings, date_parser: DateCells | None
) -> str | None:
    for child in cell:
        if child.tag.endswith("}v") and child.text:
            if cell.get("t") == "s":
                return _unescape(shared_strings[int(child.text)])
            return date_parser.read(cell, child.text) if date_parser else child.text
        if child.tag.endswith("}is"):
            return _unescape(_extract_text(child))
    return None


def _extract_text(item: Element) -> str:
    """Return a string item's plain text or concatenated rich-text runs, without phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return item[0].text or ""
    nodes = (
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    )
    return "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))


def _unescape(text: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
