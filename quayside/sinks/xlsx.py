"""Streaming XLSX writer for text cells. Runs on executors, vectorized over Arrow columns."""

import re
import shutil
import zipfile
from collections.abc import Buffer, Iterable, Iterator, Sequence
from struct import unpack_from
from tempfile import SpooledTemporaryFile
from typing import BinaryIO
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.compute as pc

from quayside.layout import PARTS_PROPERTY

MAX_SHEET_NAME = 31

# Not every reader supports ZIP64, so use it only for sheets larger than this.
_PLAIN_ENTRY_BYTES = 64 * 2**20

# Approximate bytes of cell data serialized at a time. Also caps the in-memory XML spool buffer.
_SLICE_BYTES = 2**19

_SCHEMAS_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_SCHEMAS_BASE_URI}/spreadsheetml/2006/main"
_OFFICE_NS = f"{_SCHEMAS_BASE_URI}/officeDocument/2006"
_RELATIONSHIPS_NS = f"{_OFFICE_NS}/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# The standard format identifier (FMTID) for user-defined document properties.
_CUSTOM_PROPERTIES_FMTID = "{D5CDD505-2E9C-101B-9397-08002B2CF9AE}"

# Spreadsheets decode _xHHHH_ as an escape sequence, so literal occurrences must be escaped.
_ESCAPE_PREFIX_PATTERN = re.compile("_(?=x[0-9A-Fa-f]{4}_)")

# A bare carriage return would be read back as a line feed, so it is escaped too.
_XML_ENTITIES = {b"&": b"&amp;", b"<": b"&lt;", b">": b"&gt;", b"\r": b"&#13;"}

# A batch of sheet rows, as one string array per column. Null and '' are empty cells.
Rows = Sequence[pa.Array]


def write_workbook(
    stream: BinaryIO,
    sheets: Iterable[tuple[str, Iterable[Rows]]],
    n_parts: int | None = None,
) -> None:
    """Write a workbook from (sheet name, rows) pairs. Text must contain only valid XML characters.

    Args:
        n_parts: The total number of workbooks in this set. Stored in a custom document property,
            which spreadsheet applications preserve on save.
    """
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        sheet_names = []
        for name, row_batches in sheets:
            sheet_names.append(name)
            _write_part(
                package,
                f"xl/{_get_sheet_part_name(len(sheet_names))}",
                _generate_sheet_xml(row_batches),
            )
        for part, xml in build_static_parts(sheet_names, n_parts).items():
            package.writestr(part, _XML_DECLARATION + xml)


def get_value_bytes(text: pa.Array) -> memoryview:
    """Return a zero-copy view of an array's concatenated values. Null slots may add bytes."""
    text = text.cast(pa.string())
    _, offsets, data = text.buffers()
    start, end = (
        unpack_from("i", offsets, 4 * (text.offset + n))[0] for n in (0, len(text))
    )
    return memoryview(data or b"")[start:end]


def _write_part(package: zipfile.ZipFile, name: str, chunks: Iterator[Buffer]) -> None:
    """Write a package part, spooling to local disk until it is known whether ZIP64 is needed."""
    with SpooledTemporaryFile(_SLICE_BYTES) as spool:
        while spool.tell() <= _PLAIN_ENTRY_BYTES and (chunk := next(chunks, None)):
            spool.write(chunk)
        with package.open(
            name, "w", force_zip64=spool.tell() > _PLAIN_ENTRY_BYTES
        ) as part:
            spool.seek(0)
            shutil.copyfileobj(spool, part)
            part.writelines(chunks)


def _iter_slices(row_batches: Iterable[Rows]) -> Iterator[Rows]:
    for columns in row_batches:
        n_rows = len(columns[0])
        n_bytes = sum(text.nbytes for text in columns)
        rows_per_slice = n_rows // (n_bytes // _SLICE_BYTES + 1) + 1
        for start in range(0, n_rows, rows_per_slice):
            yield [text.slice(start, rows_per_slice) for text in columns]


def _generate_sheet_xml(row_batches: Iterable[Rows]) -> Iterator[Buffer]:
    yield f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
    n_rows = 0
    for columns in _iter_slices(row_batches):
        first_row = n_rows + 1
        n_rows = n_rows + len(columns[0])
        row_numbers = pa.arange(first_row, n_rows + 1).cast(pa.string())
        cells = (
            _cells(_get_column_letters(index), row_numbers, text)
            for index, text in enumerate(columns)
        )
        yield get_value_bytes(
            _concat_elementwise(
                '<row r="', row_numbers, '">', *cells, "</row>", nulls="replace"
            )
        )
    yield b"</sheetData></worksheet>"


def _cells(column_letters: str, row_numbers: pa.Array, text: pa.Array) -> pa.Array:
    """Return the XML for each cell in a column, or null for empty cells."""
    text = _escape_xml(text.cast(pa.string()))
    is_non_empty = pc.binary_length(text).cast(pa.bool_())
    if is_non_empty.false_count:
        # Use take: Arrow's if_else corrupts a sliced string array when given a null scalar.
        text = text.take(pc.if_else(is_non_empty, pa.arange(0, len(text)), None))
    opening_tags = '" t="inlineStr"><is><t xml:space="preserve">'
    return _concat_elementwise(
        f'<c r="{column_letters}', row_numbers, opening_tags, text, "</t></is></c>"
    )


def _concat_elementwise(*parts: pa.Array | str, nulls: str = "emit_null") -> pa.Array:
    operands = (
        pa.scalar(p, pa.string()) if isinstance(p, str) else p for p in (*parts, "")
    )
    return pc.binary_join_element_wise(*operands, null_handling=nulls)


def _escape_xml(text: pa.Array) -> pa.Array:
    """Escape strings for sheet XML, checking the raw bytes first since few columns need it."""
    raw_bytes = bytes(get_value_bytes(text))
    if b"_x" in raw_bytes:
        values = (
            value and _ESCAPE_PREFIX_PATTERN.sub("_x005F_", value)
            for value in text.to_pylist()
        )
        text = pa.array(values, pa.string())
    for char, entity in _XML_ENTITIES.items():
        if char in raw_bytes:
            text = pc.replace_substring(text, char, entity)
    return text


def _get_column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_get_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _get_sheet_part_name(sheet_no: int) -> str:
    return f"worksheets/sheet{sheet_no}.xml"


def build_static_parts(
    sheet_names: Sequence[str], n_parts: int | None = None
) -> dict[str, str]:
    """Return the XML of every package part except the worksheets, keyed by part name."""

    def build_relationships(types_by_target: dict[str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (target, rel_type) in enumerate(types_by_target.items(), 1)
        )
        namespace = f"{_SCHEMAS_BASE_URI}/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{elements}</Relationships>'

    def build_override(part: str, content_type: str) -> str:
        return f'<Override PartName="/{part}" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.{content_type}+xml"/>'

    def build_sheet_entry(sheet_no: int, name: str) -> str:
        safe_name = re.sub(r"[\[\]:*?/\\'\x00-\x1f]", "_", name)[:MAX_SHEET_NAME]
        return f'<sheet name={quoteattr(safe_name)} sheetId="{sheet_no}" r:id="rId{sheet_no}"/>'

    sheet_numbers = range(1, len(sheet_names) + 1)
    sheet_parts = [_get_sheet_part_name(sheet_no) for sheet_no in sheet_numbers]
    content_types = {
        "xl/workbook.xml": "spreadsheetml.sheet.main",
        **{f"xl/{part}": "spreadsheetml.worksheet" for part in sheet_parts},
        "docProps/custom.xml": "custom-properties",
    }
    n_parts_property = (
        f'<property fmtid="{_CUSTOM_PROPERTIES_FMTID}" pid="2" name="{PARTS_PROPERTY}">'
        f"<vt:i4>{n_parts}</vt:i4></property>"
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMAS_BASE_URI}/package/2006/content-types">'
            f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            f"{''.join(map(build_override, content_types, content_types.values()))}</Types>"
        ),
        "_rels/.rels": build_relationships(
            {
                "xl/workbook.xml": "officeDocument",
                "docProps/custom.xml": "custom-properties",
            }
        ),
        "docProps/custom.xml": (
            f'<Properties xmlns="{_OFFICE_NS}/custom-properties" xmlns:vt="{_OFFICE_NS}/docPropsVTypes">'
            f"{n_parts_property if n_parts else ''}</Properties>"
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f"<sheets>{''.join(map(build_sheet_entry, sheet_numbers, sheet_names))}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            dict.fromkeys(sheet_parts, "worksheet")
        ),
    }
