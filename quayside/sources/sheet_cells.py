"""Vectorized parsing of sheet rows into arrays of cells.

Nearly all spreadsheet programs serialize rows in the same XML layout. After a regex validates that
layout, cells are located by their tag offsets, and no Python objects are created for plain-text
cells. All other cells are deduplicated, so the XML parser handles each distinct fragment once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.sources.date_cells import DateText

_PRESERVE_SPACE_TAG = '<t xml:space="preserve">'
_TEXT_PATTERN = r"[^<>\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]*"
_STYLE, _TYPE = ' s="[0-9]+"', ' t="[a-zS]+"'
_CELL_PATTERN = (
    f'<c( r="[A-Z]{{1,3}}[0-9]+")?({_STYLE}({_TYPE})?|{_TYPE}({_STYLE})?)?'
    f"( ?/>|><is>(<t>|{_PRESERVE_SPACE_TAG}){_TEXT_PATTERN}</t></is></c>|>(</?[fv][^<]*)*</c>)"
)
_ROW_PATTERN = rf'<row( r="[0-9]{{1,9}}")?( ([a-qs-w]\w*|x14ac:\w+)="[\w:. ]*")*( ?/>|>({_CELL_PATTERN})*</row>)'
_REGULAR_ROWS_PATTERN = rf"\A([ \t\r\n]|{_ROW_PATTERN})*\z"


class IrregularXmlError(ValueError):
    """The row XML is malformed or uses a layout that requires the full XML parser."""


@dataclass(frozen=True)
class Cells:
    """A block of sheet rows and their non-empty cells, in row-major order.

    Attributes:
        row_nos: The sheet row number of each row.
        row: For each cell, the index of its row in ``row_nos``.
    """

    row_nos: np.ndarray
    row: np.ndarray
    column: np.ndarray
    text: pa.Array
    is_date: np.ndarray

    @classmethod
    def of_rows(cls, rows: Sequence[tuple[int, dict[int, str]]]) -> "Cells":
        texts = [text for _, cells in rows for text in cells.values()]
        return cls(
            np.array([row_no for row_no, _ in rows], np.int64),
            np.repeat(np.arange(len(rows)), [len(cells) for _, cells in rows]),
            np.array([index for _, cells in rows for index in cells]),
            *_to_arrays(texts),
        )

    @classmethod
    def of_xml(
        cls,
        xml: bytes,
        prev_row_no: int,
        parse_cells: Callable[[str], list[str | None]],
    ) -> "Cells":
        """Parse complete rows after ``prev_row_no``; ``parse_cells`` maps row XML to cell values."""
        if not pc.match_substring_regex(
            pa.array([xml]).cast(pa.string()), _REGULAR_ROWS_PATTERN
        )[0].as_py():
            raise IrregularXmlError
        data = np.frombuffer(xml + bytes(8), np.uint8)
        tag_starts = np.flatnonzero(data == ord("<"))
        tag_initials = data[1:][tag_starts]
        is_cell = tag_initials == ord("c")
        cell_tags = np.flatnonzero(is_cell)
        row_starts = tag_starts[tag_initials == ord("r")]
        cell_starts = tag_starts[cell_tags]
        row = np.searchsorted(row_starts, cell_starts) - 1

        row_tag_ends = np.append(tag_starts[1:], len(xml))[tag_initials == ord("r")]
        row_tag_xml = _extract_byte_ranges(data, row_starts, row_tag_ends)
        row_refs, row_attrs = pc.extract_regex(
            row_tag_xml, r'<row(?: r="(?P<number>\d+)")?(?P<rest>[^/>]*)'
        ).flatten()
        parse_cells(
            "".join(f"<row{attrs}/>" for attrs in row_attrs.unique().to_pylist())
        )
        explicit_row_nos = (
            pc.if_else(pc.equal(row_refs, ""), "-1", row_refs)
            .cast(pa.int64())
            .to_numpy()
        )
        row_nos = _fill_missing_indices(np.append(prev_row_no, explicit_row_nos))[1:]

        has_address = (data[2:][cell_starts] == ord(" ")) & (
            data[3:][cell_starts] == ord("r")
        )
        column = np.zeros(len(cell_starts), np.int64)
        in_column_ref = has_address
        for offset in range(len('<c r="'), len('<c r="XFD')):
            letter = data[offset:][cell_starts]
            in_column_ref = in_column_ref & (letter >= ord("A"))
            column = np.where(
                in_column_ref, column * 26 + letter - ord("A") + 1, column
            )
        is_first_in_row = np.diff(row, prepend=-1) > 0
        column = _fill_missing_indices(np.maximum(column, is_first_in_row) - 1)

        inline = np.flatnonzero(tag_initials[cell_tags + 1] == ord("i"))
        text_starts = tag_starts[cell_tags[inline] + 2]
        text_ends = tag_starts[cell_tags[inline] + 3]
        text_starts += np.where(
            data[2:][text_starts] == ord(">"), len("<t>"), len(_PRESERVE_SPACE_TAG)
        )
        inline_texts = _extract_byte_ranges(data, text_starts, text_ends)
        text_indices = np.full(len(cell_starts), -1)
        text_indices[inline] = np.where(
            _has_escapes(inline_texts), -1, np.arange(len(inline))
        )

        # A cell ends at the next cell or at </row>, the only tag with an 'r' at offset 2.
        unparsed = np.flatnonzero(text_indices < 0)
        bounds = tag_starts[is_cell | (data[2:][tag_starts] == ord("r"))]
        cell_ends = bounds[np.searchsorted(bounds, cell_starts[unparsed]) + 1]
        prefix_lengths = np.where(has_address[unparsed], len('<c r="'), len("<c"))
        fragments = _extract_byte_ranges(
            data, cell_starts[unparsed] + prefix_lengths, cell_ends
        )
        fragments = pc.ascii_ltrim(
            fragments, f'{ascii_uppercase}{digits}"'
        ).dictionary_encode()
        text_indices[unparsed] = fragments.indices.to_numpy() + len(inline_texts)
        distinct_xml = "".join(
            f"<c{fragment}" for fragment in fragments.dictionary.to_pylist()
        )
        parsed_texts, is_date = _to_arrays(parse_cells(f"<row>{distinct_xml}</row>"))

        texts = pa.concat_arrays([inline_texts, parsed_texts])
        is_date = np.append(np.zeros(len(inline_texts), bool), is_date)
        non_empty = np.flatnonzero(pc.binary_length(texts).to_numpy()[text_indices])
        non_empty = non_empty[
            _find_last_occurrences(row[non_empty] << 32 | column[non_empty])
        ]
        text_indices = text_indices[non_empty]
        return cls(
            row_nos,
            row[non_empty],
            column[non_empty],
            texts.take(text_indices),
            is_date[text_indices],
        )

    def between(self, start: int, end: int) -> "Cells":
        """Return the rows from index ``start`` (inclusive) to ``end`` (exclusive)."""
        cell_slice = slice(*np.searchsorted(self.row, [start, end]))
        cells = (
            self.row[cell_slice] - start,
            self.column[cell_slice],
            self.text[cell_slice],
            self.is_date[cell_slice],
        )
        return Cells(self.row_nos[start:end], *cells)

    def without_empty_rows(self) -> "Cells":
        is_first_in_row = np.diff(self.row, prepend=-1) > 0
        row_arrays = (
            self.row_nos[self.row[is_first_in_row]],
            np.cumsum(is_first_in_row) - 1,
        )
        return Cells(*row_arrays, self.column, self.text, self.is_date)

    def in_column(self, column: int | None) -> pa.Array:
        """Return each row's text in the given column, or null if the cell is empty."""
        text_indices = np.full(len(self.row_nos), -1)
        cell_indices = []
        if column is not None:
            cell_indices = np.flatnonzero(self.column == column)
        text_indices[self.row[cell_indices]] = cell_indices
        return self.text.take(pa.array(text_indices, mask=text_indices < 0))


def _to_arrays(values: Sequence[str | None]) -> tuple[pa.Array, np.ndarray]:
    is_date = np.array([isinstance(value, DateText) for value in values], bool)
    return pa.array(values, pa.string()).fill_null(""), is_date


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte ranges as strings. The ranges must be sorted and non-overlapping."""
    offsets = np.append(0, np.column_stack([starts, ends])).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return segments.take(np.arange(1, len(segments), 2))


def _fill_missing_indices(indices: np.ndarray) -> np.ndarray:
    """Replace each -1 with the previous index plus one."""
    positions = np.arange(len(indices))
    last_explicit = np.maximum.accumulate(np.where(indices < 0, 0, positions))
    return indices[last_explicit] + positions - last_explicit


def _find_last_occurrences(addresses: np.ndarray) -> np.ndarray:
    """Return the index of the last occurrence of each distinct address, sorted by address."""
    order = np.argsort(addresses, kind="stable")
    return order[np.diff(addresses[order], append=-1) != 0]


def _has_escapes(texts: pa.Array) -> np.ndarray:
    """Flag strings containing an XML entity, a carriage return or a possible _xHHHH_ escape."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(texts.buffers()[2], np.uint8, ends.max(initial=0))
    is_escape = (data == ord("&")) | (data == ord("\r"))
    is_escape[:-1] |= (data[:-1] == ord("_")) & (data[1:] == ord("x"))
    text_indices = np.searchsorted(ends, np.flatnonzero(is_escape), "right")
    return np.bincount(text_indices, minlength=len(texts)) > 0
