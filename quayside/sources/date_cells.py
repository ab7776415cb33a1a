"""Parse Excel date cells: serial numbers identified as dates only by their number format."""

import re
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.etree.ElementTree import Element

# Built-in number formats that display a date: standard, East Asian and Thai.
_BUILTIN_DATE_FORMAT_IDS = {
    *(14, 15, 16, 17, 22),
    *(27, 28, 29, 30, 31, 36, 50, 51, 52, 53, 54, 57, 58),
    *(71, 72, 73, 74, 77, 81),
}

# Non-placeholder tokens in a format code: quoted text, escaped or padding characters, brackets.
_FORMAT_LITERAL_PATTERN = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]|general|am/pm'
)

# Epochs of the two date systems. The 1900 system counts a nonexistent 29 February 1900.
_ZERO_1900 = datetime(1899, 12, 30)
_ZERO_1904 = datetime(1904, 1, 1)
_EXCEL_1900_LEAP_DAY_SERIAL = 60


class DateText(str):
    """Marker type for the text of a cell that was parsed as a date."""


@dataclass(frozen=True)
class DateCells:
    """A workbook's date-formatted cell styles and its date system (1900 or 1904)."""

    styles: frozenset[str]
    is_1904: bool

    @classmethod
    def of(cls, workbook: Element, style_sheet: Element) -> "DateCells":
        is_date_by_id = dict.fromkeys(map(str, _BUILTIN_DATE_FORMAT_IDS), True)
        for num_fmt in style_sheet.iterfind("{*}numFmts/{*}numFmt"):
            is_date_by_id[num_fmt.get("numFmtId")] = is_date_format(
                num_fmt.get("formatCode", "")
            )
        fmt_ids = (
            style.get("numFmtId") for style in style_sheet.iterfind("{*}cellXfs/{*}xf")
        )
        date1904_flags = (
            props.get("date1904") for props in workbook.iterfind("{*}workbookPr")
        )
        return cls(
            frozenset(
                str(i) for i, fmt_id in enumerate(fmt_ids) if is_date_by_id.get(fmt_id)
            ),
            any(flag in ("1", "true") for flag in date1904_flags),
        )

    def read(self, cell: Element, raw_value: str) -> str:
        """Return ``YYYY-MM-DD HH:MM:SS`` for a valid date cell, otherwise the raw value."""
        cell_type = cell.get("t", "n")
        try:
            if cell_type == "d":
                return _format_datetime(
                    datetime.fromisoformat(raw_value).replace(tzinfo=None)
                )
            if (
                cell_type == "n"
                and cell.get("s", "0") in self.styles
                and (serial := float(raw_value)) >= 0
            ):
                return _format_datetime(
                    self._zero(serial) + timedelta(seconds=round(serial * 86_400))
                )
        except (ValueError, OverflowError):
            pass
        return raw_value

    def _zero(self, serial: float) -> datetime:
        return (
            _ZERO_1904
            if self.is_1904
            else _ZERO_1900 + timedelta(serial < _EXCEL_1900_LEAP_DAY_SERIAL)
        )


def is_date_format(format_code: str) -> bool:
    """Return whether a format displays a day, month or year. With 'h' or 's', 'm' means minutes."""
    symbols = set(
        _FORMAT_LITERAL_PATTERN.sub("", format_code.lower()).partition(";")[0]
    )
    return bool(symbols & set("dy")) or ("m" in symbols and not symbols & set("hs"))


def _format_datetime(timestamp: datetime) -> DateText:
    return DateText(timestamp.isoformat(" ", "seconds"))
