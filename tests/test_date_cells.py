"""Tests for reading workbooks with native date cells and large shared string tables."""

import subprocess
import sys
from pathlib import Path

import pytest

import quayside
from quayside.layout import CELLS, headers
from quayside.plans.dated import find_date_and_number_cells
from quayside.sources.date_cells import is_date_format
from quayside.sources.shared_strings import SharedStrings
from quayside.sources.xlsx import FirstSheet
from tests.support.builders import make_line, make_xlsx_package, write_files
from tests.support.compare import collect_rows, values

# Styles by index: general, built-in date, custom date, number with a "months" suffix, time of day.
STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="0 &quot;months&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>'
    + "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165, 20))
    + "</cellXfs>"
)


def number(value: object, style: int) -> str:
    return f'<c s="{style}"><v>{value}</v></c>'


def text(value: str | None, style: int = 0) -> str:
    return f'<c s="{style}" t="inlineStr"><is><t>{value or ""}</t></is></c>'


@pytest.mark.parametrize(
    "code", ["dd/mm/yyyy", "D-MMM", "mmmm", "[$-F800]dddd", "yy h:mm;@"]
)
def test_detects_date_formats(code):
    assert is_date_format(code)


@pytest.mark.parametrize(
    "code",
    [
        "General",
        '0 "days"',
        "0\\d",
        "[Red]0.00",
        "h:mm AM/PM",
        "[h]:mm",
        "mm:ss",
        "@",
        "0.0E+00",
    ],
)
def test_rejects_non_date_formats(code):
    assert not is_date_format(code)


@pytest.mark.parametrize(
    ("system", "cell", "expected"),
    [
        ("", number(46195, 1), "2026-06-22 00:00:00"),
        ('date1904="1"', number(44733, 1), "2026-06-22 00:00:00"),
        ('date1904="true"', number(0, 2), "1904-01-01 00:00:00"),
        ('date1904="false"', number("46195.749999999", 2), "2026-06-22 18:00:00"),
        ("", number(59, 1), "1900-02-28 00:00:00"),
        ("", number(61, 1), "1900-03-01 00:00:00"),
        ("", '<c t="d"><v>2026-06-22T08:30:00Z</v></c>', "2026-06-22 08:30:00"),
        *(("", number(46195, style), "46195") for style in (0, 3, 4, 99)),
        *(
            ("", number(value, 1), value)
            for value in ("-1", "1e300", "3000000", "nan", "x")
        ),
        ("", text("46195", 1), "46195"),
        ("", '<c s="1" t="b"><v>1</v></c>', "1"),
    ],
)
def test_converts_only_valid_date_cells(system, cell, expected):
    content = make_xlsx_package(
        f"<row>{cell}</row>", styles=STYLES, properties=f"<workbookPr {system}/>"
    )
    assert list(FirstSheet(content).rows(date_cells=True)) == [(1, {0: expected})]


def make_edited_workbook() -> bytes:
    numeric_cells = {"sdt_dt_enlev": number(46195, 1), "garantie": number(24, 3)}
    header = "".join(
        map(text, ["Keep?", *headers(CELLS), "Article Code Check", "SEEN"])
    )
    cells = "".join(
        numeric_cells.get(cell) or text(make_line().get(cell)) for cell in CELLS
    )
    rows = [header, f"<c/>{cells}<c/>{number(46196, 2)}", f"<c/>{text('N/A')}"]
    return make_xlsx_package(
        "".join(f"<row>{row}</row>" for row in rows), styles=STYLES
    )


def test_date_cells_are_counted_in_any_column(harsh_spark, tmp_path):
    folder = write_files(tmp_path, {"7_1.xlsx": make_edited_workbook()})
    assert collect_rows(find_date_and_number_cells(harsh_spark, folder)) == [
        (7, 1, 2, 2, "Shipped from BDO on 2026-06-22 00:00:00", "", "24 months")
    ]


def test_date_cells_are_read_as_raw_numbers_by_default():
    assert "46195" in dict(FirstSheet(make_edited_workbook()).rows())[2].values()


def test_shared_strings_lookup_handles_plain_and_compressed_entries():
    strings = [f"é{n}" * (n % 4) for n in range(60_000)]
    shared_strings = SharedStrings(strings)
    assert [shared_strings[n * 7_919 % 60_000] for n in range(60_000)] == [
        strings[n * 7_919 % 60_000] for n in range(60_000)
    ]
    for invalid_index in (-1, 60_000, 10**9):
        with pytest.raises(IndexError):
            shared_strings[invalid_index]


# Reads a workbook in a fresh process; prints the matching row count and peak memory growth in MB.
_READER_SCRIPT = """
import re, sys
from pathlib import Path
from quayside.sources.xlsx import FirstSheet

def megabytes(name):
    return int(re.search(name + r":\\s*(\\d+)", Path("/proc/self/status").read_text())[1]) / 1024

content = Path(sys.argv[1]).read_bytes()
before = megabytes("VmRSS")
rows = FirstSheet(content).rows()
print(sum(cells[0] == f"{(n - 1) * 2654435761 % 2**32:x}-serial number" for n, cells in rows))
print(megabytes("VmHWM") - before)
"""


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the peak of memory from /proc"
)
def test_reads_full_sheet_of_distinct_strings_within_32_megabytes(tmp_path):
    indices = range(2**20)
    strings = "".join(
        f"<si><t>{n * 2654435761 % 2**32:x}-serial number</t></si>" for n in indices
    )
    rows = "".join(f'<row><c t="s"><v>{n}</v></c></row>' for n in indices)
    (tmp_path / "full.xlsx").write_bytes(make_xlsx_package(rows, strings))
    command = [sys.executable, "-c", _READER_SCRIPT, tmp_path / "full.xlsx"]
    stdout = subprocess.check_output(
        command, cwd=Path(quayside.__file__).parents[1], text=True
    )
    n_matching, memory_growth_mb = map(float, stdout.split())
    assert n_matching == len(indices) and memory_growth_mb < 32
