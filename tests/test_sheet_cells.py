"""Test that block reads of a sheet match row-by-row reads while avoiding per-cell parsing."""

import random
from xml.etree.ElementTree import ParseError

import pytest

from quayside.sources import xlsx
from quayside.sources.date_cells import DateText
from quayside.sources.xlsx import FirstSheet
from tests.support.builders import make_xlsx_package, workbook

STYLES = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
SHARED_STRINGS = "<si><t>a_x000D_</t></si><si><t/></si>"
TEXTS = ["", "007", " é😀 ", "a&amp;b&#13;", "x\r\ny", "_x0041_", "_", "x", 'r="B2" c/']
CELL_ENDINGS = [
    "/>",
    ' s="1" />',
    "></c>",
    "><v>1.5</v></c>",
    "><v/></c>",
    ' s="1"><v>46195</v></c>',
    ' t="s"><v>0</v></c>',
    ' t="s" s="1"><v>1</v></c>',
    ' t="str"><f>A1&gt;2</f><v>no</v></c>',
    *(f' t="inlineStr"><is><t>{text}</t></is></c>' for text in TEXTS),
    *(
        f' s="1" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        for text in TEXTS
    ),
]


def generate_rows_xml(rng: random.Random, n_rows: int) -> str:
    def generate_cell() -> str:
        address_attr = rng.choice(
            ["", "", "", ' r="A7"', ' r="C7"', ' r="AB12"', ' r="XFD1"']
        )
        return f"<c{address_attr}{rng.choice(CELL_ENDINGS)}"

    def generate_row() -> str:
        attrs = rng.choice(
            ["", f' r="{rng.randrange(99)}"', ' r="5" spans="1:3"', ' ht="9.5"']
        )
        cells = "".join(generate_cell() for _ in range(rng.randrange(6)))
        return (
            f"<row{attrs}>{cells}</row>" if rng.random() < 0.9 else f"<row{attrs}/>\n"
        )

    return "".join(generate_row() for _ in range(n_rows))


def read_rows_in_blocks(content: bytes) -> list:
    rows = []
    for block in FirstSheet(content).blocks(date_cells=True):
        block_rows = [(row_no, {}) for row_no in block.row_nos]
        for row, column, *cell in zip(
            block.row, block.column, block.text.tolist(), block.is_date
        ):
            assert column not in block_rows[row][1]
            block_rows[row][1][column] = tuple(cell)
        rows += block_rows
    return rows


@pytest.mark.parametrize(
    "middle",
    [
        "",
        "<!-- <row><c><v>1</v></c></row> -->",
        "<row><c><is><t><![CDATA[</row>]]></t></is></c></row>",
        "<row spans='1:1' r='9'><c t='s' r='D9'><v>0</v></c></row>",
        "<row><c><is><r><t>in</t></r><r><t>line</t></r></is></c></row>",
        f"<row><c><is><t>{'long' * 999}</t></is></c></row>",
    ],
    ids=["regular", "comment", "cdata", "quotes", "runs", "long"],
)
def test_block_reader_matches_row_reader(monkeypatch, middle):
    monkeypatch.setattr(xlsx, "_BLOCK_BYTES", 900)
    for seed in range(40):
        rng = random.Random(seed)
        rows_xml = generate_rows_xml(rng, seed) + middle + generate_rows_xml(rng, seed)
        content = make_xlsx_package(rows_xml, SHARED_STRINGS, styles=STYLES)
        assert read_rows_in_blocks(content) == [
            (
                row_no,
                {
                    column: (text, isinstance(text, DateText))
                    for column, text in cells.items()
                },
            )
            for row_no, cells in FirstSheet(content).rows(date_cells=True)
        ]


def test_regular_rows_do_not_fall_back_to_row_reader(monkeypatch):
    monkeypatch.delattr(FirstSheet, "rows")
    assert (
        len(
            read_rows_in_blocks(
                make_xlsx_package(
                    generate_rows_xml(random.Random(1), 500), SHARED_STRINGS
                )
            )
        )
        == 500
    )
    monkeypatch.delattr(xlsx, "_value")
    assert read_rows_in_blocks(workbook([[None, "a"]])) == [(1, {1: ("a", False)})]


# Intentionally malformed row XML.
@pytest.mark.parametrize(
    "rows",
    [
        "<row><c><is><t>&nothing;</t></is></c></row>",
        "<row><c><is><t>\x01</t></is></c></row>",
        "<row><c><v>1</c></row>",
        '<row ht="1" ht="2"></row>',
        "<row></row><row>",
    ],
)
def test_malformed_rows_raise_parse_error(rows):
    with pytest.raises(ParseError):
        read_rows_in_blocks(make_xlsx_package(rows))
