"""Tests for parsing hand-written workbook XML and writing workbooks compatible with another reader."""

import io
import zipfile

import pyarrow as pa
import pytest

from quayside.layout import SUPERSEDED_SHEET, MissingColumnsError
from quayside.operators.template import IMPORT_HEADERS, to_template
from quayside.plans.archive import Archive
from quayside.plans.delivery import deliver_workbooks
from quayside.queries import master_data
from quayside.sinks import xlsx
from quayside.sinks.store import Store
from quayside.sources import lists
from quayside.sources.workbooks import (
    scan_workbooks,
    get_workbook_summaries,
    get_workbook_lines,
)
from quayside.sources.xlsx import FirstSheet
from tests.support.builders import (
    BANGUI_LOCATION,
    DEFAULT_LISTS,
    make_batch,
    make_line,
    make_xlsx_package,
    make_page,
    workbook,
    write_files,
    write_tables,
)
from tests.support.compare import local, collect_rows, values
from tests.support.sheets import key_cells_by_header, read_sheets


@pytest.mark.parametrize(
    "sheet_path", ["worksheets/sheet7.xml", "/xl/elsewhere/data.xml"]
)
def test_parses_all_cell_types(sheet_path):
    shared_strings_xml = (
        '<si><t xml:space="preserve"> 007 </t></si>'
        "<si><r><rPr><b/></rPr><t>Ré</t></r><r><t>f &amp; co</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t/></si><si><t>a_x000D_b_x005F_x0041_</t></si>"
    )
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="AB2" t="s"><v>1</v></c></row>'
        '<row r="5"><c r="B5"><v>1.50E2</v></c><c t="str"><f>A1</f><v>sum</v></c><c r="E5"/></row>'
        '<row><c t="s"><v>2</v></c><c t="s"><v>3</v></c>'
        '<c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c></row>'
    )
    assert list(
        FirstSheet(make_xlsx_package(rows_xml, shared_strings_xml, sheet_path)).rows()
    ) == [
        (2, {0: " 007 ", 27: "Réf & co"}),
        (5, {1: "1.50E2", 2: "sum"}),
        (6, {1: "a\rb_x0041_", 2: "inline"}),
    ]


def test_corrupt_workbook_reports_error_and_yields_no_rows(spark):
    valid_xlsx = workbook(
        [["Code", "Code", "Other"], ["first", "second", "x"], [], ["N/A"]]
    )
    # Files 2 to 4 are intentionally corrupt; file 4 only fails partway through the sheet.
    corrupt_xlsx = make_xlsx_package(
        '<row r="2"><c r="A2"><v>1</v></c></row><row r="3"><c t="s"><v>9</v></c></row>'
    )
    files = pa.table(
        {
            "batch_id": [1, 2, 3, 4],
            "content": [valid_xlsx, valid_xlsx[:-30], b"", corrupt_xlsx],
        }
    )
    scan_df = scan_workbooks(
        spark.createDataFrame(files), {"code": "Code", "absent": "Absent"}
    )
    assert collect_rows(get_workbook_lines(scan_df)) == [
        (1, 2, "first", None),
        (1, 4, None, None),
    ]
    assert values(
        get_workbook_summaries(scan_df).filter("error IS NOT NULL"), "batch_id"
    ) == [2, 3, 4]


@pytest.mark.parametrize("plain_entry_bytes", [10, 10_000_000])
def test_edge_case_strings_round_trip(monkeypatch, plain_entry_bytes):
    monkeypatch.setattr(xlsx, "_PLAIN_ENTRY_BYTES", plain_entry_bytes)
    texts = [
        "007",
        " pad ",
        "a\r\nb\t",
        "<&>\"'",
        "_x0041_x0042_",
        "=1+1",
        "é😀",
        "",
        None,
    ]
    stream = io.BytesIO()
    columns = [pa.array(texts)] * 28
    xlsx.write_workbook(
        stream, [("a/b:" + "c" * 40, [columns, columns]), ("Empty", [])]
    )

    sheets = read_sheets(stream.getvalue())
    assert list(sheets) == ["a_b_" + "c" * 27, "Empty"]
    rows = next(iter(sheets.values())).values()
    assert [row.get("AB") for row in rows] == [text or None for text in texts] * 2
    assert [row.get(27) for _, row in FirstSheet(stream.getvalue()).rows()] == [
        text or None for text in texts * 2
    ]
    with zipfile.ZipFile(stream) as archive:
        assert archive.testzip() is None
        assert b"/xl/worksheets/sheet2.xml" in archive.read("[Content_Types].xml")


def test_large_batch_is_split_across_workbooks_and_replaced_on_rerun(
    harsh_spark, tmp_path
):
    line_ids = [-5, 3, 4, 300_000, 300_001, 2**41, 2**62]
    lines = [
        {"batch_id": 1, "line_id": n, **make_line(serial=f"\x07{i}")}
        for i, n in enumerate(line_ids)
    ]
    lines = [*reversed(lines), *make_batch(2, [make_line(serial=None)])]
    archive = Archive(
        harsh_spark,
        write_tables(tmp_path / "data", shipment_lines=lines, **DEFAULT_LISTS),
    )
    import_df = to_template(archive.located)
    store = Store(harsh_spark, str(tmp_path / "out"))

    def read_delivered_serials() -> dict:
        """Return serials per workbook in the manifest, asserting that all others are superseded."""
        serials = {}
        manifest_paths = set(map(local, values(store.read("import_workbooks"), "path")))
        for path in set(tmp_path.rglob("*.xlsx")) - manifest_paths:
            assert read_sheets(path.read_bytes()) == {SUPERSEDED_SHEET: {}}
        for path in manifest_paths:
            [(name, sheet)] = read_sheets(path.read_bytes()).items()
            assert (name, list(sheet[1].values())) == (
                "Sheet1",
                list(IMPORT_HEADERS.values()),
            )
            serials[path.name] = [
                row.get("Serial number") for row in key_cells_by_header(sheet).values()
            ]
        return serials

    deliver_workbooks(
        store,
        import_df.select("batch_id").distinct(),
        {"import": import_df},
        max_rows=2,
    )
    assert read_delivered_serials() == {
        "A6_EXTRACTION_1_1.xlsx": ["0", "1"],
        "A6_EXTRACTION_1_2.xlsx": ["2", "3"],
        "A6_EXTRACTION_1_3.xlsx": ["4", "5"],
        "A6_EXTRACTION_1_4.xlsx": ["6"],
        "A6_EXTRACTION_2_1.xlsx": [None],
    }
    subset_df = import_df.filter("line_id = 3")
    deliver_workbooks(store, subset_df.select("batch_id"), {"import": subset_df})
    assert read_delivered_serials() == {
        "A6_EXTRACTION_1_1.xlsx": ["1"],
        "A6_EXTRACTION_2_1.xlsx": [None],
    }
    write_files(tmp_path, {"out/import_xlsx/1/notes.txt": b"by hand"})
    deliver_workbooks(
        store, subset_df.select("batch_id"), {"import": subset_df.limit(0)}
    )
    assert read_delivered_serials() == {"A6_EXTRACTION_2_1.xlsx": [None]}
    assert (tmp_path / "out/import_xlsx/1/notes.txt").read_bytes() == b"by hand"


def test_master_data_workbooks_are_readable_as_reference_lists(spark, tmp_path):
    product = {"id": 1, "default_code": "007", "name": "Pump", "categ_id": "Water"}
    locations = [
        {"id": 8, "name": "ORG", "complete_name": "ORG"},
        {"id": 9, "complete_name": BANGUI_LOCATION},
    ]
    pages = [make_page(1, 1, [product]), make_page(2, 1, locations, "location")]
    data_dir = write_tables(tmp_path / "data", erp_pages=pages)
    output_dir = tmp_path / "out"
    master_data.master_data_workbooks(spark, data_dir, str(output_dir))

    [articles_path], [locations_path] = output_dir.rglob(
        "articles_1_1.xlsx"
    ), output_dir.rglob("location_1_1.xlsx")
    assert collect_rows(lists.read_catalog(spark, str(articles_path))) == [
        ("007", "Pump", None, "Water")
    ]
    assert collect_rows(lists.read_location_list(spark, str(locations_path))) == [
        (2, BANGUI_LOCATION)
    ]
    sheets = read_sheets(locations_path.read_bytes())
    all_locations = key_cells_by_header(sheets["All Locations"])
    assert all_locations[2] == {"ID": "8", "Name": "ORG", "Complete Name": "ORG"}
    assert sheets["Deployed Locations"] == {
        1: {"A": "Location", "B": "Type", "C": "Mission Code"}
    }


def test_invalid_reference_list_raises(spark, tmp_path):
    # Both files are intentionally invalid.
    write_files(
        tmp_path, {"half.xlsx": workbook([["Article"], ["A"]]), "text.xlsx": b"no zip"}
    )
    with pytest.raises(MissingColumnsError, match="ArticleCompose"):
        lists.read_substitutions(spark, f"{tmp_path}/half.xlsx")
    with pytest.raises(ValueError, match="not a readable workbook"):
        lists.read_catalog(spark, f"{tmp_path}/text.xlsx")


def test_writer_respects_arrow_slice_offsets():
    texts = ["skipped <_x0041_>", "a", "", None, "b&c", "é"]
    stream = io.BytesIO()
    xlsx.write_workbook(
        stream, [("Sheet1", [[pa.array(texts).slice(n)] for n in range(1, 6)])]
    )
    assert [
        row.get("A") for row in read_sheets(stream.getvalue())["Sheet1"].values()
    ] == [text or None for n in range(1, 6) for text in texts[n:]]
