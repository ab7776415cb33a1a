"""Test restarts from manually edited workbooks, and how later restarts supersede earlier ones."""

import io
import json
import logging
import os

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from quayside.layout import CELLS, headers
from quayside.operators.template import to_template
from quayside.plans.archive import Archive
from quayside.plans.corrections import export_corrected, with_source_position
from quayside.plans.delivery import FLAG_COLUMNS, deliver_workbooks
from quayside.plans.lists import list_entries, load_lists
from quayside.plans.resume import create_workbook_store
from quayside.queries import importing
from quayside.sinks.store import BATCHES, Store
from quayside.sinks.xlsx import write_workbook
from quayside.sources.lists import LIST_READERS
from tests.support.builders import (
    ABUJA_LOCATION,
    BANGUI_LOCATION,
    DEFAULT_LISTS,
    make_batch,
    make_january_timestamp,
    make_line,
    make_screened_workbook,
    workbook,
    write_files,
    write_tables,
)
from tests.support.compare import local, collect_rows, values
from tests.support.sheets import key_cells_by_header, read_sheets

# Intentionally invalid XLSX content.
CORRUPT_WORKBOOK = b"not a zip"


def read_single_sheet(path) -> dict:
    [sheet] = read_sheets(path.read_bytes()).values()
    return sheet


def read_output_manifests(output_dir) -> list[dict]:
    return [
        json.loads(file.read_text())
        for file in sorted(output_dir.glob("manifests/*/*/*.json"))
    ]


def make_validated_workbook(lines: list[dict], columns=CELLS) -> bytes:
    rows = (
        ["NOT ASSET", *map(row.get, columns), row.get("check", "Checked")]
        for row in lines
    )
    return workbook([["Keep?", *headers(columns), "Article Code Check"], *rows])


def test_unreadable_newer_workbook_withdraws_previous_import(spark, tmp_path):
    valid_workbook = make_screened_workbook([make_line()])
    write_tables(tmp_path / "data", **DEFAULT_LISTS)
    for versions in (
        [(1, "N", valid_workbook), (2, "S", valid_workbook)],
        [(3, "N", CORRUPT_WORKBOOK)],
    ):
        rows = [
            (n, feed, "A4_270104.xlsx", make_january_timestamp(n), content)
            for n, feed, content in versions
        ]
        data_path = write_tables(tmp_path / "data", review_workbooks=rows)
        importing.resume_from_workbooks(spark, data_path, str(tmp_path / "out"))
    assert values(
        create_workbook_store(spark, str(tmp_path / "out")).read("import"), "batch_id"
    ) == [2]
    withdrawn, active = read_output_manifests(tmp_path / "out")
    assert (withdrawn["outcome"], active["total_rows"]) == ("withdrawn", 1)
    assert withdrawn["reason"].startswith("unreadable")


def test_export_preserves_corrected_codes_and_checks_across_batch(spark, tmp_path):
    prefixes = Archive(spark, write_tables(tmp_path / "data", **DEFAULT_LISTS)).prefixes
    store = Store(spark, str(tmp_path / "out"))
    first_part = [
        make_line("HIDE003"),
        make_line("KNEW", mission=None),
        make_line("ELAP001", check=" Review"),
    ]
    files = {
        "A5_EXTRACTION_7_1.xlsx": make_validated_workbook(first_part),
        "more/A5_EXTRACTION_7_2.xlsx": make_validated_workbook(
            [make_line("hide003 ", check="review")]
        ),
        "A5_EXTRACTION_8_1.xlsx": make_validated_workbook([make_line(mission="SS1")]),
        "A5_EXTRACTION_9_1.xlsx": make_validated_workbook(
            [make_line()], CELLS[1:4] + CELLS[5:]
        ),
    }
    export_corrected(write_files(tmp_path / "first", files), prefixes, store)
    import_df = with_source_position(store.read("import"))
    assert values(
        import_df, "batch_id", "file_no", "row_no", "article_code", "severity"
    ) == [
        (7, 1, 2, "HIDE003", "duplicate"),
        (7, 1, 3, "KNEW", "clean"),
        (7, 1, 4, "ELAP001", "review"),
        (7, 2, 2, "hide003 ", "duplicate"),
        (8, 1, 2, "ELAP001", "missing_location"),
    ]
    assert values(store.read("rejected"), "batch_id", "reason") == [
        (9, "missing columns: FCL_ART_CODE, FCT_NO_FACTURE")
    ]
    batch_7_manifest, batch_8_manifest = read_output_manifests(tmp_path / "out")
    [export_path] = local(batch_7_manifest["a6_path"]).iterdir()
    assert (
        len(key_cells_by_header(read_single_sheet(export_path)))
        == batch_7_manifest["total_rows"]
        == 4
    )

    rerun_dir = write_files(
        tmp_path / "second", {"A5_EXTRACTION_7_1.xlsx": CORRUPT_WORKBOOK}
    )
    export_corrected(rerun_dir, prefixes, store)
    assert values(store.read("import"), "batch_id") == [8] and not read_single_sheet(
        export_path
    )
    assert [
        manifest.get("outcome", manifest)
        for manifest in read_output_manifests(tmp_path / "out")
    ] == [
        "withdrawn",
        batch_8_manifest,
    ]


def test_rescreening_replaces_previous_output(spark, tmp_path):
    header = ["WEIGHT", "PCT_CLI_CODE_LIV", "Keep?", "FCT_CLI_CODE_FAC", "FCL_ART_CODE"]
    populated = workbook([header, ["3", "CF1", "NO", "ES001MES", "KIT1"]])
    empty = workbook([header])
    output_dir = tmp_path / "out"

    def rescreen(workbook_id: int, content: bytes) -> list[tuple]:
        rows = [
            (
                workbook_id,
                "N",
                "A3_EXTRACTION_N_270104.xlsx",
                make_january_timestamp(workbook_id),
                content,
            )
        ]
        data_path = write_tables(
            tmp_path / "data", review_workbooks=rows, **DEFAULT_LISTS
        )
        return collect_rows(
            importing.screen_from_workbooks(spark, data_path, str(output_dir))
        )

    assert rescreen(1, populated) == [
        (1, 2, "screened", "NOT ASSET", "KIT1", "CF", "KIT1", None)
    ]
    [screened_path] = output_dir.glob("screened_xlsx/N/*/A4_EXTRACTION_N_270104_1.xlsx")
    assert [
        list(row.values()) for row in read_single_sheet(screened_path).values()
    ] == [
        [
            "Keep?",
            "Family",
            "WEIGHT",
            "PCT_CLI_CODE_LIV",
            "FCT_CLI_CODE_FAC",
            "FCL_ART_CODE",
        ],
        ["NOT ASSET", "KIT1", "3", "CF1", "ES001MES", "KIT1"],
    ]
    assert rescreen(2, empty) == [(2, 0, "empty_extract", *[None] * 5)]
    assert local(read_output_manifests(output_dir)[0]["a3_path"]).read_bytes() == empty
    assert rescreen(3, workbook([header[1:3], ["CF1"]]))[0][:3] == (
        3,
        0,
        "cannot_screen",
    )
    store = create_workbook_store(spark, str(output_dir))
    assert not read_single_sheet(screened_path) and store.read("screened").isEmpty()
    assert values(store.read(BATCHES), "reason") == [
        "missing columns: FCL_ART_CODE, FCT_CLI_CODE_FAC"
    ]
    assert [manifest["outcome"] for manifest in read_output_manifests(output_dir)] == [
        "withdrawn"
    ]


def test_flagged_lines_reference_correct_workbook_rows(harsh_spark, tmp_path):
    lines = [
        make_line(),
        make_line("KIT"),
        make_line("NEW", "\x07"),
        make_line(serial="2"),
        make_line(mission="SS1"),
    ]
    archive = Archive(
        harsh_spark,
        write_tables(tmp_path, shipment_lines=make_batch(1, lines), **DEFAULT_LISTS),
    )
    import_df = to_template(archive.checked, FLAG_COLUMNS)
    store = Store(harsh_spark, f"{tmp_path}/out")
    deliver_workbooks(
        store,
        import_df.select("batch_id").distinct(),
        {"import": import_df},
        max_rows=2,
    )
    flagged = store.read("flagged_rows").orderBy("line_id").collect()
    assert [
        (row.line_id, row.file_no, row.sheet_row, row.severity) for row in flagged
    ] == [
        (101, 1, 2, "duplicate"),
        (103, 1, 3, "review"),
        (105, 2, 3, "duplicate"),
    ]
    for row in flagged:
        cells = key_cells_by_header(read_single_sheet(local(row.path)))[row.sheet_row]
        assert cells["Article Code"] == row.article_code
        assert cells.get("Serial number") == row.serial_number


def test_list_load_combines_workbook_parts_and_is_atomic(spark, tmp_path, caplog):
    header = ["ArticleCompose", "Article"]
    files = {
        "article_catalog": workbook(
            [["x", "Article Code"], [None, " a"], [None, "a"], ["1", " "]]
        ),
        "article_substitutions/list_2.xlsx": workbook(
            [header, ["X", "NA"], ["OLD", "A "]]
        ),
        "article_substitutions/list_10.xlsx": workbook([header, ["NEW", "A"]]),
        "location_list": workbook(
            [[ABUJA_LOCATION], [BANGUI_LOCATION], ["/cf9"], ["nowhere"]]
        ),
        "mission_allowlist": b"# none\r\r\n",
    }
    write_files(tmp_path, files)
    paths = {name: f"{tmp_path}/{name}" for name in LIST_READERS}
    store = Store(spark, f"{tmp_path}/out")
    with caplog.at_level(logging.WARNING):
        load_lists(paths, store)
    assert all(
        text in caplog.text
        for text in ("is empty", "ambiguous_prefix", "unusable_path")
    )
    with pytest.raises(AnalysisException, match="absent.xlsx"):
        load_lists(paths | {"location_list": f"{tmp_path}/absent.xlsx"}, store)
    assert sorted(collect_rows(list_entries(store))) == [
        ("catalog", "", None, 1),
        ("catalog", "a", None, 2),
        ("locations", "CF", BANGUI_LOCATION, 2),
        ("substitutions", "A", "NEW", 2),
    ]


def make_validated_part(lines: list[dict], n_parts: int) -> bytes:
    """Build a workbook with the library's writer, which records the batch's total part count."""
    columns = [[cell.upper(), *(row.get(cell) for row in lines)] for cell in CELLS]
    columns.append(["Article Code Check", *["Checked"] * len(lines)])
    write_workbook(
        stream := io.BytesIO(), [("A5", [list(map(pa.array, columns))])], n_parts
    )
    return stream.getvalue()


@pytest.mark.parametrize(
    ("names", "complaint"),
    [
        (["one.xlsx", "other.xlsx"], r"one\.xlsx and .*other\.xlsx are both part 1"),
        (["list_1.xlsx", "list_3.xlsx"], "part 2 of the list's 3 workbooks is absent"),
    ],
)
def test_duplicate_or_missing_list_part_raises_descriptive_error(
    spark, tmp_path, names, complaint
):
    folder = write_files(
        tmp_path, dict.fromkeys(names, make_validated_part([make_line()], 3))
    )
    with pytest.raises(ValueError, match=complaint):
        LIST_READERS["location_list"](spark, folder)
