"""Tests that workbooks are streamed with bounded memory, regardless of file size."""

import io
import random
import tracemalloc
import zipfile
from types import SimpleNamespace

import pyarrow as pa
import pytest

from quayside import filesystem
from quayside.sinks.xlsx import write_workbook
from quayside.sources.numbered import read_numbered_workbooks
from quayside.sources.xlsx import READ_ERRORS, FirstSheet
from tests.support.builders import workbook, write_files
from tests.support.compare import collect_rows
from tests.support.scans import capture_plans


def measure_peak_memory_mb(action) -> float:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_workbook_bytes_are_not_loaded_into_dataframe_column(spark, tmp_path):
    # The last two files are intentionally corrupt.
    files = {"1.xlsx": workbook([["Code"], ["007"]]), "2.xlsx": b"PK", "3.xlsx": b""}
    folder = write_files(tmp_path, files)
    results = []
    columns = {"code": "Code"}
    plans = capture_plans(
        spark, lambda: results.append(read_numbered_workbooks(spark, folder, columns))
    )
    assert not any("content#" in plan for plan in plans)
    assert collect_rows(results[0].rows.select("batch_id", "row_no", "code")) == [
        (1, 2, "007")
    ]
    rejected_df = (
        results[0].parts.filter("status = 'rejected'").select("batch_id", "reason")
    )
    assert sorted(collect_rows(rejected_df)) == [
        (batch_id, "unreadable: BadZipFile: File is not a zip file")
        for batch_id in (2, 3)
    ]


def test_reading_large_workbook_uses_bounded_memory(tmp_path):
    (path := tmp_path / "large.xlsx").write_bytes(workbook([["Code"], ["007"]]))
    with zipfile.ZipFile(path, "a") as package:
        package.writestr("xl/media/image1.png", random.Random(1).randbytes(32 * 2**20))

    def read_workbook() -> None:
        with filesystem.open_for_reading(str(path)) as file:
            assert list(FirstSheet(file).rows()) == [(1, {0: "Code"}), (2, {0: "007"})]

    assert measure_peak_memory_mb(read_workbook) < 8


def test_storage_error_is_not_treated_as_corrupt_workbook(monkeypatch):
    class FailingInputFile(io.BytesIO):
        def size(self) -> int:
            return 1_000

        def read_at(self, *_) -> bytes:
            raise ConnectionResetError

    fake_fs = SimpleNamespace(open_input_file=lambda _: FailingInputFile())
    monkeypatch.setattr(filesystem, "resolve", lambda path: (fake_fs, path))
    with pytest.raises(
        filesystem.StorageError
    ) as exc_info, filesystem.open_for_reading("a") as file:
        FirstSheet(file)
    assert not isinstance(exc_info.value, READ_ERRORS)


def test_writing_large_sheet_uses_bounded_memory(tmp_path):
    serials = [f"{n:030}" for n in range(10_000)]
    batches = [[pa.array(serials)] * 14] * 6
    path = tmp_path / "long.xlsx"
    with path.open("wb") as stream:
        assert (
            measure_peak_memory_mb(
                lambda: write_workbook(stream, [("Sheet1", batches)])
            )
            < 8
        )
    blocks = list(FirstSheet(path.read_bytes()).blocks())
    assert [
        text for block in blocks for text in block.in_column(13).to_pylist()
    ] == serials * 6
    assert [row_no for block in blocks for row_no in block.row_nos] == list(
        range(1, 60_001)
    )
