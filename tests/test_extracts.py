"""Tests for whole-file and block extract reads (against Python's CSV reader) and extract writes."""

import csv
import hashlib
import io
import logging
import random

import pytest
from quayside.layout import CELLS, headers
from quayside.queries import intake
from quayside.sinks.store import Store
from tests.support.builders import (
    make_delivery,
    make_extract,
    table,
    write_files,
    write_tables,
)
from tests.support.compare import local, values

# Synthetic raw CSV fields that a parser could mistake for record boundaries.
FIELDS = [
    "",
    "007",
    " é ",
    "a\\",
    '12" pipe',
    'x""y',
    '""',
    '""""',
    '"a;b"',
    '"say ""x"""',
    '"\n"',
    '"one\r\n\r\ntwo"',
    '"\n;""\n;"',
    '";\n"',
    '"a\n""b"";\n\nc\nd"',
]


def generate_edge_case_csv(seed: int) -> str:
    rng = random.Random(seed)
    records = (";".join(rng.choices(FIELDS, k=rng.randrange(1, 5))) for _ in range(25))
    body = "".join(record + rng.choice(["\n", "\r\n", "\n\n"]) for record in records)
    return "\n\r\nA;B\n" + body + rng.choice(["", "last", '"la\nst"'])


def parse_csv_records(text: str) -> list[list[str]]:
    return [
        fields
        for fields in csv.reader(io.StringIO(text, newline=""), delimiter=";")
        if fields
    ]


def test_ingests_from_landing_folder(spark, tmp_path, caplog):
    schema_drift_csv = 'WEIGHT;ART_DES1;FCL_ART_CODE\r\n3;"Réfrigérateur; 24"" ";007\r\n1;2;3;4\r\nN/A\r\n'
    landing_files = {
        "north/EXTRACTION_N_270104.csv": schema_drift_csv.encode("latin-1"),
        "north/notes.txt": b"not an extract",
        "south/EXTRACTION_S_270104.csv": b"",
    }
    output_dir = str(tmp_path / "out")
    with caplog.at_level(logging.WARNING):
        lines_df = intake.ingest_extracts(
            spark,
            "",
            output_dir,
            landing=write_files(tmp_path / "landing", landing_files),
        )
    assert values(lines_df, "row_no", "fcl_art_code", "art_des1", "model") == [
        (1, "007", 'Réfrigérateur; 24" ', None),
        (3, None, None, None),
    ]
    assert "Expected column MODEL is missing from 1 extract(s)" in caplog.text

    store = Store(spark, output_dir)
    quarantine_df = store.read("quarantine")
    assert values(quarantine_df, "feed", "line_id", "record") == [
        ("north", 2, "1;2;3;4")
    ]
    extract_paths = dict(values(store.read("audit"), "verdict", "extract_path"))
    assert (
        extract_paths.keys() == {"cannot_screen", "no_header"}
        and extract_paths["no_header"] is None
    )
    [part_file] = local(extract_paths["cannot_screen"]).iterdir()
    assert parse_csv_records(part_file.read_text(encoding="utf-8")) == [
        [*headers(CELLS), "WEIGHT", "SOURCE_FILE"],
        ["007", 'Réfrigérateur; 24" ', *[""] * 15, "3", "EXTRACTION_N_270104.csv"],
        [*[""] * 18, "EXTRACTION_N_270104.csv"],
    ]
    assert list(tmp_path.glob("out/ingested/*/week_tag=Y26W53/*.parquet"))


def test_fetch_copies_fresh_files_unchanged_and_is_idempotent(spark, tmp_path):
    inbox = [
        (*make_delivery(1, "270104", "N"), b"caf\xe9\r\n"),
        (*make_delivery(2, "261228", "N"), b"old"),
        (*make_delivery(3, "261228", "S"), b"stale"),
        (*make_delivery(4, "270105", ".."), b""),
    ]
    data_dir = write_tables(tmp_path / "data", inbox_files=inbox)
    output_dir = tmp_path / "out"
    for _ in range(2):
        intake.fetch_weekly_extract(spark, data_dir, str(output_dir))
    copies = {
        str(file.relative_to(output_dir)): file.read_bytes()
        for file in output_dir.glob("downloads/**/*")
        if file.is_file()
    }
    assert copies == {
        "downloads/N/Y26W53/EXTRACTION_N_270104.csv": b"caf\xe9\r\n",
        "downloads/~../Y26W53/EXTRACTION_.._270105.csv": b"",
    }
    assert values(Store(spark, str(output_dir)).read("taken_in"), "size_bytes") == [
        0,
        6,
    ]
