"""Test that synthetic records with extra delimiters are repaired to their original values."""

import random

import pytest

from quayside.layout import CELLS
from quayside.queries.intake import quarantined_record_repairs
from tests.support.builders import make_delivery, make_extract, make_line, write_tables
from tests.support.compare import assert_same_rows, collect_rows, run_reference_sql


def make_full_line(rng: random.Random, **overrides: str) -> dict:
    cells = {
        "art_des1": rng.choice(["Pompe", "Pompe à eau", "Radio set", "Cable 12 m"]),
        "pct_ref_cmde1": f"26/001/R{rng.randrange(999)}",
        "fct_no_facture": f"{rng.randrange(9999):08}",
        "prix_vente_unit": f"{rng.randrange(999)},50",
        "qte": str(rng.randrange(1, 9)),
        "sdt_dt_enlev": "03/01/2027",
        "marque": rng.choice(["Tadumu", "Mufezi Fils"]),
        "model": f"Zebiza {rng.randrange(99)}A",
    }
    return dict.fromkeys(CELLS) | make_line(
        serial=f"S-{rng.randrange(999)}", **cells | overrides
    )


def make_unquoted_record(cells: dict, columns, *extra_fields: str) -> bytes:
    return ";".join(
        [*(cells.get(name) or "" for name in columns), *extra_fields]
    ).encode("latin-1")


@pytest.fixture(scope="module")
def cases() -> list[tuple]:
    """Return (column order, expected line, trailing fields, split column header) tuples."""
    rng = random.Random(1)
    reversed_columns = CELLS[::-1]
    return [
        (CELLS, make_full_line(rng), ["see note", "2"], None),
        (CELLS, make_full_line(rng), [""], None),
        (CELLS, make_full_line(rng, art_des1="Radio; set"), [], "ART_DES1"),
        (
            CELLS,
            make_full_line(rng, art_des1="never;seen;like;this;(!)"),
            [],
            "ART_DES1",
        ),
        (CELLS, make_full_line(rng, marque="Mufezi;Fils"), [], "MARQUE"),
        (reversed_columns, make_full_line(rng, art_des1="Cable;12;m"), [], "ART_DES1"),
        (("note", *CELLS), make_full_line(rng, note="call;first"), [], "NOTE"),
        (
            CELLS[:-1],
            make_full_line(rng, art_des1="Radio;set", model=None),
            [],
            "ART_DES1",
        ),
    ]


def test_repairs_restore_original_values(harsh_spark, tmp_path, cases):
    rng, files = random.Random(2), []
    for file_id, (columns, expected, extra_fields, _) in enumerate(cases):
        valid_extract = make_extract([make_full_line(rng) for _ in range(20)], columns)
        files.append(
            (
                *make_delivery(file_id),
                valid_extract + make_unquoted_record(expected, columns, *extra_fields),
            )
        )
    data_path = write_tables(tmp_path, inbox_files=[*files, (*make_delivery(99), b"")])

    repairs = sorted(collect_rows(quarantined_record_repairs(harsh_spark, data_path)))
    assert [
        (row_no, joined_column, cells)
        for _, row_no, _, joined_column, _, *cells in repairs
    ] == [
        (21, joined_column, [expected[cell] for cell in CELLS])
        for _, expected, _, joined_column in cases
    ]
    assert [repair[2] for repair in repairs] == [2, 1, 1, 4, 1, 2, 1, 1]
    assert all(repair[4] > 0 for repair in repairs)
    assert_same_rows(
        repairs, run_reference_sql("quarantined_record_repairs", data_path).fetchall()
    )


def test_repair_margin_is_zero_or_null_without_training_lines(spark, tmp_path):
    files = [
        (*make_delivery(1), b"FCL_ART_CODE;QTE\nA;NULL;C"),
        (*make_delivery(2), b"X;Y\n1;2;3"),
    ]
    repairs_df = quarantined_record_repairs(
        spark, write_tables(tmp_path, inbox_files=files)
    )
    actual = collect_rows(
        repairs_df.select("file_id", "joined_column", "margin", "fcl_art_code", "qte")
    )
    assert_same_rows(actual, [(1, None, 0, "A", None), (2, None, None, None, None)])
