"""End-to-end tests on a 15-line batch with hand-computed expected results."""

import pytest
from pyspark.sql.functions import isnull, lit

from quayside import Settings
from quayside.layout import CELLS, MissingColumnsError
from quayside.operators import articles, locations
from quayside.operators.conform import conform_schema
from quayside.operators.screening import accepted, screen
from quayside.operators.template import IMPORT_HEADERS, to_template
from quayside.plans.archive import Archive
from quayside.queries import reporting
from tests.support.builders import (
    ABUJA_LOCATION,
    BANGUI_LOCATION,
    make_batch,
    make_delivery,
    make_line,
    write_tables,
)
from tests.support.compare import collect_rows, values

FIRST_LINE = make_line(
    "ELAP001",
    "000123",
    pct_ref_cmde1="PO-0042",
    fct_no_facture="0098765",
    prix_vente_unit="491,96",
    sdt_dt_enlev="18/06/2026",
    code_kit="KMED001",
    garantie="24",
    marque="Acme",
    model="é" * 51,
)
LINES = [
    FIRST_LINE,
    make_line("HIDE003", "H1", " ES001MES", "ng110MES"),
    make_line("ZZZZ999", "Z1"),
    make_line("ZZZZ999", "Z2", mission="SS120MES"),
    make_line("ELAP001", "ab1"),
    make_line("elap001", " AB1", mission="SS130MES"),
    make_line("PGEN002", None, mission="NG110MES"),
    make_line(" PGEN002", "N/A", mission="NG110MES"),
    make_line(None, "S9"),
    make_line(None, "S9"),
    make_line("kmed001", "K1", qte=" 3"),
    make_line("KMED001", "K2", mission="XX100MES"),
    make_line("KMED001", "K3", "FR001XXX", "XX100MES"),
    make_line("ELAP001", "000123", "es001mes"),
    make_line("ELAP001", "E5", None, None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    paths = [
        BANGUI_LOCATION,
        "ORG/CAR/CF102-Bria-Coordination/VL_Transit_IN",
        ABUJA_LOCATION,
        "\u200b",
        "ORG/NoCode",
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        shipment_lines=make_batch(1, LINES, first_id=1),
        extract_batches=[make_delivery(1, "260622"), make_delivery(2, "260629")],
        mission_allowlist=list(enumerate(["# missions", "cf", "", " NG ", "SS"])),
        article_catalog=[
            (code,) for code in ["ELAP001", " PGEN002 ", "KHID003", "ELAP001", None]
        ],
        article_substitutions=[
            (1, "HIDE003", "WRONG"),
            (2, "HIDE003", "KHID003"),
            (3, "KHID003", "NEVER"),
            (4, "ELAP001", None),
        ],
        location_list=list(enumerate(paths, 1)),
    )


@pytest.fixture(scope="module")
def archive(spark, folder):
    return Archive(spark, folder)


def test_screening_records_all_failed_rules(archive):
    assert values(
        archive.screened.filter("keep_reasons <> ''"), "line_id", "keep_reasons"
    ) == [
        (11, "NOT ASSET"),
        (12, "NOT ASSET; NOT DEPLOYED"),
        (13, "NOT ASSET; NOT DEPLOYED; NOT DEPLOYED"),
        (14, "NOT DEPLOYED"),
        (15, "NOT DEPLOYED; NOT DEPLOYED"),
    ]


def test_accepted_lines_have_mapped_code_location_and_severity(archive):
    columns = ("line_id", "fcl_art_code", "article_check", "location", "severity")
    assert values(archive.checked, *columns) == [
        (1, "ELAP001", "Checked", BANGUI_LOCATION, "clean"),
        (2, "KHID003", "Checked", ABUJA_LOCATION, "clean"),
        (3, "ZZZZ999", "Review", BANGUI_LOCATION, "review"),
        (4, "ZZZZ999", "Review", "", "missing_location"),
        (5, "ELAP001", "Checked", BANGUI_LOCATION, "duplicate"),
        (6, "elap001", "Review", "", "duplicate"),
        (7, "PGEN002", "Checked", ABUJA_LOCATION, "duplicate"),
        (8, " PGEN002", "Checked", ABUJA_LOCATION, "duplicate"),
        (9, None, "Review", BANGUI_LOCATION, "review"),
        (10, None, "Review", BANGUI_LOCATION, "review"),
    ]


def test_line_maps_to_import_template(archive):
    import_df = (
        to_template(archive.located).filter("line_id = 1").drop("line_id", "batch_id")
    )
    assert import_df.columns == list(IMPORT_HEADERS)
    assert collect_rows(import_df) == [
        (
            "ELAP001",
            BANGUI_LOCATION,
            "In Transit",
            "000123",
            "CF160",
            "Acme",
            "é" * 50,
            "Shipped from BDO on 18/06/2026\nwithin Kit KMED001",
            "PO-0042",
            "EUR",
            "491.96",
            "0098765",
            "24 months",
            "",
        )
    ]


def test_location_audit_flags_invalid_paths_and_ambiguous_prefixes(archive):
    locations_df = archive.tables.read("location_list")
    assert collect_rows(locations.rejected_paths(locations_df)) == [(5, "ORG/NoCode")]
    audit_df = locations.audit_prefixes(locations_df)
    assert values(audit_df, "mission_prefix", "is_ambiguous") == [
        ("CF", True),
        ("NG", False),
    ]


def test_batch_notices_match_expected_text(spark, folder, tmp_path):
    notices_df = reporting.batch_notice_text(spark, folder, str(tmp_path))
    rows, [issues_path] = values(
        notices_df, "batch_id", "line_no", "text"
    ), tmp_path.glob("issues/*")
    assert len(set(values(spark.read.parquet(str(issues_path)), "line_id"))) == 8
    notice, empty_batch_notice = (
        [row[2] for row in rows if row[0] == batch_id] for batch_id in (1, 2)
    )
    assert [row[1] for row in rows] == [
        *range(1, len(notice) + 1),
        *range(1, len(empty_batch_notice) + 1),
    ]
    assert notice == [
        "Y26W25 - Batch 260622 completed - review needed",
        "",
        "15 line(s) extracted, 10 imported.",
        "REVIEW REQUIRED: 1 Kit(s) to assess; 5 row(s) with an Article Code to look up;"
        " 2 row(s) missing a Location; 4 duplicate row(s).",
        "",
        "1. Kits to break down: 1 item(s), 1 line(s)",
        "   Not imported. Register the assets inside each kit by hand.",
        "   * Article Code 'kmed001' - Mission 'CF160MES' - Qty 3",
        "",
        "2. Article codes that the catalog does not know: 3 item(s), 5 line(s)",
        "   Imported as they are. Find the right code, or add the article to the catalog.",
        "   * 'ZZZZ999': 2 line(s); serials Z1, Z2",
        "   * 'elap001': 1 line(s); serials  AB1",
        "   * '': 2 line(s); serials S9, S9",
        "",
        "3. Missions without a location: 1 item(s), 2 line(s)",
        "   Imported without a location. Enter it, or extend the location list.",
        "   * 'SS': 2 line(s); missions SS120MES, SS130MES",
        "",
        "4. Assets listed more than once: 4 item(s), 4 line(s)",
        "   The register refuses a second copy. Remove repeats or correct their serials.",
        "   * 'ELAP001': 1 line(s); serials ab1",
        "   * 'elap001': 1 line(s); serials  AB1",
        "   * 'PGEN002': 1 line(s)",
        "   * ' PGEN002': 1 line(s)",
        "",
        "Where the 15 extracted line(s) went",
        "   10 imported: 2 clean and 8 flagged",
        "   5 excluded:",
        "      1 kit(s) at a deployed mission, to break down",
        "      2 kit(s) not deployed",
        "      2 other item(s) not deployed",
        "",
        "Next step",
        "   Work through the list above, then load the import rows.",
        "",
        "Files",
        "   For the register: 10 line(s), not stored by this run",
        f"   To check: 8 line(s), table 'issues' in file:{issues_path}",
        "   Left out: 5 line(s), not stored by this run",
        "   As screened: 15 line(s), not stored by this run",
    ]
    assert (
        empty_batch_notice[0] == "Y26W26 - Batch 260629 - EMPTY EXTRACT - action needed"
    )
    assert "   For the register: none" in empty_batch_notice


def test_customer_code_rules_and_template_are_configurable(archive):
    other_customer_df = screen(
        archive.lines, archive.allowed, Settings(customer_code="es001mes")
    )
    assert values(accepted(other_customer_df), "line_id") == [14]

    rule = (isnull("pcl_no_serie_lot"), "NO SERIAL")
    screened_df = screen(archive.lines, archive.allowed, extra_rules=[rule])
    assert values(screened_df.filter("keep_reasons = 'NO SERIAL'"), "line_id") == [7, 8]

    chf_df = to_template(archive.located, overrides={"currency": lit("CHF")})
    assert set(values(chf_df, "currency")) == {"CHF"}


def test_preserves_extra_columns_and_adds_missing_optional_columns(archive):
    raw_df = (
        archive.tables.read("shipment_lines")
        .drop("marque")
        .selectExpr("1 AS `net.kg`", "*")
    )
    screened_df = screen(conform_schema(raw_df), archive.allowed)
    assert screened_df.columns == [
        "keep_reasons",
        "family",
        "batch_id",
        "line_id",
        *CELLS,
        "net.kg",
        "mission_prefix",
    ]


def test_missing_columns_error_includes_column_names(archive):
    with pytest.raises(MissingColumnsError, match="fct_cli_code_fac, pct_cli_code_liv"):
        screen(
            archive.lines.drop("pct_cli_code_liv", "fct_cli_code_fac"), archive.allowed
        )
    with pytest.raises(MissingColumnsError, match="catalog.*article_code"):
        articles.catalog_codes(
            archive.tables.read("article_catalog").drop("article_code")
        )
    with pytest.raises(MissingColumnsError, match="substitutions.*article_compose"):
        articles.substitution_map(archive.substitutions)
