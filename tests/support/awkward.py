"""Generate a complete data folder dense with edge cases and ties.

All data is synthetic, including the corrupt files and documents. Values come from small
pools, so keys collide often and the data is skewed toward one batch, article and serial.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from quayside.layout import CELLS
from quayside.sources.manifests import ISSUE_KEYS, REQUIRED_KEYS
from tests.support.builders import make_extract, make_screened_workbook, write_tables

BLANKS = [None, "", " ", "\t\xa0", "N/A", "NA", " NA", "nan", "null"]
CODES = [
    "ELAP001",
    "elap001",
    " ELAP001\t",
    "ELAP002",
    "ELAP0011",
    "ELAP01",
    "ELPA001",
    "ÉLAP005",
    "HIDE003",
    "KHID003",
    "kmed001",
    "KMED001",
    "KBOX002",
    " KBOX002",
    "O'NEIL0",
    "A",
    "AA",
    "ZZ😀5",
    "LOOP1",
    "LOOP2",
    "SELF",
    *(f"HOP{n}" for n in range(12)),
]
SERIALS = [
    "007",
    "7",
    "0-7",
    "ab1",
    " AB1",
    "A.B/1",
    "é 1",
    "É1",
    "000",
    "S'1",
    "a, b",
    "K1",
    "K2",
]
INVOICES = ["001", "1", " 001", "a1", "A1"]
CUSTOMERS = [" ES001MES", "es001mes", "FR1", None]
MISSIONS = [
    "cf160MES",
    " CF161MES",
    "NG110MES",
    "NA100MES",
    "XX100MES",
    "C",
    "ZI1",
    "ss120mes",
    *(f"SS12{n}MES" for n in range(7)),
]
PRICES = [
    "10,00",
    "10.5",
    " 100 ",
    "1",
    "0",
    "0,01",
    "1.234,56",
    "999999999,99",
    "1234567890",
    "9,999",
]
DATES = [
    "31/01/2026",
    "29/02/2024",
    "31/02/2026",
    "07/01/2026",
    " 28/12/2026 ",
    "03/01/2027",
    "1/2/2026",
    "01/01/1899",
    "07/04/2026",
    "18/06/2026\n",
]
WORDS = "pump valve étanche 12V kit tank blue steel 90 l min solar lamp wide".split()
TAGS = [
    "270104",
    "270105",
    "261228",
    "261214",
    "261340",
    "690101",
    "270111",
    "20270104",
    "latest",
]
PATHS = [
    "Org/CAR/CF101-Bangui-Coordination/VL_Transit_IN",
    "Org/CAR/CF102-Bria-Coordination/VL_Transit_IN",
    " Org/NGA/ng111-Abuja coordination/VL_Transit_IN\u200b ",
    "Org/NGA/NG111 coordination/VL_Transit_IN",
    "Org/CAR/cf101-Bangui-Coordination",
    "Org//SS150-Field/VL_Transit_IN",
    "VL_Transit_IN",
    "Org/",
    "Org/x/ABC1/NA12/CF3",
    "Org//VL_Transit_IN",
    "Coordination",
    "Org",
    "org/CAR ",
    "\u200b",
    "///",
]
START = datetime(2026, 12, 27, 12, tzinfo=UTC)


class RandomValueGenerator(random.Random):
    def mostly(self, default, alternatives, probability=0.5):
        return default if self.random() < probability else self.choice(alternatives)

    def ids(self, n: int) -> list[int]:
        """Return ``n`` unique IDs, including negative and widely spaced values."""
        return self.sample(
            [*range(-n, n), *(step * 40_009 for step in range(n, 2 * n))], n
        )

    def instant(self) -> datetime:
        offset = timedelta(hours=self.choice([0, 0, 11, 12, 24, 36, 180, 348, 400]))
        return (
            START
            + offset
            + timedelta(microseconds=self.choice([0, 0, 0, 1, 1_500_000]))
        )

    def description(self) -> str | None:
        words = WORDS[: self.choice([1, 4, 5, 6, 9, 10, 11, 12, 13, 14])]
        sampled = [word for word in words if self.random() > 0.1]
        return self.mostly(
            self.choice([", ", " ", "\n"]).join(sampled), [*BLANKS, "--", "PUMP"], 0.8
        )

    def cells(self) -> dict:
        if self.random() < 0.03:
            return {cell: self.choice(BLANKS[:6]) for cell in CELLS}
        return {
            "fcl_art_code": self.mostly("ELAP001", CODES + BLANKS, 0.3),
            "art_des1": self.description(),
            "pcl_no_serie_lot": self.mostly(
                f"U{self.randrange(400)}", SERIALS + BLANKS, 0.3
            ),
            "pct_ref_cmde1": self.choice(
                ["PO;1", 'say "x"', "a\\b", "_x0041_", "<&>", *BLANKS]
            ),
            "fct_no_facture": self.choice([*INVOICES, f"{self.random()}", None]),
            "fct_cli_code_fac": self.mostly("ES001MES", CUSTOMERS, 0.8),
            "pct_cli_code_liv": self.mostly("CF160MES", MISSIONS + BLANKS[:4], 0.4),
            "prix_vente_unit": self.choice(PRICES + BLANKS[:3]),
            "qte": self.choice(["1", " 3 ", "9999", "10000", "0", "1,0", *BLANKS[:5]]),
            "sdt_dt_enlev": self.choice(DATES + BLANKS[:3]),
            "code_kit": self.choice(
                ["KMED001", "kbox002 ", "KHID003", "ELAP001", *BLANKS[:5]]
            ),
            "kit_no_serie_lot": self.choice(["K1", "k2", "007", "ab1", None, "N/A"]),
            "kit_lot_no": self.choice(["01", None]),
            "date_fabrication": self.choice(DATES + BLANKS),
            "garantie": self.choice(
                ["0", "1", "12", " 12", "15", "9999", "x", *BLANKS[:3]]
            ),
            "marque": self.choice(["Acme", " Acme & Fils", *BLANKS]),
            "model": self.choice(
                ["007", "é" * 50, "😀" * 51, " " * 60, "a\r\nb", *BLANKS]
            ),
        }

    def extract_name(self, feed: str) -> str:
        suffix = self.mostly(".csv", ["_v2.csv", ".CSV", ".csv.part"], 0.85)
        return f"EXTRACTION_{feed}_{self.mostly('270104', TAGS, 0.4)}{suffix}"

    def some_cells(self) -> list[str]:
        return self.mostly(
            list(CELLS), [self.sample(CELLS, n) for n in (12, 15, 16, 17)]
        )


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = RandomValueGenerator(seed)
    chain = [(f"HOP{n}", f"HOP{n + 1}") for n in range(11)]
    pairs = [
        (rng.choice(CODES[2:18] + BLANKS), rng.choice(CODES + BLANKS))
        for _ in range(14)
    ]
    pairs += [
        *chain,
        ("HIDE003", "KHID003"),
        ("LOOP1", "LOOP2"),
        ("LOOP2", "LOOP1"),
        ("SELF",) * 2,
    ]
    allowlist = [
        "# missions",
        "cf",
        " NG\xa0",
        "SS",
        "SS",
        "NA",
        "",
        " # XX",
        "ZI1",
        "QQ # soon",
    ]
    return write_tables(
        folder,
        shipment_lines=_generate_lines(rng),
        extract_batches=[
            (batch_id, feed, rng.extract_name(feed), rng.instant())
            for batch_id, feed in enumerate(rng.choices(["N", "S/W"], k=16), 1)
        ],
        inbox_files=_generate_inbox_files(rng),
        review_workbooks=_workbooks(rng),
        run_manifests=_generate_manifests(rng),
        file_listing=_generate_listing(rng),
        erp_pages=_pages(rng),
        article_catalog=[
            (
                rng.choice(CODES[:9] + BLANKS + ["AAA", "ZZ5", "HOP11"]),
                rng.description(),
                rng.choice(["local", None]),
                rng.choice(["Power", "power ", "Water", *BLANKS[:5]]),
            )
            for _ in range(30)
        ],
        article_substitutions=[
            (n, *pair) for n, pair in zip(rng.ids(len(pairs)), pairs)
        ],
        stock_locations=[
            (n, None, rng.choice(PATHS + BLANKS), None) for n in rng.ids(60)
        ],
        location_list=[
            (n, rng.choice(PATHS[:5] + PATHS[6:] + BLANKS)) for n in rng.ids(30)
        ],
        mission_allowlist=list(enumerate(allowlist)),
    )


def _generate_lines(rng: RandomValueGenerator) -> list[dict]:
    pool = [rng.cells() for _ in range(900)]
    batch_ids = [*range(2, 13), 99]
    lines = [
        {
            "line_id": line_id,
            "batch_id": rng.mostly(1, batch_ids, 0.35),
            **rng.choice(pool),
        }
        for line_id in rng.ids(1500)
    ]
    return [
        *lines,
        {"line_id": 2**62, "batch_id": 13, "qte": " ", "model": "N/A"},
        {"line_id": 2**62 + 1, "batch_id": 14, "fcl_art_code": "KMED001"},
    ]


def _generate_inbox_files(rng: RandomValueGenerator) -> list[tuple]:
    trailers = [b"", b"\r\n\n", b"X1;short", b" \n", b";" * 30 + b"\nX2\n", b';;""\r\n']

    def generate_content() -> bytes:
        lines = [
            {
                cell: text and text.replace("😀", "ÿ")
                for cell, text in rng.cells().items()
            }
            for _ in range(rng.choice([0, 1, 1, 3, 25]))
        ]
        columns = rng.some_cells() + rng.choice(
            [[], ["weight"], ["qte", "a;b", "weight"]]
        )
        trailer = rng.choice(trailers)
        return rng.mostly(
            make_extract(lines, columns) + trailer, [b"", b"\r\n", b"junk"], 0.9
        )

    feeds = (f"F{rng.randrange(40)}" for _ in range(70))
    return [
        (file_id, feed, rng.extract_name(feed), rng.instant(), generate_content())
        for file_id, feed in zip(rng.ids(70), feeds)
    ]


def _workbooks(rng: RandomValueGenerator) -> list[tuple]:
    reasons = [
        " ",
        "N/A",
        "NOT ASSET",
        " not asset",
        "NOT DEPLOYED",
        "NOT DEPLOYED; NOT ASSET",
        "ask Sam",
    ]

    def generate_content() -> bytes:
        n_lines = rng.randrange(20)
        lines = [
            {**rng.cells(), "keep": rng.mostly(None, reasons)} for _ in range(n_lines)
        ]
        valid_content = make_screened_workbook(lines, rng.some_cells())
        return rng.mostly(valid_content, [valid_content[:-40], b""], 0.85)

    return [
        (
            n,
            rng.choice("AB"),
            f"A4_X_{rng.choice(TAGS)}.xlsx",
            rng.instant(),
            generate_content(),
        )
        for n in rng.ids(24)
    ]


def _generate_manifests(rng: RandomValueGenerator) -> list[tuple]:
    def generate_issue():
        code = rng.choice(["A", "a", "", "O'NEIL"])
        value = rng.choice(["1", " 1", " ", "", "S'1"])
        separator = rng.choice([" - ", "\n", " prefix 'NG' or "])
        return rng.choice(
            [
                f"See Article Code '{code}' (Serial '{value}') now",
                "other wording",
                5,
                None,
                f"Article Code '{code}' (Project Code '{value}'){separator}prefix 'CF'",
            ]
        )

    def generate_body() -> str:
        outcome = rng.mostly("completed", list(REQUIRED_KEYS))
        counts = [0, 0, 1, 3, -1, 2.0, "4", True, None]
        payload = {key: rng.choice(counts) for key in REQUIRED_KEYS[outcome]}
        payload["outcome"] = rng.mostly(outcome, ["Empty_Extract", None, 1], 0.9)
        payload["date_tag"] = rng.choice([*TAGS[:6], 270104, None])
        for key in ISSUE_KEYS.values():
            issues = [generate_issue() for _ in range(rng.randrange(9))]
            payload[key] = rng.mostly(issues, [None, "[]"], 0.8)
        text = json.dumps(
            {k: v for k, v in payload.items() if rng.random() > 0.02}, indent=2
        )
        return rng.mostly(
            text, [text[:-2], f"{text} x", f"[{text}]", "", "null", "{}"], 0.85
        )

    return [
        (n, rng.choice("AB"), "any.json", rng.instant(), generate_body())
        for n in rng.ids(80)
    ]


def _generate_listing(rng: RandomValueGenerator) -> list[tuple]:
    name_templates = [
        "EXTRACTION_F_{}.csv",
        "EXTRACTION_F_{}.csv",
        "A1_EXTRACTION_F_{}.csv",
        "A2_EXTRACTION_F_{}.txt",
        *(
            f"{stage}_EXTRACTION_F_{{}}.xlsx"
            for stage in ("A3", "A4", "A5", "A5B", "A6", "A7")
        ),
        *(f"A{stage}_META_EXTRACTION_F_{{}}.json" for stage in (3, 5, 6, 6)),
        "A4_EXTRACTION_F_{}.csv",
        "A4_EXTRACTION_F_{} (1).xlsx",
        "{}.é_1",
        "articles.xlsx",
        "location.xlsx",
    ]
    return [
        (
            entry_id,
            rng.mostly("A", [f"F{n}" for n in range(25)], 0.6),
            rng.choice(["downloads", "work", "output", "templates"]),
            rng.choice([None, None, "Y26W53", "Y26W52", "Y26W53/old", ""]),
            rng.choice(name_templates).format(rng.mostly("270104", TAGS)),
            rng.choice([0, 1, 1, 1]),
            rng.instant(),
            rng.mostly(None, [START, rng.instant()], 0.3),
        )
        for entry_id in rng.ids(700)
    ]


def _pages(rng: RandomValueGenerator) -> list[tuple]:
    def generate_record():
        fields = {
            "id": rng.mostly(rng.randrange(6), [None, "3", 2.0, False], 0.85),
            "default_code": rng.mostly("ELAP002", [*CODES, *BLANKS, False, 7], 0.6),
            "name": rng.mostly("Pump", [False, None, "é\n"], 0.9),
            "categ_id": rng.mostly("Power", [[4, "Power"], False], 0.9),
            "complete_name": rng.choice([*PATHS, False]),
        }
        return rng.mostly(fields, [None, 5, {}], 0.95)

    def generate_body() -> str:
        result = {
            "length": rng.choice([0, 2, 4, 4, 12, None, "99", 99.0]),
            "records": rng.mostly(
                [generate_record() for _ in range(rng.randrange(7))], [None, {}], 0.97
            ),
        }
        text = json.dumps({"result": result})
        with_error = json.dumps({"result": result, "error": None})
        return rng.mostly(text, [text[:-1], "<html>", with_error], 0.93)

    pages = [
        (company, model, pull_id, rng.choice([0, 200, 200, 400, 90_000]))
        for company in range(5)
        for model in ("product", "location", "partner")
        for pull_id in range(rng.randrange(7))
        for _ in range(rng.randrange(1, 4))
    ]
    return [
        (n, *page, rng.instant(), generate_body())
        for n, page in zip(rng.ids(len(pages)), pages)
    ]
