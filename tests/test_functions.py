"""Test column expressions against explicit cases and Python's string and date functions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quayside.functions import documents, tags, text, values
from quayside.operators import screening, template
from tests.support.compare import collect_rows


def apply(spark, inputs: list, *expressions, kind=pa.string()) -> list[tuple]:
    df = spark.createDataFrame(pa.table({"x": pa.array(inputs, kind)}))
    return collect_rows(df.select(*expressions))


CASES = {
    screening.article_family: {
        " ELAP001": "ELAP",
        "AB": "AB",
        "kmed1": "kmed",
        None: "",
    },
    screening.mission_prefix: {"\tcf160MES": "CF", "c": "C", " ": "", None: None},
    template.project_code: {" ng110MES": "ng110", "CF1": "CF1"},
    template.decimal_point: {" 491,96": "491.96", "1.234,56": "1.234.56", None: ""},
    template.warranty_label: {"24 ": "24 months", "0": "0 months", " ": "", None: ""},
    tags.date_tag: {
        "x_240715_full.csv": None,
        "x_261340.csv": "261340",
        "x_20260623.csv": "260623",
        "260623.csv.part": None,
        "260623.csv\n": None,
        "260623": None,
    },
    tags.name_date: {
        "x_240715_full.csv": date(2024, 7, 15),
        "x_261340.csv": None,
        "x_20260623.csv": None,
        "x_690101.csv": date(1969, 1, 1),
        "x_681231.csv": date(2068, 12, 31),
        "final.csv": None,
    },
    values.parse_price: {
        "491,96": Decimal("491.96"),
        "\xa010.5\n": Decimal("10.50"),
        "0": Decimal(0),
        "999999999,99": Decimal("999999999.99"),
        "1234567890": None,
        "1.234,56": None,
        "9,999": None,
        "-1": None,
        "1,": None,
        "٣": None,
        "": None,
    },
    values.parse_count: {
        " 0012": 12,
        "9999": 9999,
        "10000": None,
        "1,0": None,
        "+1": None,
    },
    values.parse_date: {
        "29/02/2024 ": date(2024, 2, 29),
        "29/02/2026": None,
        "1/2/2026": None,
        "31/12/1899": None,
        "01/01/2100": None,
        "2026-01-02": None,
        "00/01/2026": None,
    },
    text.words: {
        "Pompe 12V, étanche; POMPE": ["12v", "pompe", "étanche"],
        "--": [],
        None: [],
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    cases = CASES[function]
    assert dict(apply(spark, list(cases), "x", function("x"))) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "aéß1\u200b\ufeff\x00", max_size=5), min_size=80
    )
)
def test_whitespace_handling_matches_python(spark, cells):
    actual = apply(
        spark, cells, text.strip("x"), text.is_blank("x"), text.match_key("x")
    )
    assert actual == [
        (cell.strip(), not cell.strip(), cell.strip().upper()) for cell in cells
    ]


def test_strips_every_whitespace_character(spark):
    cells = [f"{space}7{space}" for space in [*text.WHITE_SPACE, "\u200b"]]
    actual = apply(spark, cells, text.strip("x"), values.parse_count("x"))
    assert actual == [*[("7", 7)] * len(text.WHITE_SPACE), (cells[-1], None)]


def test_null_markers_require_exact_match(spark):
    non_markers = [" NA", "na", "Null", "N/A 1"]
    df = spark.createDataFrame(
        pa.table({"odd `name`": [*text.NULL_MARKERS, *non_markers]})
    )
    cleaned_df = text.replace_null_markers(df, df.columns)
    assert [cell for [cell] in collect_rows(cleaned_df)] == [
        *[None] * len(text.NULL_MARKERS),
        *non_markers,
    ]


def test_date_and_week_tags_match_iso_calendar_over_a_century(spark):
    days = [date(1969, 1, 1) + timedelta(days=n) for n in range(0, 36_525, 3)]
    date_col = tags.parse_tag_date("x")
    actual = apply(
        spark,
        [f"{d:%y%m%d}" for d in days],
        date_col,
        tags.week_tag(date_col),
        tags.week_start(date_col),
    )
    assert actual == [
        (d, f"{d - timedelta(days=7):Y%gW%V}", d - timedelta(days=d.weekday()))
        for d in days
    ]
    assert [row[1] for row in actual] == [tags.week_tag_of(d) for d in days]


def test_iso_week_spans_year_boundary(spark):
    days = [date(2026, 12, 27), date(2027, 1, 3), date(2027, 1, 4), date(2020, 12, 28)]
    is_same_week = tags.is_same_iso_week("x", lit(date(2026, 12, 28)))
    assert apply(spark, days, is_same_week, kind=pa.date32()) == [
        (False,),
        (True,),
        (False,),
        (False,),
    ]


def test_utc_date_ignores_session_time_zone(harsh_spark):
    timestamps = [datetime(2027, 1, 3, 23, 59), datetime(1969, 12, 31, 23, 59, 59, 500)]
    actual = apply(
        harsh_spark, timestamps, tags.utc_date("x"), kind=pa.timestamp("us", "UTC")
    )
    assert actual == [(timestamp.date(),) for timestamp in timestamps]


def test_shipment_comment_includes_kit_on_second_line(spark):
    table = pa.table(
        {"sdt_dt_enlev": [None, " 18/06/2026"], "code_kit": [" ", " KMED001"]}
    )
    assert collect_rows(
        spark.createDataFrame(table).select(template.shipment_comment())
    ) == [
        ("Shipped from BDO on ",),
        ("Shipped from BDO on 18/06/2026\nwithin Kit KMED001",),
    ]


def test_format_template_preserves_literals_and_skips_nulls(spark):
    formatted = text.format_template("it's \\{x}\\ \"100%\"{' and ' || x}\n")
    assert apply(spark, ["{y}", None], formatted) == [
        ('it\'s \\{y}\\ "100%" and {y}\n',),
        ('it\'s \\\\ "100%"\n',),
    ]


def test_json_accessors_require_valid_object_and_matching_type(spark):
    # Synthetic documents, some of them intentionally malformed.
    cases = {
        '{"a": "7"}': (True, "7", None),
        ' {"a": 7}\n': (True, None, 7),
        '{"a": 7.0}': (True, None, None),
        '{"a": false}': (True, None, None),
        '{"a": 7} and more': (False, None, None),
        '{"a": 7': (False, None, None),
        '[{"a": 7}]': (False, None, None),
        '{"a": 7},"x":1': (False, None, None),
        '{"a": 7},1]garbage': (False, None, None),
        '{"a": 7},{"a": 7}': (False, None, None),
        "": (False, None, None),
    }
    document = documents.parse_json_object("x")
    field = documents.get_field(document, "a")
    expressions = (
        document.isNotNull(),
        documents.as_string(field),
        documents.as_integer(field),
    )
    assert apply(spark, list(cases), *expressions) == list(cases.values())
