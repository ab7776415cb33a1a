"""Check physical plans for performance regressions that run times on small data would not reveal."""

import io
import re
from contextlib import redirect_stdout

import pytest

from quayside.distributed import bloom
from quayside.operators.articles import substitute
from quayside.operators.template import to_template
from quayside.plans.archive import Archive
from quayside.queries import importing, intake
from tests.support.builders import (
    DEFAULT_LISTS,
    make_batch,
    make_delivery,
    make_extract,
    make_line,
    write_tables,
)
from tests.support.compare import collect_rows, values
from tests.support.scans import capture_plans, count_table_scans, capture_stages

SLOW_OPERATOR_PATTERN = (
    "Python|InArrow|InPandas|CartesianProduct|NestedLoop|SinglePartition"
)


def get_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):\w", " ".join(re.findall("ReadSchema: (.*)", plan))))


def test_checks_and_template_mapping_do_not_shuffle_lines(spark, data_dir):
    plan = get_plan(to_template(Archive(spark, data_dir).checked, keep=["severity"]))
    assert not re.search(f"{SLOW_OPERATOR_PATTERN}|SortMergeJoin|Window", plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any(
        "line_id" in columns for columns in shuffle_inputs
    )


def test_non_broadcast_lookups_use_one_salted_shuffle_by_article(harsh_spark, data_dir):
    plan = get_plan(Archive(harsh_spark, data_dir).validated)
    assert "Broadcast" not in plan
    keys = re.findall(
        r"Exchange\nInput .*art_des1.*\nArguments: hashpartitioning\((.*?)\)", plan
    )
    article_keys = [key for key in keys if "mission_prefix" not in key]
    assert len(article_keys) == 1 and all("_salt" in key for key in keys)


def test_small_extracts_are_scanned_once(spark, tmp_path):
    data_path = write_tables(
        tmp_path, inbox_files=[(*make_delivery(1), make_extract([make_line()]))]
    )
    assert (
        count_table_scans(
            spark, "inbox_files", lambda: intake.extract_file_audit(spark, data_path)
        )
        == 1
    )


def test_large_substitution_map_shuffles_only_candidate_matches(harsh_spark):
    code_expr = (
        "IF(id % 3 = 0, NULL, IF(id % 3 = 1, 'HOT', ' C' || id)) AS fcl_art_code"
    )
    lines_df = harsh_spark.range(90_000).selectExpr(
        "id AS line_id", "id % 7 AS batch_id", code_expr
    )
    mapping_df = harsh_spark.range(3_000).selectExpr(
        "'C' || id AS article", "'T' || id AS target"
    )
    substituted_df = substitute(lines_df, mapping_df)
    actual = []
    stages = capture_stages(
        harsh_spark, lambda: actual.extend(collect_rows(substituted_df))
    )
    n_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    assert 3_000 + 1_000 <= n_shuffled < 3_000 + 1_000 + 0.02 * 29_000
    assert sorted(actual) == [
        (
            n,
            n % 7,
            *[(None, False), ("HOT", False), (f" C{n}", False), (f"T{n}", True)][
                case_index
            ],
        )
        for n in range(90_000)
        for case_index in [n % 3 + (n % 3 == 2 and n < 3_000)]
    ]


def test_overloaded_bloom_filter_respects_size_limit_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 16)
    keys_df = spark.range(0, 1_000, 2).selectExpr("id AS a", "string(id % 5) AS c")
    bloom_filter = bloom.KeyFilter.of(keys_df, ["a", "c"], 500)
    df = spark.range(1_000).selectExpr(
        "id AS a", "string(id % 5) AS c", "id AS `odd.name`"
    )
    candidates, unmatched = (
        set(values(split_df, "a")) for split_df in bloom_filter.split(df)
    )
    assert (
        bloom_filter.words.count() == 16
        and unmatched
        and len(candidates) + len(unmatched) == 1_000
    )
    assert candidates >= set(range(0, 1_000, 2))


def test_import_with_large_lookups_avoids_extra_full_shuffles(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    serials = [f"{n * 2654435761**2:x}" for n in range(60_000)]
    lines = [make_line(serial=serial) for serial in [*serials, *serials[:2_000]]]
    lines += [
        make_line("HIDE003"),
        make_line(None),
        *(make_line(f"Z{serial}") for serial in serials[:2_000]),
    ]
    catalog = [
        *DEFAULT_LISTS["article_catalog"],
        *((serial,) for serial in serials[:6_000]),
    ]
    data_path = write_tables(
        tmp_path,
        shipment_lines=make_batch(1, lines),
        extract_batches=[make_delivery(1)],
        **DEFAULT_LISTS | {"article_catalog": catalog},
    )
    results = []
    stages = capture_stages(
        session, lambda: results.append(importing.asset_import(session, data_path))
    )
    # Expect two full shuffles: one to repartition the lines by batch and one to count their keys.
    assert sum(stage.shuffleWriteRecords() > 50_000 for stage in stages) == 2
    assert sorted(collect_rows(results[0].groupBy("severity").count())) == [
        ("clean", 58_001),
        ("duplicate", 4_000),
        ("review", 2_001),
    ]
    assert results[0].where("article_code = 'KHID003'").count() == 1


def test_review_export_joins_large_lookups_once_with_shuffled_hash_join(
    harsh_spark, tmp_path
):
    lines = make_batch(1, [make_line(), make_line("HIDE003"), make_line("KMED001")])
    data_path = write_tables(tmp_path, shipment_lines=lines, **DEFAULT_LISTS)
    plans = capture_plans(
        harsh_spark, lambda: importing.review_workbook_export(harsh_spark, data_path)
    )
    join_strategies = (
        set(re.findall(r"\) (\w+Join).*\nLeft keys .*_article#", plan))
        for plan in plans
    )
    assert list(filter(None, join_strategies)) == [{"ShuffledHashJoin"}]


def test_row_flagging_prunes_unused_columns(harsh_spark, tmp_path):
    lines = make_batch(
        1,
        [make_line(), make_line("KMED001"), make_line("HIDE003"), make_line("ZZZZ999")],
    )
    data_path = write_tables(tmp_path, shipment_lines=lines, **DEFAULT_LISTS)
    results = []
    plans = capture_plans(
        harsh_spark,
        lambda: results.append(importing.flagged_workbook_rows(harsh_spark, data_path)),
    )
    [full_scan_plan] = [plan for plan in plans if "model" in get_scanned_columns(plan)]
    assert "import_workbooks" in full_scan_plan
    assert collect_rows(results[0].select("sheet_row", "article_code")) == [
        (4, "ZZZZ999")
    ]
