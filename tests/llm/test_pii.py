"""All addresses and numbers in this file are synthetic test data."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from quayside.llm import pii, queries
from quayside.llm.boosting import fit_trees
from quayside.llm.pii_candidates import KINDS
from quayside.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(
        generate_synthetic_examples(
            documents(spark, [(n, generate_text(n, 50)) for n in range(50)])
        )
    )


def redact_texts(spark, model, texts: list[str | None]) -> list[str | None]:
    docs = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "spans found f c s i hits gaps"
    )
    return [row.text for row in sorted(pii.redact_pii(docs, model).collect())]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *"a . @ - + ( ) 1 25 256 007 é 😀 x.y@b.c 1.2.3.4 4111111111111111 +15550100199".split(),
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "4111111111111111@1.2.3.4",
        "1" * 500 + ".1.1.1",
    ]
    rows = [*enumerate(texts), (None, "a@b.c"), (None, "a@b.c")]
    result = pii.detect_pii(documents(spark, rows), model).collect()
    assert len(result) == len(rows)
    for row in result:
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.base
        ] == find_base_spans(row.text)
        sort_keys = [(span.start, KINDS.index(span.kind)) for span in row.spans]
        assert sort_keys == sorted(sort_keys)


def test_model_redacts_pii_missed_by_base_patterns(spark, model):
    cases = {
        "Write to ada [at] example [dot] org today": "Write to [EMAIL] today",
        "😀 zoé.martin@example.fr, merci": "😀 [EMAIL], merci",
        "It came from 2001:db8::7 twice": "It came from [IP] twice",
        "Ask at the desk, (415) 555-0132.": "Ask at the desk, [PHONE].",
        "so +1 (314) 555-0132 4111111111111111 then": "so [PHONE] [CARD] then",
        "my phone is 415-555-0132": "my phone is [PHONE]",
        "Visa: 4111 1111 1111 1112 (mistyped)": "Visa: [CARD] (mistyped)",
    }
    assert redact_texts(spark, model, list(cases)) == list(cases.values())


def test_non_pii_numbers_and_edge_cases_are_not_redacted(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "Invoice no. 415-555-0132 of 2026-03-14 at 12:30:45",
        "order 4111 1111 1111 1112 and then 2428694969355626 came to 1 234 567",
        "Version 2.0, build 10.0.19041.1234, ISBN 978-3-16-148410-0, pears @ 1.25",
    ]
    assert redact_texts(spark, model, texts) == texts


def test_overlapping_and_adjacent_spans_are_fully_redacted(spark, model):
    texts = [
        "a@b.c",
        "<4111111111111111@1.2.3.4>",
        "1.2.3.4+15550100199",
        "😀 a@b.c é a@b.c!",
    ]
    expected = ["[EMAIL]", "<[EMAIL]>", "[IP][PHONE]", "😀 [EMAIL] é [EMAIL]!"]
    assert redact_texts(spark, model, texts) == expected


def test_redaction_handles_long_runs_and_many_spans(spark, model):
    runs = ["a" * 300_000 + " 1", "1" * 300_000, "1 " * 100_000]
    texts = [*runs, "x@y" + ".z" * 100_000, "é a@b.c " * 10_000]
    assert redact_texts(spark, model, texts) == [
        *runs,
        "[EMAIL]",
        "é [EMAIL] " * 10_000,
    ]


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, data_dir, model):
    docs = pii.redact_pii(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_empty_input_returns_no_rows_and_empty_training_set_raises(spark):
    empty_df = documents(spark, [])
    assert (
        pii.detect_pii(
            empty_df, pii.fit(generate_synthetic_examples(empty_df))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="too few"):
        pii.fit(generate_synthetic_examples(empty_df, size=0))


def test_pii_report_counts_and_includes_base_spans(spark, data_dir):
    result_df = queries.report_pii(spark, data_dir)
    actual_by_id = {row[0]: row for row in collect_rows(result_df)}
    expected = []
    for doc_id, text in read_sample_table(data_dir, "documents", "doc_id", "text"):
        spans = find_base_spans(text)
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        expected.append(
            (doc_id, *counts, sha256(",".join(span_strings).encode()).hexdigest())
        )
        assert set(span_strings) <= set(actual_by_id[doc_id][-1].split(","))
        assert re.search("[0-9@]", text) or not actual_by_id[doc_id][-1]
    assert_same_rows([row[:-1] for row in actual_by_id.values()], expected)


def test_boosted_trees_learn_arbitrary_splits_and_sql_matches_fitted_margins(spark):
    features = np.random.default_rng(0).integers(100, size=(1_500, 3))
    labels = (features[:, 0] > 80) != (features[:, 1] > 60)
    trees_sql, margins = fit_trees(
        features, labels, np.arange(1_500) < 1_200, ["a", "b", "c"]
    )
    rows = [(n, *row) for n, row in enumerate(features.tolist())]
    scored_df = table(spark, rows, "n long, a int, b int, c int").selectExpr(
        "n", trees_sql
    )
    assert [margin for _, margin in sorted(scored_df.collect())] == pytest.approx(
        margins
    )
    assert ((margins > 0) == labels).all()
