"""Detect and redact e-mail addresses, IP addresses, card numbers and phone numbers.

High-recall generators produce overlapping candidate spans. Boosted trees score each on format and
context features, and a per-kind threshold, calibrated on held-out examples, decides which to keep.
Valid matches of the four base patterns are always kept. Detection and redaction are row-level SQL
expressions: no Python runs on the executors and nothing is shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr

from quayside.llm.boosting import fit_trees
from quayside.llm.calibration import (
    find_threshold_for_precision,
    fit_platt_scaling,
    sigmoid,
)
from quayside.llm.pii_candidates import (
    KINDS,
    candidates_sql,
    features,
    let_sql,
    prefix_scan_sql,
)

# One in four examples is held out for calibration.
_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression for span probability over feature struct ``f``, plus per-kind thresholds."""

    probability: str
    thresholds: dict[str, float]


def fit(
    examples: DataFrame, max_candidates: int = 20_000, target_precision: float = 0.98
) -> SpanModel:
    """Fit a model on annotated texts, e.g. from ``pii_examples.generate_synthetic_examples``.

    Args:
        examples: Rows of ``text`` and ``truth``, which lists the ``kind``, ``start`` and ``end`` of
            every PII span. A candidate is labelled positive if it matches one of these exactly.
        max_candidates: Maximum number of labelled candidates to use, sampled by hash.
        target_precision: Required precision of the selected spans on held-out texts. A kind that
            cannot reach it only gets its base spans.

    Raises:
        ValueError: If the training or calibration split lacks positive or negative candidates.
    """
    feature_exprs = features("c")
    sample = (
        examples.selectExpr(
            "xxhash64(text) AS digest", "truth", f"{candidates_sql('text')} AS found"
        )
        .select("digest", "truth", explode_outer("found").alias("c"))
        .filter("c IS NOT NULL")
        .orderBy("digest", "c.generator", "c.start")
        .limit(max_candidates)
        .selectExpr(
            f"int(pmod(digest, {_FOLDS}) > 0)",
            "int(exists(truth, t -> (t.kind, t.start, t.end) = (c.kind, c.start, c.end)) <=> true)",
            *feature_exprs.values(),
        )
    )
    data = np.array(sample.collect(), np.int64).reshape(-1, 2 + len(feature_exprs))
    (is_train, labels), feature_matrix = data[:, :2].T.astype(bool), data[:, 2:]
    if len(np.unique(data[:, :2], axis=0)) < 4:
        raise ValueError("too few annotated examples to fit and calibrate a model")
    trees_sql, margins = fit_trees(
        feature_matrix, labels, is_train, [f"f.{name}" for name in feature_exprs]
    )
    slope, intercept = fit_platt_scaling(margins[~is_train], labels[~is_train])
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind in KINDS:
        holdout_mask = ~is_train & (
            feature_matrix[:, list(feature_exprs).index(f"is_{kind}")] == 1
        )
        thresholds[kind] = find_threshold_for_precision(
            probabilities[holdout_mask], labels[holdout_mask], target_precision
        )
    return SpanModel(
        f"1 / (1 + exp(-({slope:.6f}D * ({trees_sql}) + {intercept:.6f}D)))", thresholds
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``, the PII detected in each document's full ``text``; a null text has none.

    A span has ``start`` and ``end`` (in code points, end exclusive), ``kind``, ``base`` and the
    model's ``probability``. Spans are sorted by start, then by kind in ``KINDS`` order. They may
    overlap, but a non-base span is dropped if it is contained in another span.
    """
    return docs.withColumn("spans", expr(_selected_spans_sql(model)))


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``[EMAIL]``; a null text stays null.

    Overlapping spans are merged and replaced with the first span's tag.
    """
    # Split into characters once, since substring would rescan the text for every span.
    slice_sql = (
        "array_join(transform(sequence({0}, {1} - 1), at -> characters[at]), '')".format
    )
    prev_max_end = "if(i = 0, 0, reaches[i - 1])"
    segments = (
        f"transform(found, (s, i) -> if(s.start > {prev_max_end}, {slice_sql(prev_max_end, 's.start')}, '')"
        f" || if(s.start >= {prev_max_end}, '[' || upper(s.kind) || ']', ''))"
    )
    last_end = "array_max(reaches)"
    text_length = "size(characters)"
    concatenated = f"array_join({segments}, '') || if({last_end} < {text_length}, {slice_sql(last_end, text_length)}, '')"
    running_max_ends = prefix_scan_sql("found.end", "greatest({}, {})")
    rewritten = let_sql(
        "characters",
        "split(text, '')",
        let_sql("reaches", running_max_ends, concatenated),
    )
    redacted = let_sql(
        "found", _selected_spans_sql(model), f"if(size(found) = 0, text, {rewritten})"
    )
    return docs.withColumn("text", expr(redacted))


def _selected_spans_sql(model: SpanModel) -> str:
    feature_fields = ", ".join(
        f"'{name}', {sql}" for name, sql in features("c").items()
    )
    probability = let_sql("f", f"named_struct({feature_fields})", model.probability)
    # Structs sort field by field: by start, then longest span first, then base spans first.
    scored = (
        f"transform({candidates_sql('text')}, c -> named_struct('start', c.start, 'short', -c.end, "
        f"'added', NOT c.base, 'kind', c.kind, 'end', c.end, 'probability', {probability}))"
    )
    thresholds = ", ".join(
        f"'{kind}', {threshold:.6f}D" for kind, threshold in model.thresholds.items()
    )
    accepted = f"filter({scored}, s -> NOT s.added OR s.probability >= map({thresholds})[s.kind])"
    outermost = let_sql(
        "reaches",
        prefix_scan_sql("accepted.end", "greatest({}, {})"),
        "filter(accepted, (s, i) -> if(i = 0 OR NOT s.added, true, s.end > reaches[i - 1]))",
    )
    selected = let_sql("accepted", f"sort_array({accepted})", outermost)
    kind_rank = f"array_position(array{KINDS}, s.kind)"
    ordered = f"sort_array(transform({selected}, s -> struct(s.start, {kind_rank}, s.end, s AS span)))"
    return (
        f"transform({ordered}.span, s -> named_struct('start', s.start, 'end', s.end, "
        "'kind', s.kind, 'base', NOT s.added, 'probability', s.probability))"
    )
