"""Test the models for holdout accuracy, label leakage and inference on unseen rows."""

import math
from collections import Counter, defaultdict
from statistics import fmean, median

import pytest

from quayside.distributed.metrics import materialize_and_count
from quayside.models.categories import predict_categories
from quayside.models.hidden_kits import score_codes
from quayside.models.prices import predict_prices
from quayside.models.training import load_model
from quayside.queries import predictions
from quayside.sinks.store import Store
from tests.support.builders import (
    DEFAULT_LISTS,
    make_batch,
    make_delivery,
    make_line,
    write_tables,
)
from tests.support.compare import collect_rows


def test_category_classifier_beats_majority_class_baseline(spark, data_dir, tmp_path):
    rows = collect_rows(predictions.category_classifier(spark, data_dir, str(tmp_path)))
    train_counts = Counter(
        category for _, split, category, _ in rows if split == "train"
    )
    held_out = [row[2:] for row in rows if row[1] == "test"]
    accuracy = fmean(category == predicted for category, predicted in held_out)
    baseline = fmean(
        category == train_counts.most_common(1)[0][0] for category, _ in held_out
    )
    assert accuracy >= baseline + 0.4
    assert {row[3] for row in rows} <= train_counts.keys()
    assert all(
        (code[-1] in "05") == (split == "test")
        for code, split, label, _ in rows
        if label
    )

    store = Store(spark, str(tmp_path))
    assert collect_rows(store.read("metrics")) == [
        pytest.approx((len(held_out), accuracy, baseline))
    ]
    unseen_df = spark.sql("SELECT 'words never seen' AS article_description")
    assert (
        predict_categories(load_model(store), unseen_df).first().predicted_category
        in train_counts
    )


def test_price_model_beats_median_baseline(spark, data_dir, tmp_path):
    predictions.missing_price_model(spark, data_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    rows = store.read("predictions").collect()
    median_price = median(row.price for row in rows if row.data_split == "train")

    def mean_abs_log_error(predict) -> float:
        errors_by_code = defaultdict(list)
        for row in rows:
            if row.data_split == "test":
                errors_by_code[row.code].append(
                    abs(math.log(predict(row)) - math.log(row.price))
                )
        return fmean(map(fmean, errors_by_code.values()))

    model_error = mean_abs_log_error(lambda row: row.predicted_price)
    baseline_error = mean_abs_log_error(lambda _: median_price)
    assert model_error <= 0.75 * baseline_error
    assert all(0 < row.predicted_price < math.inf for row in rows)
    assert collect_rows(store.read("metrics"))[0][1:] == pytest.approx(
        (model_error, baseline_error), rel=0.01
    )
    unseen_df = spark.sql(
        "SELECT 'NEW' AS family, string(NULL) AS art_des1, string(NULL) AS marque"
    )
    assert predict_prices(load_model(store), unseen_df).first().predicted_price > 0


def test_hidden_kit_detector_meets_auc_threshold(spark, data_root, tmp_path):
    # A session that has observed metrics cannot be serialized to tasks as part of a model.
    materialize_and_count(spark.range(1))
    rows = collect_rows(
        predictions.hidden_kit_detector(spark, str(data_root / "sf0.1"), str(tmp_path))
    )
    kit_scores, non_kit_scores = (
        [r[3] for r in rows if r[1:3] == ("test", label)] for label in (True, False)
    )
    assert len(kit_scores) >= 10
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in kit_scores
            for neg in non_kit_scores
        )
        >= 0.8
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    unseen_df = spark.sql("SELECT string(NULL) AS description")
    assert (
        0
        <= score_codes(load_model(Store(spark, str(tmp_path))), unseen_df).first().score
        <= 1
    )


def write_synthetic_tables(folder, held_out_is_kit: bool, n_train: int = 8) -> str:
    """Write pump and kit training data, plus three held-out codes with the given label."""
    labels = {f"A{n}1": n % 2 == 1 for n in range(n_train)}
    descriptions = {
        code: "Kit of tools" if is_kit else "Hand pump"
        for code, is_kit in labels.items()
    }
    for code in ("B0", "B5", "C5"):
        labels[code], descriptions[code] = held_out_is_kit, "Kit pump"
    lines = [
        make_line(
            code, art_des1=descriptions[code], prix_vente_unit="900" if is_kit else "9"
        )
        for code, is_kit in labels.items()
    ]
    return write_tables(
        folder,
        shipment_lines=make_batch(1, lines),
        extract_batches=[make_delivery(1)],
        mission_allowlist=DEFAULT_LISTS["mission_allowlist"],
        article_catalog=[
            (code, descriptions[code], None, str(is_kit))
            for code, is_kit in labels.items()
        ],
        article_substitutions=[
            (n, code, "K1") for n, code in enumerate(labels) if labels[code]
        ],
    )


MODELS = {
    predictions.category_classifier: None,
    predictions.missing_price_model: None,
    predictions.hidden_kit_detector: 0.0,
}


@pytest.mark.parametrize("train", MODELS)
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, train):
    with_kit_labels, with_non_kit_labels = (
        {
            row[0]: row[-1]
            for row in collect_rows(
                train(spark, write_synthetic_tables(tmp_path / name, label))
            )
        }
        for name, label in (("one", True), ("other", False))
    )
    assert len(with_kit_labels) == 11 and with_kit_labels == pytest.approx(
        with_non_kit_labels
    )


@pytest.mark.parametrize(("train", "default"), MODELS.items())
def test_empty_training_set_returns_default_for_every_row(
    spark, tmp_path, train, default
):
    rows = collect_rows(train(spark, write_synthetic_tables(tmp_path, True, n_train=0)))
    assert [row[-1] for row in rows] == [default] * 3
