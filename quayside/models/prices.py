"""Estimate a unit price from an article's family, description and brand.

Prices vary multiplicatively, so the model is a ridge regression on log price.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    nullifzero,
    percentile_approx,
    struct,
    when,
)

from quayside.distributed.joins import join_group_aggregates
from quayside.distributed.scratch import materialize
from quayside.functions.text import match_key, strip, words
from quayside.functions.values import parse_price
from quayside.layout import LINE_KEY
from quayside.models.training import data_split, fit, publish_model, tokens
from quayside.sinks.store import Store

_ATTRIBUTES = ("family", "art_des1", "marque")

# Predictions are clamped to the valid price range.
_LOWEST, _HIGHEST = 0.01, 1e9


def build_price_examples(lines: DataFrame) -> DataFrame:
    """Build one example per screened line. Lines without a valid, non-zero price are 'unpriced'."""
    lines_with_price = lines.select(
        *LINE_KEY,
        strip("fcl_art_code").alias("code"),
        nullifzero(parse_price("prix_vente_unit")).alias("price"),
        *_ATTRIBUTES,
    )
    split = when(isnull("price"), "unpriced").otherwise(data_split("code"))
    return lines_with_price.withColumns(
        {"data_split": split, "article": struct("code", *_ATTRIBUTES)}
    )


def predict_prices(model: PipelineModel | None, lines: DataFrame) -> DataFrame:
    """Add a ``predicted_price`` to screened lines."""
    if model is None:
        return lines.withColumn("predicted_price", lit(None).cast("double"))
    clamped_log_price = least(
        greatest("prediction", lit(math.log(_LOWEST))), lit(math.log(_HIGHEST))
    )
    scored = model.transform(_with_tokens(lines))
    return scored.select(
        *lines.columns, exp(clamped_log_price).alias("predicted_price")
    )


def train_price_model(lines: DataFrame, store: Store) -> None:
    """Fit on the train split, predict all lines, and evaluate against a median-price baseline."""
    examples = build_price_examples(lines)
    # Train on one row per distinct code and attribute combination rather than per line.
    # Otherwise a few high-volume articles would dominate the model.
    articles = materialize(
        examples.groupBy("article").agg(
            expr("avg(ln(price)) FILTER (WHERE data_split = 'train') AS label"),
            count("*").alias("n_lines"),
        )
    ).select("*", "article.*")
    model = fit(
        _with_tokens(articles.filter("label IS NOT NULL")).select("tokens", "label"),
        LinearRegression(solver="l-bfgs", regParam=0.05, maxIter=25),
    )
    estimates = predict_prices(model, articles).select(
        "article", "predicted_price", "n_lines"
    )
    predictions = join_group_aggregates(
        examples, estimates, ["article"], "n_lines"
    ).select(*LINE_KEY, "code", "data_split", "price", "predicted_price")
    publish_model(store, model, predictions, _evaluate)


def _evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute log error, macro-averaged over test codes.

    Reports it for both the model and a baseline that predicts the median training price.
    """
    train = predictions.filter("data_split = 'train'")
    median = train.agg(percentile_approx("price", 0.5)).scalar()
    estimates_by_metric = {
        "log_error": col("predicted_price"),
        "baseline_log_error": median,
    }
    errors = predictions.filter("data_split = 'test'").withColumns(
        {
            name: F.abs(log(estimate) - log("price"))
            for name, estimate in estimates_by_metric.items()
        }
    )
    mean_errors = [avg(name).alias(name) for name in estimates_by_metric]
    return (
        errors.groupBy("code")
        .agg(*mean_errors)
        .agg(count("*").alias("n_test_codes"), *mean_errors)
    )


def _with_tokens(lines: DataFrame) -> DataFrame:
    attribute_tokens = (
        concat(lit(f"{name}="), match_key(name)) for name in ("family", "marque")
    )
    return lines.select("*", tokens(array(*attribute_tokens), words("art_des1")))
