"""Detect kits whose code has no K prefix from their shipment line descriptions.

Labels come from the substitution list, which maps known kits to their K code. A high score on an
unmapped code suggests a missing substitution entry.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from quayside.analytics.unknown_codes import get_most_frequent_descriptions
from quayside.distributed.scratch import materialize
from quayside.functions.text import strip_to_null, words
from quayside.models.training import data_split, fit, publish_model, tokens
from quayside.operators.screening import is_kit
from quayside.sinks.store import Store


def build_kit_examples(lines: DataFrame, substitutions: DataFrame) -> DataFrame:
    """Build one example per shipped code with no K prefix, using its most frequent description."""
    lines_with_code = lines.withColumn("article_code", strip_to_null("fcl_art_code"))
    targets = substitutions.withColumnRenamed("article", "article_code")
    return (
        get_most_frequent_descriptions(lines_with_code.filter(~is_kit("article_code")))
        .join(targets, "article_code", "left")
        .select(
            "article_code",
            data_split("article_code").alias("data_split"),
            coalesce(is_kit("target"), lit(False)).alias("is_hidden_kit"),
            "description",
        )
    )


def score_codes(model: PipelineModel | None, codes: DataFrame) -> DataFrame:
    """Add the kit probability, from 0 to 1, as ``score`` to rows with a ``description``."""
    if model is None:
        return codes.withColumn("score", lit(0.0))
    scored = model.transform(_with_tokens(codes))
    return scored.select(
        *codes.columns, vector_to_array("probability")[1].alias("score")
    )


def train_kit_model(lines: DataFrame, substitutions: DataFrame, store: Store) -> None:
    """Fit on the train split and score all codes."""
    examples = materialize(build_kit_examples(lines, substitutions))
    train = examples.filter("data_split = 'train'").withColumn(
        "label", expr("int(is_hidden_kit)")
    )
    model = fit(
        _with_tokens(train).select("tokens", "label"),
        LogisticRegression(
            family="binomial", regParam=0.005, elasticNetParam=0.8, maxIter=20
        ),
    )
    publish_model(
        store, model, score_codes(model, examples).drop("description"), _evaluate
    )


def _evaluate(predictions: DataFrame) -> DataFrame:
    return predictions.filter("data_split = 'test'").selectExpr(
        "count(*) AS n_test",
        "count_if(is_hidden_kit) AS n_test_kits",
        "avg(score) FILTER (WHERE is_hidden_kit) AS mean_kit_score",
        "avg(score) FILTER (WHERE NOT is_hidden_kit) AS mean_other_score",
    )


def _with_tokens(codes: DataFrame) -> DataFrame:
    return codes.select("*", tokens(words("description")))
