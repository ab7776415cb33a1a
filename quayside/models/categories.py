"""Predict an article's category from its description with a naive Bayes classifier."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnull, lit, when

from quayside.analytics.catalog import clean_catalog
from quayside.distributed.scratch import materialize
from quayside.functions.text import strip_to_null, words
from quayside.models.training import data_split, fit, publish_model, tokens
from quayside.sinks.store import Store


def build_category_examples(catalog: DataFrame) -> DataFrame:
    """Build one example per code with a description. Codes without a category are 'unlabelled'."""
    split = when(isnull("category"), "unlabelled").otherwise(data_split("article_code"))
    return (
        clean_catalog(catalog)
        .groupBy("article_code")
        .agg(
            *(
                F.min(strip_to_null(name)).alias(name)
                for name in ("article_description", "category")
            )
        )
        .filter("article_description IS NOT NULL")
        .withColumn("data_split", split)
    )


def predict_categories(model: PipelineModel | None, articles: DataFrame) -> DataFrame:
    """Add a ``predicted_category`` to rows with an ``article_description``."""
    if model is None:
        return articles.withColumn("predicted_category", lit(None).cast("string"))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="name", labels=_get_category_labels(model)
    )
    scored = label_decoder.transform(model.transform(_with_tokens(articles)))
    return scored.select(*articles.columns, col("name").alias("predicted_category"))


def train_category_model(catalog: DataFrame, store: Store) -> None:
    """Fit on the train split, predict all codes, and evaluate against a majority-class baseline."""
    examples = materialize(build_category_examples(catalog))
    model = fit(
        _with_tokens(examples.filter("data_split = 'train'")).select(
            "tokens", "category"
        ),
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
        NaiveBayes(smoothing=0.5),
    )
    majority_class = lit(_get_category_labels(model)[0] if model else None)

    def evaluate(predictions: DataFrame) -> DataFrame:
        return predictions.filter("data_split = 'test'").agg(
            count("*").alias("n_test"),
            expr("avg(int(predicted_category = category)) AS accuracy"),
            avg((col("category") == majority_class).cast("int")).alias(
                "baseline_accuracy"
            ),
        )

    predictions = predict_categories(model, examples).select(
        "article_code", "data_split", "category", "predicted_category"
    )
    publish_model(store, model, predictions, evaluate)


def _with_tokens(articles: DataFrame) -> DataFrame:
    return articles.select("*", tokens(words("article_description")))


def _get_category_labels(model: PipelineModel) -> list[str]:
    """Return the categories seen in training, most frequent first."""
    return list(model.stages[1].labelsArray[0])
