"""Shared model utilities: train/test split by article code, token features and persistence.

Every model is trained on a ``tokens`` column. A store holds the fitted model together with its
``predictions`` and its ``metrics`` on the held-out codes.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substring, when

from quayside.distributed.scratch import (
    materialize,
    create_scratch_dir,
    run_concurrently,
)
from quayside.sinks.store import Store

log = logging.getLogger(__name__)

# Tokens are hashed into a fixed number of features, so model size does not grow with the data.
N_FEATURES = 2**16


def data_split(stripped_code: Column | str) -> Column:
    """Assign codes ending in 0 or 5 to 'test' and the rest to 'train', so no article is in both."""
    return when(substring(stripped_code, -1, 1).isin("0", "5"), "test").otherwise(
        "train"
    )


def fit(examples: DataFrame, *estimators: Estimator) -> PipelineModel | None:
    """Fit the estimators on the hashed tokens. Return None if there are no examples."""
    examples = materialize(examples)
    if examples.isEmpty():
        return None
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    model = Pipeline(stages=[hasher, *estimators]).fit(examples)
    return PipelineModel(
        [_strip_training_summary(examples.sparkSession, s) for s in model.stages]
    )


def tokens(*token_arrays: Column) -> Column:
    """Concatenate token arrays, adding a constant token so every example has a feature."""
    return concat(lit(["*"]), *token_arrays).alias("tokens")


def publish_model(
    store: Store,
    model: PipelineModel | None,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> None:
    """Publish a model with its predictions and the single metrics row returned by ``evaluate``."""
    with store.publish() as draft:

        def write_results() -> None:
            draft.replace_table("predictions", predictions)
            draft.replace_table("metrics", evaluate(draft.read("predictions")))
            metrics = draft.read("metrics").first().asDict()
            log.info("Held-out metrics of %s: %s", store.root, metrics)

        save_tasks = [partial(model.save, draft.folder("model"))] if model else []
        run_concurrently(store.spark, write_results, *save_tasks)


def load_model(store: Store) -> PipelineModel:
    """Load the latest published model from a store, for scoring new rows."""
    return PipelineModel.load(store.folder("model", store.versions()[-1]))


def _strip_training_summary(spark: SparkSession, stage: Transformer) -> Transformer:
    """Drop a stage's training summary by saving and reloading the stage.

    The summary references the session and is serialized with every task, but a session that has
    observed any metrics is not serializable.
    """
    if not getattr(stage, "hasSummary", False):
        return stage
    path = f"{create_scratch_dir(spark, 'model')}/stage"
    stage.save(path)
    return stage.load(path)
