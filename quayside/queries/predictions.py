"""Training jobs. Each saves its model and holdout metrics and returns its predictions."""

from pyspark.sql import DataFrame, SparkSession

from quayside.models.categories import train_category_model
from quayside.models.hidden_kits import train_kit_model
from quayside.models.prices import train_price_model
from quayside.plans.archive import Archive
from quayside.queries.defaults import resolve_output_folder
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.store import Store
from quayside.sources.tables import TableReader


def category_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on catalog descriptions to predict missing article categories."""
    store = Store(spark, resolve_output_folder(spark, output))
    train_category_model(TableReader(spark, data_dir).read("article_catalog"), store)
    return store.read("predictions")


def missing_price_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a model on article attributes to impute missing or invalid unit prices."""
    store = Store(spark, resolve_output_folder(spark, output))
    train_price_model(
        Archive(spark, data_dir, settings, current_only=True).accepted, store
    )
    return store.read("predictions").select(
        "line_id", "data_split", "price", "predicted_price"
    )


def hidden_kit_detector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the likelihood that each code without a K prefix is a kit needing a substitution."""
    archive = Archive(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output))
    train_kit_model(archive.lines, archive.substitutions, store)
    return store.read("predictions")
