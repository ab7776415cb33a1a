"""Read the corpus tables, each a ``<name>.parquet`` file or directory in the data directory.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality`` (0 or 1), ``toxic`` (0 or 1), for a subset of documents
- ``pages``: ``page_id``, ``url``
- ``embeddings``: ``vec_id``, ``embedding``
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.distributed.sizing import repartition_small_input
from quayside.sources.tables import TableReader


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return TableReader(spark, data_dir).discover(name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` of every document."""
    return repartition_small_input(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def read_document_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id`` and an ``unwanted`` flag (low quality or toxic; null if undetermined)."""
    labels = read(spark, data_dir, "labels")
    return labels.selectExpr("doc_id", "quality = 0 OR toxic <=> 1 AS unwanted")


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    return read_document_labels(spark, data_dir).filter("NOT unwanted").select("doc_id")
