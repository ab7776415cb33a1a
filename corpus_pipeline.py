"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns and recompute ``n_chars`` if they modify the text. Extra
columns pass through regardless of their names, texts of any length are processed in full, and empty
input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnotnull, length, size, struct, when

from quayside.distributed.sizing import repartition_small_input
from quayside.llm import bpe, packing, pii, quality, simhash, suffix_dedup, tables
from quayside.llm.pii_examples import generate_synthetic_examples
from quayside.llm.queries import END_OF_DOCUMENT
from quayside.llm.staging import checkpoint_stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or dissimilar to the trusted set.

    Each row is evaluated on its text alone, even if its ID is null or duplicated. Documents exactly
    at a threshold are kept.
    """
    wrapped = _pack_row_struct(docs)
    log_ratios = quality.fit_log_ratios(
        wrapped, tables.read_trusted_doc_ids(spark, sf_dir)
    )
    return (
        quality.evaluate_quality(wrapped, log_ratios)
        .filter("kept")
        .select("original.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Identical rows are reduced to one. A row with a null ID is kept only if all IDs in its cluster
    are null. Null and blank texts are treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(repartition_small_input(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicated passages of over 50 words or at least 400 bytes.

    Shorter duplicates, such as a licence line, are kept. A document is dropped if the removal
    leaves it below the quality rules' minimum word count. Unmodified documents are kept, even if
    null or short. IDs are ignored, so passages in duplicate rows also count as duplicated.
    """
    marked = suffix_dedup.mark_passages(_pack_row_struct(docs))
    deduplicated = suffix_dedup.remove_marked_ranges(marked, whole_characters=True)
    long_enough = suffix_dedup.has_min_words(
        col("kept_bytes"), quality.Thresholds.min_words
    )
    should_keep = (size("removed") == 0) | long_enough
    text = when(isnotnull("text"), col("kept_bytes").cast("string"))
    updated = deduplicated.filter(should_keep).select(
        col("original").withField("text", text).alias("document")
    )
    return _recompute_n_chars(updated.select("document.*"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace email addresses, IP addresses, card numbers and phone numbers with tags.

    Every row is kept and redacted independently, regardless of its ID. Null texts remain null, and
    overlapping spans get the first span's tag.
    """
    return _recompute_n_chars(
        pii.redact_pii(
            repartition_small_input(docs), pii.fit(generate_synthetic_examples(docs))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence.

    Every row is packed, even if its ID is null or duplicated. A null or empty text yields only the
    end-of-document token. Ties in curve position are broken by a hash of the ID and content.
    """
    chunks = packing.pack_documents(
        repartition_small_input(docs), bpe.load_vocabulary(), END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_stage(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest the full row in a struct to avoid column name collisions."""
    return repartition_small_input(docs).select(
        "doc_id", "text", struct("*").alias("original")
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
