"""Queries that run each corpus operator on a full table, called as ``function(spark, data_dir)``.

Texts and ids are reported as digests to keep results small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from quayside.distributed.sizing import repartition_small_input
from quayside.llm import (
    alignment,
    bpe,
    jaccard,
    language,
    neighbours,
    packing,
    periodic,
    pieces,
    pii,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
    tables,
    urls,
)
from quayside.llm.pii_candidates import KINDS
from quayside.llm.pii_examples import generate_synthetic_examples
from quayside.llm.spans import total_length
from quayside.llm.staging import checkpoint_stage

# Token id appended to every packed document.
END_OF_DOCUMENT = 1

# Manually maintained allow/block rules for hosts and paths.
LISTED_URLS = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}


def report_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the base spans."""
    model = pii.fit(
        generate_synthetic_examples(tables.read(spark, data_dir, "documents"))
    )
    detections = pii.detect_pii(tables.documents(spark, data_dir), model)
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}")
            for k in KINDS
        ),
        sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and its component's minimum id (Hamming distance <= 4)."""
    clusters = simhash.cluster_near_duplicates(tables.documents(spark, data_dir))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def report_url_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the listed rules, falling back to rules mined from labels.

    A page's label comes from its matching listed rule, or else from its row in ``labels``.
    """
    pages = tables.read(spark, data_dir, "pages").select("page_id", "url")
    labels = tables.read_document_labels(spark, data_dir).withColumnRenamed(
        "doc_id", "page_id"
    )
    labelled = urls.with_listed_rule(pages, LISTED_URLS).join(labels, "page_id", "left")
    is_blocked = coalesce(col("verdict") == urls.BLOCK, "unwanted").alias("blocked")
    classified = urls.classify_urls(
        pages, LISTED_URLS, urls.mine_rules(labelled.select("url", is_blocked))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def report_duplicate_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 400-byte substrings that occur more than once.

    Fifty words usually take fewer than 400 bytes, so ``n_passage_bytes`` measures the residual
    duplication: bytes in passages of over 50 words that are still repeated after deduplication.
    """

    def deduplicate() -> DataFrame:
        return suffix_dedup.remove_repeats(tables.documents(spark, data_dir)).select(
            "doc_id",
            coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
            total_length("removed").alias("n_removed"),
            size("removed").cast("long").alias("n_spans"),
            sha2("kept_bytes", 256).alias("kept_sha256"),
            col("kept_bytes").alias("text"),
        )

    residual = suffix_dedup.mark_passages(
        repartition_small_input(checkpoint_stage(spark, deduplicate))
    )
    return residual.withColumn("n_passage_bytes", total_length("removed")).drop(
        "text", "removed"
    )


def report_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing into 2,048-token sequences."""
    packed = packing.pack_documents(
        tables.documents(spark, data_dir), bpe.load_vocabulary(), END_OF_DOCUMENT
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def report_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five nearest neighbours of every vector whose id is divisible by 50.

    The search over all vectors is approximate, tuned to a measured recall of 0.96.
    """
    vectors = tables.read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.filter("vec_id % 50 = 0"), vectors
    )


def report_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.encode_and_decode(
        tables.documents(spark, data_dir), bpe.load_vocabulary()
    )
    return tokenized.select(
        "doc_id",
        (length("ids") / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def report_duplicate_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 13-word windows found in an earlier document."""
    deduplicated = substring_dedup.remove_repeated_windows(
        tables.documents(spark, data_dir)
    )
    kept_digest = sha2(_normalize_whitespace("kept_text"), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", kept_digest.alias("kept_sha256")
    )


def report_predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 20% holdout.

    Rows with a null id are also excluded from training, and their ``held_out`` is null.
    """
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = language.fit(tables.read(spark, data_dir, "documents").filter(~held_out))
    predictions = language.detect_language(tables.documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def report_quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, score against trusted text and filter decision."""
    docs = tables.documents(spark, data_dir)
    scored = quality.evaluate_quality(
        docs, quality.fit_log_ratios(docs, tables.read_trusted_doc_ids(spark, data_dir))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "score")


def report_token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's alignment between two tokenizers, with link frequency statistics."""
    tokenizers = bpe.load_vocabulary(), pieces.load_piece_model()
    aligned = alignment.align_tokens(
        tables.documents(spark, data_dir), *tokenizers
    ).selectExpr(
        "doc_id",
        f"length(ids_a) DIV {bpe.ID_TYPE.itemsize} AS n_a",
        f"length(ids_b) DIV {bpe.ID_TYPE.itemsize} AS n_b",
        f"length(links) DIV {alignment.LINK_BYTES} AS n_groups",
        "IF(groups = '', '', sha2(groups, 256)) AS groups_sha256",
        "links",
    )
    return (
        alignment.count_links(aligned)
        .documents()
        .select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )
    )


def report_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 3-word shingle count and component's minimum id (Jaccard >= 0.9)."""
    return jaccard.cluster_similar_documents(
        tables.documents(spark, data_dir), shingle=3, percent=90
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, with digests of its runs and collapsed text."""
    formatted_runs_sql = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    longest_run_sql = "array_min(transform(runs, run -> named_struct('rank', -run.length, 'run', run))).run"
    return (
        periodic.collapse_runs(docs)
        .withColumn("longest", expr(longest_run_sql))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.start",
            "longest.length",
            "longest.period",
            expr("1000 * longest.length DIV longest.period AS exponent_milli"),
            expr(f"sha2(array_join({formatted_runs_sql}, ''), 256) AS runs_sha256"),
            sha2(_normalize_whitespace("collapsed_text"), 256).alias(
                "collapsed_sha256"
            ),
        )
    )


def _normalize_whitespace(text_col: str) -> Column:
    return trim(
        regexp_replace(coalesce(text_col, lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )


def _format_spans(spans_col: str) -> Column:
    return array_join(
        transform(spans_col, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )
