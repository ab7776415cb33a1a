"""Rank article codes that are missing from the catalog and suggest corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    upper,
)

from quayside.distributed.joins import lookup_join
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import (
    deal_out,
    repartition_small_input,
    ensure_size_stats,
)
from quayside.functions.text import strip_to_null, null_to_empty, strip
from quayside.operators.articles import REVIEW


def filter_unknown_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed the catalog check, with a stripped ``article_code``."""
    failed = validated_lines.filter(col("article_check") == REVIEW)
    return failed.withColumn("article_code", null_to_empty(strip("fcl_art_code")))


def get_most_frequent_descriptions(
    lines: DataFrame, weight_expr: str = "1"
) -> DataFrame:
    """Return each code's most frequent ``description`` (smallest on ties), or null if it has none.

    Args:
        weight_expr: SQL expression for the number of lines each row represents.
    """
    counts = lines.groupBy("article_code", strip_to_null("art_des1").alias("text")).agg(
        expr(f"sum({weight_expr}) AS n")
    )
    most_frequent = expr("min(struct(text IS NULL, -n, text)).text AS description")
    return counts.groupBy("article_code").agg(most_frequent)


def rank_backlog(unknown_lines: DataFrame) -> DataFrame:
    """Rank unknown codes by line count, with usage counts and first and last seen timestamps."""
    group_cols = [
        "article_code",
        "batch_id",
        "feed",
        "landed_at",
        "mission_prefix",
        "art_des1",
    ]
    usage = materialize(unknown_lines.groupBy(group_cols).count())
    code_stats = usage.groupBy("article_code").agg(
        F.sum("count").alias("n_lines"),
        count_distinct("batch_id").alias("n_batches"),
        count_distinct("feed").alias("n_feeds"),
        count_distinct("mission_prefix").alias("n_missions"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )
    # Compute ranks from a histogram of line counts. N lines yield fewer than sqrt(2N) distinct
    # counts, so this unpartitioned window stays small regardless of the number of codes.
    cumulative_count = F.sum("count").over(Window.orderBy(desc("n_lines")))
    ranks = (
        code_stats.groupBy("n_lines")
        .count()
        .select("n_lines", (cumulative_count - col("count") + 1).alias("backlog_rank"))
    )
    enriched = code_stats.join(
        get_most_frequent_descriptions(usage, "count"), "article_code"
    )
    return lookup_join(
        enriched, ensure_size_stats(ranks), ["n_lines"], "inner", ["article_code"]
    ).select(*enriched.columns, "backlog_rank")


def suggest_codes(unknown_lines: DataFrame, catalog_codes: DataFrame) -> DataFrame:
    """Count the catalog codes within edit distance 1 of each unknown code and suggest the closest.

    Matching is case-insensitive and joins on single-character deletion variants. The catalog is
    pre-aggregated by variant, which gives exact counts without generating pairs of codes.
    """
    join_keys = ["variant", "gap"]
    unknown_codes = unknown_lines.groupBy("article_code").agg(
        count("*").alias("n_lines")
    )
    # ``relation`` describes the catalog code relative to the unknown code.
    probes = _explode_deletion_variants(
        materialize(unknown_codes), "article_code"
    ).selectExpr(
        "article_code",
        "n_lines",
        """stack(3,
            IF(gap = 0, 'equal', 'replaced'), variant, gap,
            IF(opens_run, 'shorter', NULL), variant, 0,
            'longer', text, gap + 1
        ) AS (relation, variant, gap)""",
    )
    # Few codes share a variant, so a partial aggregation before the shuffle would gain nothing.
    catalog_variants = (
        deal_out(_explode_deletion_variants(catalog_codes, "code"), *join_keys)
        .groupBy(join_keys)
        .agg(
            count("*").alias("n_codes"),
            count_if("opens_run").alias("n_longer"),
            F.min("code").alias("code"),
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores the rows added by explode.
    match_stats = (
        probes.filter("relation IS NOT NULL")
        .join(catalog_variants.hint("merge"), join_keys, "left")
        .withColumn("hit", expr("struct(int(relation <> 'equal') AS distance, code)"))
        .groupBy("article_code", "n_lines")
        .agg(
            expr(
                "coalesce(sum(IF(relation = 'longer', n_longer, n_codes)), 0) AS n_hits"
            ),
            expr(
                "coalesce(sum(n_codes) FILTER (WHERE relation = 'equal'), 0) AS n_equal"
            ),
            expr("min(hit) FILTER (WHERE n_codes > 0) AS best"),
        )
    )
    # An exact match also matches as a replacement at every position, so subtract those duplicates.
    return match_stats.selectExpr(
        "article_code",
        "n_lines",
        "n_hits - n_equal * length(upper(article_code)) AS n_candidates",
        "best.code AS suggested_code",
        "best.distance",
    )


def _explode_deletion_variants(df: DataFrame, code_col: str) -> DataFrame:
    """Explode each code's uppercase ``text`` into one ``variant`` per deleted character.

    ``gap`` is the deleted position, or 0 for the full text. A run of repeated characters
    produces duplicate variants; ``opens_run`` flags the first so that it is counted once.
    """
    return (
        repartition_small_input(df.filter(col(code_col) != ""))
        .withColumn("text", upper(code_col))
        .selectExpr("*", "explode(sequence(0, length(text))) AS gap")
        .selectExpr(
            "*",
            "IF(gap = 0, text, overlay(text, '', gap, 1)) AS variant",
            "gap = 1 OR gap > 1 AND substr(text, gap, 1) <> substr(text, gap - 1, 1) AS opens_run",
        )
    )
