"""Aggregate per-batch counts and derive each batch's outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    when,
)

from quayside.operators.articles import REVIEW
from quayside.operators.checks import (
    ASSET_KEY,
    CHECKED_COLUMNS,
    flag_missing_location,
    flag_review,
    with_asset_key,
)
from quayside.operators.conform import has_data
from quayside.operators.screening import (
    DISPOSITIONS,
    NOT_ASSET,
    NOT_DEPLOYED,
    needs_kit_breakdown,
    disposition,
    is_accepted,
)
from quayside.operators.template import IMPORT_HEADERS

FLAG_COUNTS = ("n_review", "n_missing_location", "n_duplicate")

# Outcome of a previously processed batch whose file was redelivered in an unusable form.
WITHDRAWN = "withdrawn"

# Minimum and maximum column display width, and the padding added to the longest value.
MIN_WIDTH, MAX_WIDTH, WIDTH_MARGIN = 10, 50, 2


def select_summary_columns(screened: DataFrame) -> DataFrame:
    """Select only the columns of screened lines needed for counts, kits and issues."""
    return screened.select(
        *CHECKED_COLUMNS, "keep_reasons", "qte", has_data().alias("_has_data")
    )


def disposition_counts(screened: DataFrame) -> DataFrame:
    """Compute ``n_total``, each ``n_<disposition>``, ``n_kits`` and ``n_data_rows`` per batch.

    Accepts full screened lines or the result of :func:`select_summary_columns`.
    """
    is_data_row = col("_has_data") if "_has_data" in screened.columns else has_data()
    # Reasons have low cardinality, so pre-aggregate before deriving the disposition.
    per_reason = (
        screened.groupBy("batch_id", "keep_reasons")
        .agg(count("*").alias("n"), count_if(is_data_row).alias("n_data_rows"))
        .withColumn("disposition", disposition())
    )
    return per_reason.groupBy("batch_id").agg(
        F.sum("n").alias("n_total"),
        *(
            expr(f"sum(IF(disposition = '{name}', n, 0)) AS n_{name}")
            for name in DISPOSITIONS
        ),
        F.sum(when(needs_kit_breakdown(), col("n")).otherwise(0)).alias("n_kits"),
        F.sum("n_data_rows").alias("n_data_rows"),
    )


def screening_metrics() -> dict[str, Column]:
    """Return metrics to observe while writing screened lines. The two reason counts overlap."""
    return {
        "n_data_rows": count_if(has_data()),
        "n_accepted": count_if(is_accepted()),
        "n_excluded": count_if(~is_accepted()),
        "n_not_asset": count_if(col("keep_reasons").contains(NOT_ASSET)),
        "n_not_deployed": count_if(col("keep_reasons").contains(NOT_DEPLOYED)),
    }


def validation_metrics() -> dict[str, Column]:
    """Return metrics to observe while writing validated lines."""
    return {
        "n_substituted": count_if("substituted"),
        "n_checked": count_if(col("article_check") != REVIEW),
        "n_review": count_if(col("article_check") == REVIEW),
    }


def flag_counts(checked: DataFrame) -> DataFrame:
    """Compute ``n_exported``, ``n_substituted``, each flag count and ``n_clean`` per batch.

    A line can have several flags, so ``n_clean`` is not the total minus the flag counts.
    """
    return checked.groupBy("batch_id").agg(
        *_line_counts(),
        count_if("is_duplicate").alias("n_duplicate"),
        expr("count_if(severity = 'clean') AS n_clean"),
    )


def quality_counts(validated: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Compute the same counts as :func:`flag_counts` directly from validated lines.

    Duplicates are counted from per-asset aggregates, which avoids a join back to the lines.
    """
    flagged = with_asset_key(flag_missing_location(flag_review(validated), prefixes))
    per_asset = flagged.groupBy("batch_id", *ASSET_KEY).agg(
        *_line_counts(),
        expr("count_if(NOT is_review AND NOT is_missing_location) AS n_unflagged"),
    )
    is_duplicate = "n_exported > 1 AND article_key <> ''"
    count_cols = ("n_exported", "n_substituted", "n_review", "n_missing_location")
    return per_asset.groupBy("batch_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        expr(f"sum(IF({is_duplicate}, n_exported, 0)) AS n_duplicate"),
        expr(f"sum(IF({is_duplicate}, 0, n_unflagged)) AS n_clean"),
    )


def _line_counts() -> list[Column]:
    return [
        count("*").alias("n_exported"),
        count_if("substituted").alias("n_substituted"),
        count_if("is_review").alias("n_review"),
        count_if("is_missing_location").alias("n_missing_location"),
    ]


def with_counts(
    batches: DataFrame, *count_dfs: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-batch counts to ``batches``, filling in zeros for batches without lines."""
    count_cols = [name for df in count_dfs for name in df.columns if name != "batch_id"]
    for df in count_dfs:
        batches = batches.join(df, "batch_id", how)
    return batches.fillna(0, count_cols)


def with_breakdown(summary: DataFrame) -> DataFrame:
    """Add the derived counts ``n_excluded``, ``n_checked`` and ``n_flagged``."""
    return summary.selectExpr(
        "*",
        "n_total - n_imported AS n_excluded",
        "n_imported - n_review AS n_checked",
        "n_imported - n_clean AS n_flagged",
    )


def with_outcome(summary: DataFrame) -> DataFrame:
    """Add each batch's ``outcome`` and the ``total_rows`` reported in its manifest."""
    is_empty = col("n_data_rows") == 0
    no_imports = col("n_imported") == 0
    return summary.withColumns(
        {
            "outcome": when(~no_imports, "completed")
            .when(is_empty, "empty_extract")
            .otherwise("nothing_to_import"),
            "total_rows": when(~no_imports, col("n_imported"))
            .when(is_empty, 0)
            .otherwise(col("n_total")),
        }
    )


def profile_columns(import_rows: DataFrame) -> DataFrame:
    """Profile template columns per batch: max length, empty and long counts, and display width."""
    lengths = import_rows.selectExpr(
        "batch_id",
        *(f"coalesce(length({name}), 0) AS {name}" for name in IMPORT_HEADERS),
    )
    per_batch = lengths.groupBy("batch_id").agg(
        array(
            *(
                expr(
                    f"struct('{header}' AS column_name, max({name}) AS max_length,"
                    f" count_if({name} = 0) AS n_empty, count_if({name} > {MAX_WIDTH}) AS n_long)"
                )
                for name, header in IMPORT_HEADERS.items()
            )
        ).alias("columns")
    )
    padded_width = greatest("max_length", length("column_name")) + WIDTH_MARGIN
    return per_batch.select("batch_id", inline("columns")).withColumn(
        "width", least(greatest(padded_width, lit(MIN_WIDTH)), lit(MAX_WIDTH))
    )
