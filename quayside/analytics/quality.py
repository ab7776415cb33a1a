"""Data quality of supplier extracts: format audits, trends, redelivery diffs and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    lead,
    least,
    length,
    lit,
    shiftright,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from quayside.distributed.joins import lookup_join
from quayside.distributed.ordering import with_row_number
from quayside.distributed.scratch import materialize
from quayside.functions.tags import parse_tag_date, week_start
from quayside.functions.text import is_blank
from quayside.functions.values import parse_count, parse_date, parse_price
from quayside.layout import CELLS
from quayside.operators.checks import ASSET_KEY, with_asset_key
from quayside.operators.deliveries import DELIVERY_KEY, LANDING_ORDER, tagged_deliveries
from quayside.operators.template import FIELD_LIMITS

# Split the hash range into 2**12 buckets when ranking lines for sampling.
_SAMPLE_BUCKET_BITS = 12


def audit_formats(lines: DataFrame) -> DataFrame:
    """Report blank, valid and invalid counts and the first invalid value per batch and column."""
    format_checks = {
        "prix_vente_unit": parse_price("prix_vente_unit").isNotNull(),
        "qte": parse_count("qte").isNotNull(),
        "garantie": parse_count("garantie").isNotNull(),
        "sdt_dt_enlev": parse_date("sdt_dt_enlev").isNotNull(),
        "date_fabrication": parse_date("date_fabrication").isNotNull(),
        "model": (length("model") <= FIELD_LIMITS["model"]) & ~is_blank("model"),
    }
    # Map valid values to '' and blanks to null, so most lines group together before the unpivot.
    findings = (
        when(is_valid, "").when(~is_blank(col_name), col(col_name)).alias(col_name)
        for col_name, is_valid in format_checks.items()
    )
    return (
        lines.select("batch_id", "line_id", *findings)
        .groupBy("batch_id", *format_checks)
        .agg(count("*").alias("n"), F.min("line_id").alias("first_line"))
        .unpivot(
            ["batch_id", "n", "first_line"],
            list(format_checks),
            "column_name",
            "finding",
        )
        .groupBy("batch_id", "column_name")
        .agg(
            expr("sum(IF(finding IS NULL, n, 0)) AS n_blank"),
            expr("sum(IF(finding = '', n, 0)) AS n_valid"),
            expr("sum(IF(finding <> '', n, 0)) AS n_invalid"),
            expr("min_by(finding, first_line) FILTER (WHERE finding <> '') AS example"),
        )
    )


def compute_quality_trend(
    batch_counts: DataFrame, lookback_weeks: int = 4
) -> DataFrame:
    """Compare each feed's weekly volume and share of flagged lines with the preceding weeks.

    Args:
        batch_counts: ``feed``, ``date_tag``, ``n_total``, ``n_exported`` and ``n_clean``.
    """
    weekly = (
        batch_counts.groupBy(
            "feed", week_start(parse_tag_date("date_tag")).alias("week_start")
        )
        .agg(
            F.sum("n_total").alias("n_lines"),
            F.sum("n_exported").alias("n_imported"),
            expr("sum(n_exported - n_clean) AS n_flagged"),
        )
        .filter("week_start IS NOT NULL")
    )
    feed_window = Window.partitionBy("feed").orderBy(unix_date("week_start"))
    lookback_window = feed_window.rangeBetween(-7 * lookback_weeks, -7)
    return weekly.withColumns(
        {
            "flagged_share": try_divide("n_flagged", "n_imported"),
            "prior_share": try_divide(
                F.sum("n_flagged").over(lookback_window),
                F.sum("n_imported").over(lookback_window),
            ),
            "volume_ratio": try_divide("n_lines", avg("n_lines").over(lookback_window)),
        }
    )


def diff_redeliveries(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the assets whose lines differ between each redelivery and the previous delivery.

    Deliveries are compared as multisets by counting each distinct line on both sides. This avoids
    joining the two deliveries, so duplicate lines cannot cause join fan-out.
    """
    delivery_window = Window.partitionBy(*DELIVERY_KEY).orderBy(*LANDING_ORDER)
    adjacent_batches = tagged_deliveries(batches).select(
        "batch_id",
        lag("batch_id").over(delivery_window).alias("earlier"),
        lead("batch_id").over(delivery_window).alias("later"),
    )
    # A delivery in the middle of a series is compared with both the previous and the next one.
    batch_pairs = adjacent_batches.selectExpr(
        "batch_id",
        "stack(2, earlier, batch_id, batch_id, later) AS (old_batch, new_batch)",
    ).dropna()
    distinct_lines = (
        lookup_join(lines, batch_pairs, ["batch_id"], "inner")
        .groupBy("old_batch", "new_batch", *CELLS)
        .agg(
            expr("count_if(batch_id = old_batch) AS n_before"),
            expr("count_if(batch_id = new_batch) AS n_after"),
        )
    )
    return (
        with_asset_key(distinct_lines)
        .groupBy(col("new_batch").alias("batch_id"), *ASSET_KEY, "old_batch")
        .agg(
            F.sum("n_before").alias("n_before"),
            F.sum("n_after").alias("n_after"),
            expr("bool_or(n_before <> n_after) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            "batch_id",
            *ASSET_KEY,
            "old_batch AS previous_batch_id",
            "n_before",
            "n_after",
            "CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed'"
            " ELSE 'changed' END AS change_type",
        )
    )


def sample_for_review(
    checked_lines: DataFrame,
    lines_per_sample: int = 50,
    min_sample_size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Draw an exact-size sample of lines, stratified by batch and severity.

    The lines with the smallest hashes are selected, so the sample is deterministic for a given
    input and seed.
    """
    strata_cols = ["batch_id", "severity"]
    lines = materialize(checked_lines.select("line_id", *strata_cols)).withColumn(
        "draw", xxhash64(lit(seed), "batch_id", "line_id")
    )
    hash_bucket = shiftright("draw", 64 - _SAMPLE_BUCKET_BITS)
    ranked = with_row_number(
        lines, strata_cols, ["draw", "line_id"], "place", hash_bucket, "stratum_size"
    )
    target_size = expr(
        f"greatest((stratum_size + {lines_per_sample - 1}) DIV {lines_per_sample}, {min_sample_size})"
    )
    return (
        ranked.withColumn("sample_size", least("stratum_size", target_size))
        .filter("place <= sample_size")
        .select("line_id", *strata_cols, "stratum_size", "sample_size")
    )
