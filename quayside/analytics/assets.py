"""Cross-batch asset analytics: deduplication, reshipments, serial variants and warranties."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    length,
    lit,
    ltrim,
    struct,
    translate,
    when,
    xxhash64,
)

from quayside.distributed.joins import join_group_aggregates
from quayside.functions.tags import utc_date
from quayside.functions.text import WHITE_SPACE
from quayside.functions.values import parse_count, parse_date, ship_month
from quayside.operators.checks import ASSET_KEY, filter_serial_numbered, with_asset_key
from quayside.operators.deliveries import LANDING_ORDER
from quayside.operators.template import project_code

# Each HyperLogLog sketch has 2**14 registers, giving a standard error of about 0.8%.
_SKETCH_BITS = 14


def deduplicate_assets(lines: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Keep each asset's first line in landing order and count its duplicates in ``n_blocked``.

    The input may include previously deduplicated rows, whose ``n_blocked`` is added to the count.
    """
    first_line = F.min(struct(*LANDING_ORDER, "line_id", *passthrough_cols))
    n_lines = (
        F.sum(col("n_blocked") + 1) if "n_blocked" in lines.columns else count("*")
    )
    return (
        lines.filter("article_key <> ''")
        .groupBy(*ASSET_KEY)
        .agg(first_line.alias("first"), (n_lines - 1).alias("n_blocked"))
        .select(*ASSET_KEY, "first.*", "n_blocked")
    )


def find_reshipped_assets(lines: DataFrame) -> DataFrame:
    """Return lines whose asset appeared in an earlier batch, with its latest prior occurrence."""
    assets = filter_serial_numbered(lines)
    # Aggregate to one row per asset and batch, so the batch count bounds each window partition.
    occurrences = assets.groupBy(*ASSET_KEY, *LANDING_ORDER).agg(
        F.max(struct("line_id", "mission_prefix", *LANDING_ORDER)).alias("last"),
        count("*").alias("n_lines"),
    )
    previous = lag("last").over(Window.partitionBy(*ASSET_KEY).orderBy(*LANDING_ORDER))
    join_keys = [*ASSET_KEY, "batch_id"]
    reshipments = occurrences.select(
        *join_keys, "n_lines", previous.alias("previous")
    ).dropna()
    return join_group_aggregates(
        assets, reshipments, join_keys, "n_lines", "inner"
    ).select(
        "line_id",
        "batch_id",
        *ASSET_KEY,
        col("previous.batch_id").alias("previous_batch_id"),
        col("previous.line_id").alias("previous_line_id"),
        datediff(utc_date("landed_at"), utc_date("previous.landed_at")).alias(
            "days_between"
        ),
        expr("mission_prefix <> previous.mission_prefix AS mission_changed"),
    )


def find_serial_variants(lines: DataFrame) -> DataFrame:
    """Find serials that differ only in punctuation or leading zeros, per batch and article."""
    normalized_serial = ltrim(
        translate("serial_key", f"{WHITE_SPACE}-./", ""), lit("0")
    )
    variants = (
        with_asset_key(lines)
        .groupBy("batch_id", *ASSET_KEY)
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )
    longest_serial = F.min(struct(-length("serial_key"), "serial_key"))["serial_key"]
    return (
        variants.groupBy(
            "batch_id", "article_key", normalized_serial.alias("loose_serial")
        )
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_variants"),
            F.min("first_line_id").alias("first_line_id"),
            longest_serial.alias("fullest_serial"),
        )
        .filter("n_variants > 1 AND article_key <> '' AND loose_serial <> ''")
    )


def summarize_warranty_status(
    located_lines: DataFrame, today: date, notice_days: int = 90
) -> DataFrame:
    """Count registered assets by warranty status for each location and project."""
    warranty_end = add_months(parse_date("sdt_dt_enlev"), parse_count("garantie"))
    lines = with_asset_key(located_lines).withColumns(
        {"project_code": project_code(), "ends": warranty_end}
    )
    expiry_date = col("ends")
    notice_cutoff = today + timedelta(days=notice_days)
    return (
        deduplicate_assets(lines, ["location", "project_code", "ends"])
        .groupBy("location", "project_code")
        .agg(
            count("*").alias("n_assets"),
            count_if(expiry_date.isNull()).alias("n_unknown"),
            count_if(expiry_date < today).alias("n_expired"),
            count_if(expiry_date.between(today, notice_cutoff)).alias("n_expiring"),
            count_if(expiry_date > notice_cutoff).alias("n_covered"),
            F.min(when(expiry_date >= today, expiry_date)).alias("next_expiry"),
        )
    )


def estimate_distinct_assets(lines: DataFrame) -> DataFrame:
    """Estimate distinct serial-numbered assets by mission, by month, by both and overall ('ALL').

    HyperLogLog sketches are built once per mission and month, then merged for the coarser totals.
    """
    dimensions = ["mission_prefix", "ship_month"]
    sketches = (
        filter_serial_numbered(lines)
        .groupBy("mission_prefix", ship_month().alias("ship_month"))
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg(xxhash64(*ASSET_KEY), _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.cube(*dimensions)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_assets"),
        )
        .fillna("ALL", dimensions)
    )
