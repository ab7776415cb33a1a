"""Incrementally maintain tables from a stream of out-of-order shipment lines.

There is no watermark, so late lines are never dropped. Only the small set of weekly aggregates is
held in Spark's state store. State that grows with the line count is persisted in tables, from which
a micro-batch reads only the affected batches. Article codes are looked up within each micro-batch,
so skew handling distributes that micro-batch's hot keys across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, date_add, expr, struct
from pyspark.sql.streaming import StreamingQuery

from quayside.distributed.scratch import materialize
from quayside.functions.tags import utc_date, week_start
from quayside.functions.values import line_value, sum_amounts, parse_date
from quayside.layout import LINE_KEY
from quayside.operators.articles import substitute, validate
from quayside.operators.checks import (
    ASSET_KEY,
    CHECKED_COLUMNS,
    flag_missing_location,
    flag_review,
    filter_serial_numbered,
    with_asset_key,
)
from quayside.operators.deliveries import current_lines
from quayside.operators.locations import with_location
from quayside.operators.screening import accepted, is_accepted
from quayside.operators.template import project_code
from quayside.plans.archive import Lookups
from quayside.sinks.store import Draft, Store
from quayside.streaming.runner import append_and_read_history, start_stream

# Lines are due by the end of the following week: this many days after their ship week's Monday.
LATE_AFTER_DAYS = 14

# Serials that differ only in this many trailing characters share a block in ``positions``.
_BLOCK_DIGITS = 3

_LINE_COUNT_COLUMNS = ("n_lines", "n_imported", "n_review", "n_missing_location")


def start_mission_volume(
    screened: DataFrame,
    deliveries: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``weeks``: the count and value of imported lines per mission and ship week."""
    key_columns = ["mission_prefix", "week_start"]
    shipments = current_lines(accepted(screened), deliveries).withColumn(
        "week_start", week_start(parse_date("sdt_dt_enlev"))
    )
    is_late = utc_date("landed_at") >= date_add("week_start", LATE_AFTER_DAYS)
    weekly_totals = (
        shipments.filter("week_start IS NOT NULL")
        .groupBy(key_columns)
        .agg(
            count("*").alias("n_lines"),
            count_if(is_late).alias("n_late"),
            sum_amounts(line_value()).alias("total_value"),
        )
    )
    return start_stream(
        weekly_totals,
        store,
        lambda draft, df: draft.upsert("weeks", df, key_columns),
        trigger_interval,
    )


def start_asset_positions(
    screened: DataFrame,
    substitutions: DataFrame,
    prefixes: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``positions``: the latest destination of each serial-numbered asset, by ship date.

    Redelivered lines are deduplicated by id against ``seen_lines``.

    Serials ship in consecutive ranges, so the table is sorted by ``serial_block``, the serial
    without its trailing characters. Each micro-batch pushes a filter on the affected blocks down to
    the Parquet reader, which skips the history between those ranges.
    """
    key_columns = ["serial_block", *ASSET_KEY[::-1]]
    position_columns = ["ship_date", "line_id", "location", "project_code"]
    block_expr = (
        f"left(serial_key, length(serial_key) - {_BLOCK_DIGITS}) AS serial_block"
    )

    def write_micro_batch(draft: Draft, micro_batch: DataFrame) -> None:
        lines = materialize(micro_batch.dropDuplicates(list(LINE_KEY)))
        if store.has_table("seen_lines"):
            seen_lines = store.read_matching(
                "seen_lines", lines.select("batch_id"), ["line_id"]
            )
            lines = materialize(lines.join(seen_lines, list(LINE_KEY), "anti"))
        draft.append(
            "seen_lines", lines.select(*LINE_KEY).sortWithinPartitions(*LINE_KEY)
        )
        assets = filter_serial_numbered(
            with_location(substitute(lines, substitutions), prefixes)
        ).withColumns(
            {"ship_date": parse_date("sdt_dt_enlev"), "project_code": project_code()}
        )
        shipments = assets.selectExpr(
            block_expr, *ASSET_KEY, *position_columns, "1L AS n_lines"
        )
        if store.has_table("positions"):
            shipments = materialize(shipments)
            existing = store.read_matching(
                "positions", shipments.select(*key_columns), key_columns
            )
            shipments = shipments.unionByName(existing)
        latest = shipments.groupBy(*key_columns).agg(
            F.max(struct(*position_columns)).alias("last"),
            F.sum("n_lines").alias("n_lines"),
        )
        positions = latest.select(
            *ASSET_KEY,
            "last.line_id",
            "last.location",
            "last.project_code",
            "last.ship_date",
            "n_lines",
            "serial_block",
        )
        draft.upsert(
            "positions", positions.sortWithinPartitions(*key_columns), key_columns
        )

    accepted_lines = accepted(screened).select(*CHECKED_COLUMNS, "sdt_dt_enlev")
    return start_stream(accepted_lines, store, write_micro_batch, trigger_interval)


def start_batch_quality(
    screened: DataFrame,
    lookups: Lookups,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``quality``: each batch's line and flag counts, updated as its lines arrive.

    Each micro-batch appends partial counts per batch and asset to ``tallies``, then re-aggregates
    the affected batches. A line counted as clean is therefore reclassified if a duplicate arrives.
    """

    def write_micro_batch(draft: Draft, micro_batch: DataFrame) -> None:
        validated = validate(
            materialize(micro_batch), lookups.substitutions, lookups.catalog_codes
        )
        new_counts = _count_by_asset(
            flag_missing_location(flag_review(validated), lookups.prefixes)
        )
        all_counts = append_and_read_history(
            draft, "tallies", new_counts, ["batch_id"], spread_by=["asset"]
        )
        draft.upsert("quality", _aggregate_batch_quality(all_counts), ["batch_id"])

    return start_stream(
        screened.select(*CHECKED_COLUMNS, "keep_reasons"),
        store,
        write_micro_batch,
        trigger_interval,
    )


def _count_by_asset(flagged: DataFrame) -> DataFrame:
    """Count lines per batch and ``asset``, which is null for lines that cannot be duplicates."""
    asset = expr(
        "IF(imported AND article_key <> '', struct(article_key, serial_key), NULL)"
    )
    return (
        with_asset_key(flagged)
        .withColumn("imported", is_accepted())
        .groupBy("batch_id", asset.alias("asset"))
        .agg(
            count("*").alias("n_lines"),
            count_if("imported").alias("n_imported"),
            expr("count_if(imported AND is_review) AS n_review"),
            expr("count_if(imported AND is_missing_location) AS n_missing_location"),
            expr(
                "count_if(imported AND NOT (is_review OR is_missing_location)) AS n_unflagged"
            ),
        )
    )


def _aggregate_batch_quality(partial_counts: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS]
    asset_counts = partial_counts.groupBy("batch_id", "asset").agg(
        *sum_exprs, F.sum("n_unflagged").alias("n_unflagged")
    )
    is_duplicate = "asset IS NOT NULL AND n_lines > 1"
    return asset_counts.groupBy("batch_id").agg(
        *sum_exprs,
        expr(f"sum(IF({is_duplicate}, n_lines, 0)) AS n_duplicate"),
        expr(f"sum(IF({is_duplicate}, 0, n_unflagged)) AS n_clean"),
    )
