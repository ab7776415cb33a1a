"""Monitor other pipeline runs through their output files: alerts and turnaround times."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.distributed.joins import lookup_join
from quayside.distributed.scratch import run_concurrently
from quayside.operators.deliveries import DELIVERY_KEY
from quayside.operators.listing import catalog_files, is_manifest
from quayside.operators.summaries import FLAG_COUNTS
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.store import Draft, Store
from quayside.sources.manifests import parse_manifests
from quayside.streaming.runner import append_and_read_history, start_stream

# A download is considered stalled if no manifest follows within this time.
RUN_TIME_LIMIT = timedelta(hours=24)

# Rows that arrive together usually share a date tag, so it leads the sort and lookup key.
_BATCH_KEY = ("date_tag", "feed")

_MICROS_PER_SECOND = 1_000_000

# The next-manifest lookup uses time buckets (slices) of 2**26 microseconds, about a minute.
_SLICE_BITS = 26


def alert_level() -> Column:
    """Return a column expression for the alert severity of a parsed manifest."""
    is_flagged = (col("outcome") == "completed") & (greatest(*FLAG_COUNTS) > 0)
    return (
        when(col("outcome") == "empty_extract", "action_needed")
        .when(is_flagged, "review_needed")
        .otherwise("info")
    )


def start_manifest_alerts(
    manifests_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write one notification per valid manifest to ``outbox``, and invalid ones to ``quarantine``.

    ``alerts`` holds the alert level of each delivery's latest manifest, regardless of arrival
    order. Consumers of the outbox are responsible for sending the notifications.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        parsed_df = parse_manifests(batch_df)
        valid_df = parsed_df.filter("status = 'valid'").select(
            "manifest_id",
            "file_name",
            "modified_at",
            *DELIVERY_KEY,
            "week_tag",
            "outcome",
            "total_rows",
            *FLAG_COUNTS,
            alert_level().alias("alert_level"),
        )
        invalid_df = parsed_df.filter("status <> 'valid'").select(
            *batch_df.columns, "status", "missing_keys"
        )
        run_concurrently(
            store.spark,
            partial(draft.append, "outbox", valid_df),
            partial(draft.append, "quarantine", invalid_df),
        )
        draft.upsert(
            "alerts", _merge_latest_alerts(draft.read("outbox"), store), _BATCH_KEY
        )

    return start_stream(manifests_df, store, write_batch, trigger_interval)


def _merge_latest_alerts(notifications_df: DataFrame, store: Store) -> DataFrame:
    """Merge notifications with stored alerts and return the latest alert per affected delivery."""
    state_cols = ["modified_at", "manifest_id", "outcome", "alert_level"]
    alerts_df = notifications_df.filter("date_tag IS NOT NULL").selectExpr(
        *DELIVERY_KEY, *state_cols, "1L AS n_manifests"
    )
    if store.has_table("alerts"):
        alerts_df = alerts_df.unionByName(
            store.read_matching("alerts", alerts_df.select(*_BATCH_KEY), _BATCH_KEY)
        )
    return (
        alerts_df.groupBy(*DELIVERY_KEY)
        .agg(
            F.max(struct(*state_cols)).alias("last"),
            F.sum("n_manifests").alias("n_manifests"),
        )
        .select(*DELIVERY_KEY, "last.*", "n_manifests")
    )


def start_turnaround(
    listing_df: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``runs`` table with each download's matching manifest and turnaround time.

    Either side may arrive first, with unbounded delay, which rules out a watermarked join. Both
    are stored in ``events``, and each micro-batch recomputes only the affected deliveries. A
    download has status 'stalled' until a matching manifest is seen.
    """
    is_download = expr("area = 'downloads' AND stage = 'source'")
    is_run_event = is_download | ((col("area") == "output") & is_manifest())
    events_df = (
        catalog_files(listing_df, settings)
        .filter(is_run_event & isnotnull("date_tag"))
        .select(
            "entry_id", *DELIVERY_KEY, "modified_at", is_download.alias("is_download")
        )
    )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        history_df = append_and_read_history(
            draft, "events", batch_df, _BATCH_KEY, spread_by=["entry_id"]
        )
        draft.upsert("runs", compute_run_durations(history_df), ["entry_id"])

    return start_stream(events_df, store, write_batch, trigger_interval)


def compute_run_durations(events_df: DataFrame) -> DataFrame:
    """Match each download to the next manifest of the same delivery within ``RUN_TIME_LIMIT``.

    This is a forward as-of join that avoids generating candidate pairs: the next manifest is
    either later in the same time bucket, or the first one in a later bucket.
    """
    timestamped_df = events_df.withColumn("at", unix_micros("modified_at"))
    timeline_df = (
        timestamped_df.groupBy(*DELIVERY_KEY, "at")
        .agg(expr("min(entry_id) FILTER (WHERE NOT is_download) AS entry_id"))
        .selectExpr(
            *DELIVERY_KEY,
            "at",
            f"shiftright(at, {_SLICE_BITS}) AS slice",
            "IF(entry_id IS NULL, NULL, struct(at, entry_id)) AS manifest",
        )
    )
    bucket_key = [*DELIVERY_KEY, "slice"]
    later_buckets_window = (
        Window.partitionBy(*DELIVERY_KEY)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_after_bucket_df = (
        timeline_df.groupBy(bucket_key)
        .agg(F.min("manifest").alias("first"))
        .select(*bucket_key, F.min("first").over(later_buckets_window).alias("beyond"))
    )
    next_in_bucket = F.min("manifest").over(
        Window.partitionBy(bucket_key).orderBy(desc("at"))
    )
    next_manifest_df = timeline_df.join(next_after_bucket_df, bucket_key).withColumn(
        "next", coalesce(next_in_bucket, "beyond")
    )
    limit_micros = int(RUN_TIME_LIMIT.total_seconds()) * _MICROS_PER_SECOND
    within_limit_df = next_manifest_df.filter(f"next.at - at <= {limit_micros}").select(
        *DELIVERY_KEY, "at", "next"
    )
    downloads_df = timestamped_df.filter("is_download")
    return lookup_join(
        downloads_df, within_limit_df, [*DELIVERY_KEY, "at"], "left", ["entry_id"]
    ).selectExpr(
        "entry_id",
        *DELIVERY_KEY,
        "next.entry_id AS manifest_entry_id",
        f"(next.at - at) DIV {_MICROS_PER_SECOND} AS seconds_taken",
        "IF(next IS NULL, 'stalled', 'finished') AS status",
    )
