"""Track extract deliveries: arrival, freshness and redeliveries that replace earlier batches."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    date_sub,
    expr,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from quayside.distributed.joins import lookup_join
from quayside.functions.tags import (
    date_tag,
    is_extract_name,
    name_date,
    is_same_iso_week,
    parse_tag_date,
    utc_date,
    week_start,
    week_tag,
    week_tag_of,
)
from quayside.settings import DEFAULTS, Settings

# Deduplication key: a delivery supersedes earlier deliveries with the same key.
DELIVERY_KEY = ("feed", "date_tag")
LANDING_ORDER = ("landed_at", "batch_id")


def with_tags(files: DataFrame) -> DataFrame:
    """Add the ``date_tag`` parsed from ``file_name`` and the corresponding ``week_tag``."""
    tagged = files.withColumn("date_tag", date_tag("file_name"))
    return tagged.withColumn("week_tag", week_tag(parse_tag_date("date_tag")))


def with_batch_name(batches: DataFrame) -> DataFrame:
    """Add a human-readable ``batch_name`` built from the feed and date tag."""
    return batches.withColumn("batch_name", concat_ws("_", *DELIVERY_KEY))


def tagged_deliveries(batches: DataFrame) -> DataFrame:
    """Add ``date_tag`` and drop deliveries that do not have one."""
    return batches.withColumn("date_tag", date_tag("file_name")).filter(
        "date_tag IS NOT NULL"
    )


def current_deliveries(batches: DataFrame) -> DataFrame:
    """Return the latest delivery and the delivery count for each feed and date tag."""
    return (
        tagged_deliveries(batches)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.max(struct(*LANDING_ORDER)).alias("last"),
            count("*").alias("n_deliveries"),
        )
        .select(*DELIVERY_KEY, "last.*", "n_deliveries")
    )


def filter_lines_by_batches(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the lines that belong to the given batches."""
    return lookup_join(lines, batches.select("batch_id"), ["batch_id"], "left_semi")


def current_lines(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the lines of the latest deliveries, with their ``feed`` and ``landed_at``."""
    latest_batches = current_deliveries(batches).select("batch_id", "feed", "landed_at")
    return lookup_join(lines, latest_batches, ["batch_id"], "inner")


def latest_extracts_by_name(
    inbox: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each feed's extract whose file name sorts last, with the date parsed from it."""
    candidate = when(
        is_extract_name("file_name", settings), struct("file_name", "file_id")
    )
    return (
        inbox.groupBy("feed")
        .agg(count(candidate).alias("n_candidates"), F.max(candidate).alias("newest"))
        .select("feed", "n_candidates", "newest.file_id", "newest.file_name")
        .withColumn("file_date", name_date("file_name"))
    )


def check_freshness(
    inbox: DataFrame, today: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mark each feed 'ready' if its latest extract is dated in the ISO week of ``today``.

    The status is 'error' if the latest file name has no valid date. There is no fallback to the
    previous file, since reimporting last week's extract is worse than waiting.
    """
    status = (
        when(col("n_candidates") == 0, "not_ready")
        .when(isnull("file_date"), "error")
        .when(is_same_iso_week("file_date", lit(today)), "ready")
        .otherwise("not_ready")
    )
    return (
        latest_extracts_by_name(inbox, settings)
        .withColumn("status", status)
        .withColumn("week_tag", when(col("status") == "ready", week_tag_of(today)))
    )


def build_delivery_calendar(
    inbox: DataFrame, today: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each feed's delivery status for every week since its first extract.

    The status is 'on_time', 'late', 'missing' or 'awaited'. An extract is late if it landed after
    the week it is dated in, because the freshness check would reject it by then.
    """
    current_week = lit(today - timedelta(days=today.weekday()))
    delivered_weeks = (
        inbox.filter(is_extract_name("file_name", settings))
        .groupBy(
            "feed", week_start(parse_tag_date(date_tag("file_name"))).alias("dated")
        )
        .agg(count("*").alias("n_files"), F.min("modified_at").alias("first_landed_at"))
        .filter(col("dated") <= current_week)
    )
    # Fill gaps by exploding each delivered week into one row per week until the next delivery.
    next_delivery_week = lead("dated").over(Window.partitionBy("feed").orderBy("dated"))
    weeks = delivered_weeks.withColumn(
        "until", coalesce(date_sub(next_delivery_week, 7), current_week)
    ).withColumn("n_days", expr("explode(sequence(0, datediff(until, dated), 7))"))

    week = date_add("dated", "n_days")
    has_files = col("n_days") == 0
    status = (
        when(
            has_files & (utc_date("first_landed_at") < date_add("dated", 7)), "on_time"
        )
        .when(has_files, "late")
        .when(week == current_week, "awaited")
        .otherwise("missing")
    )
    return weeks.select(
        "feed",
        week.alias("week_start"),
        when(has_files, col("n_files")).otherwise(0).alias("n_files"),
        when(has_files, col("first_landed_at")).alias("first_landed_at"),
        status.alias("status"),
    )
