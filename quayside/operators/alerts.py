"""Build a run's user-facing alerts as rows with a common schema.

Each alert has the ``step`` it relates to, a ``reason`` from a fixed set, a ``subject`` and a
human-readable ``message``. ``age_days`` and ``detail`` are null where they do not apply.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    datediff,
    expr,
    isnull,
    lit,
    sort_array,
    split,
    substring_index,
    when,
)

from quayside.functions.tags import utc_date
from quayside.functions.text import format_template
from quayside.layout import EXPORT_CELLS, SCREENING_CELLS, header_array_sql
from quayside.operators.locations import location_prefixes

# Message templates for feed failures, keyed by "step/reason".
FEED_FAILURE_MESSAGES = {
    "fetch/no_file": "has delivered no extract",
    "fetch/bad_date": "has a newest extract whose name holds no real day",
    "fetch/not_this_week": "has a newest extract that is not dated in this week",
    "ingest/no_date_tag": "has an extract whose name has no date tag",
    "ingest/no_header": "has an extract without a header",
    "screen/missing_columns": "cannot be screened, as its extract lacks {detail}",
    "export/missing_columns": "cannot be exported, as its extract lacks {detail}",
}

_REQUIRED_COLUMNS_BY_FAILURE = {
    "screen/missing_columns": SCREENING_CELLS,
    "export/missing_columns": EXPORT_CELLS,
}


def empty_alerts(spark: SparkSession) -> DataFrame:
    return _build_alerts(spark.range(0), "", "", "", "")


def feed_alerts(feeds: DataFrame) -> DataFrame:
    """Build an alert for each feed whose ``stopped_by`` is a key of :data:`FEED_FAILURE_MESSAGES`.

    ``missing_columns`` is a comma-separated list of the expected headers missing from the extract.
    """
    failure = col("stopped_by")
    missing_columns = split("missing_columns", ",")
    missing_required = (
        when(
            failure == key,
            array_intersect(missing_columns, expr(header_array_sql(required))),
        )
        for key, required in _REQUIRED_COLUMNS_BY_FAILURE.items()
    )
    messages = (
        when(failure == key, format_template(f"Feed '{{feed}}' {template}."))
        for key, template in FEED_FAILURE_MESSAGES.items()
    )
    return _build_alerts(
        feeds.filter(failure.isNotNull()).withColumn(
            "detail", array_join(sort_array(coalesce(*missing_required)), ",")
        ),
        step=substring_index(failure, "/", 1),
        reason=substring_index(failure, "/", -1),
        subject=col("feed"),
        message=coalesce(*messages),
        detail=col("detail"),
    )


def pull_alerts(unusable_pulls: DataFrame, today: date) -> DataFrame:
    """Build an alert for each failed or incomplete latest pull, with the age of the active pull."""
    fallback_message = when(
        isnull("current_pull_id"),
        "none of its pulls can be used, so it has no records in force.",
    ).otherwise(
        format_template(
            "pull {current_pull_id} stays in force and is {age_days} day(s) old."
        )
    )
    age_days = datediff(lit(today), utc_date("current_fetched_at"))
    return _build_alerts(
        unusable_pulls.withColumn("age_days", age_days),
        step="refresh",
        reason=col("status"),
        subject=format_template("{model}:{company_id}"),
        message=concat(
            format_template("The newest pull of {model}:{company_id} is {status}; "),
            fallback_message,
        ),
        age_days=col("age_days"),
    )


def fallback_alert(
    spark: SparkSession,
    model: str,
    error: str | None,
    stored_on: date | None,
    today: date,
) -> DataFrame:
    """Build the alert for falling back to a stored list after a failed or empty refresh."""
    age_text = (
        f"{(today - stored_on).days} day(s) old" if stored_on else "of unknown age"
    )
    outcome = f"failed ({error})" if error else "gave no rows"
    message = f"Refreshing the {model} list {outcome}. The stored list, {age_text}, stays in use."
    return _build_alerts(
        spark.range(1), "refresh", "error" if error else "empty_list", model, message
    )


def location_alerts(location_list: DataFrame) -> DataFrame:
    """Build an alert for each prefix with multiple paths and each path without a prefix."""
    paths = (
        location_prefixes(location_list)
        .select("mission_prefix", "location_path")
        .distinct()
    )
    is_missing_prefix = isnull("mission_prefix")
    path_counts = paths.groupBy(
        "mission_prefix", coalesce(*paths.columns).alias("subject")
    ).count()
    return _build_alerts(
        path_counts.filter(is_missing_prefix | (col("count") > 1)),
        step="export",
        reason=when(is_missing_prefix, "unusable_path").otherwise("ambiguous_prefix"),
        subject=col("subject"),
        message=when(
            is_missing_prefix,
            format_template(
                "The location '{subject}' names no mission and is skipped."
            ),
        ).otherwise(
            format_template(
                "The prefix {subject} has {count} locations; the first listed is used."
            )
        ),
    )


def _build_alerts(
    df: DataFrame,
    step: Column | str,
    reason: Column | str,
    subject: Column | str,
    message: Column | str,
    age_days: Column | None = None,
    detail: Column | None = None,
) -> DataFrame:
    return df.select(
        lit(step).alias("step"),
        lit(reason).alias("reason"),
        lit(subject).alias("subject"),
        lit(age_days).cast("int").alias("age_days"),
        lit(detail).cast("string").alias("detail"),
        lit(message).alias("message"),
    )
