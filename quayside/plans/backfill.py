"""Backfill past weeks using the extracts and master data as of the end of each week.

Each week is a regular weekly run in its own folder, so its output, lease and log match those of a
scheduled run, and rerunning one week does not affect the others. Each run processes all feeds at
once. Several runs execute concurrently and share the ERP pages, which are parsed only once.
"""

from collections.abc import Collection
from dataclasses import replace
from datetime import date, timedelta
from functools import cache, partial, reduce
from itertools import batched
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quayside.configuration import Site
from quayside.distributed.scratch import run_concurrently
from quayside.functions.tags import utc_date, week_start, week_tag_of
from quayside.plans.inputs import Inputs, TableLoader
from quayside.plans.journal import with_retries
from quayside.plans.weekly import WeeklyRun
from quayside.sources.pages import parse_pages

# Maximum number of weekly runs on the cluster at a time.
MAX_CONCURRENT_WEEKS = 8

_OUTCOME_SCHEMA = (
    "run_date date, feed string, week_tag string, file_name string, outcome string, n_rows long, "
    "n_imported long, n_review long, n_missing_location long, n_duplicate long, "
    "fresh_catalog boolean, fresh_locations boolean, exit_code int"
)


def run_dates(inbox: DataFrame, today: date) -> list[date]:
    """Return the Sunday of each ISO week in which a file landed, capped at ``today``."""
    mondays = (
        inbox.select(week_start(utc_date("modified_at"))).dropna().distinct().collect()
    )
    return sorted(min(monday + timedelta(days=6), today) for [monday] in mondays)


def backfill(
    spark: SparkSession, site: Site, today: date, weeks: Collection[str] | None = None
) -> DataFrame:
    """Run each week up to ``today`` in which a file landed; return outcomes per feed and week.

    Args:
        weeks: Week tags to rerun. Defaults to all weeks.

    Raises:
        ValueError: If no file landed in one of the requested weeks.
    """
    base_inputs = Inputs.of(spark, site).as_of(today)
    inputs = replace(
        base_inputs,
        inbox_files=_memoize(base_inputs.inbox_files),
        erp_pages=_memoize(lambda: parse_pages(base_inputs.erp_pages())),
    )
    days = with_retries(lambda _: run_dates(inputs.inbox_files(), today), site.retries)
    if unknown_weeks := set(weeks or ()) - set(map(week_tag_of, days)):
        raise ValueError(
            f"no file landed in the week of the run {', '.join(sorted(unknown_weeks))}"
        )

    def run_week(run_date: date) -> DataFrame:
        weekly_run = WeeklyRun.of(spark, site, run_date, inputs.as_of(run_date))
        weekly_run.run()
        return _get_run_outcomes(weekly_run)

    tasks = (
        partial(run_week, day)
        for day in days
        if weeks is None or week_tag_of(day) in weeks
    )
    outcomes = (
        df
        for chunk in batched(tasks, MAX_CONCURRENT_WEEKS)
        for df in run_concurrently(spark, *chunk)
    )
    return reduce(
        DataFrame.unionByName, outcomes, spark.read.schema(_OUTCOME_SCHEMA).parquet()
    )


def _get_run_outcomes(run: WeeklyRun) -> DataFrame:
    return run.outcomes().withColumns(
        {
            "run_date": lit(run.today),
            "week_tag": lit(week_tag_of(run.today)),
            "fresh_catalog": lit(run.is_fresh("product")),
            "fresh_locations": lit(run.is_fresh("location")),
            "exit_code": expr("int(outcome IN ('error', 'failed'))"),
        }
    )


def _memoize(loader: TableLoader) -> TableLoader:
    """Wrap a loader in a thread-safe cache. Failures are not cached, so a retry loads again."""
    lock, cached_loader = Lock(), cache(loader)

    def load_with_lock() -> DataFrame:
        with lock:
            return cached_loader()

    return load_with_lock
