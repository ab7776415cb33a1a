"""Scheduled weekly pipeline: turns landed files into import workbooks and notices for all feeds.

Each step publishes its tables to ``<output>/<week tag>/<step>/`` and reads only the published
output of upstream steps, so any step can be rerun on its own. Every step passes a ``batches``
table with one row per feed downstream. A feed that cannot proceed keeps its row, with ``status``
and ``stopped_by`` set, and gets an entry in the step's ``alerts``; other feeds are not blocked.

Every step attempt is logged to ``<output>/<week tag>/log/``, with the metrics observed while its
tables were written. No job reads a table back just to count its rows.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit, when

from quayside.configuration import Retries, SettingsError, Site
from quayside.distributed.metrics import observed
from quayside.distributed.scratch import run_concurrently
from quayside.filesystem import FileSystem
from quayside.functions.tags import date_tag, week_tag_of
from quayside.operators import alerts, articles, screening
from quayside.operators.deliveries import filter_lines_by_batches, with_batch_name
from quayside.operators.locations import build_prefix_map
from quayside.operators.summaries import (
    WITHDRAWN,
    screening_metrics,
    validation_metrics,
)
from quayside.plans.delivery import workbook_folder, write_stage_workbooks
from quayside.plans.importing import write_export
from quayside.plans.inputs import Inputs
from quayside.plans.intake import FILE_COLUMNS, write_fetch, write_ingest
from quayside.plans.journal import (
    NO_RETRIES,
    SPARK_ERRORS,
    Counts,
    Journal,
    read_journals,
)
from quayside.plans.lease import exclusive
from quayside.plans.master_data import RECORD_ORDER, refresh_catalog, refresh_locations
from quayside.plans.reporting import run_report
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.manifests import write_manifests
from quayside.sinks.store import BATCHES, Draft, Store

log = logging.getLogger(__name__)

STEPS = ("refresh", "fetch", "ingest", "screen", "validate", "export", "report")

# Maps each stage table upstream of the export to the step that writes it.
_STEP_BY_TABLE = {
    "ingested": "ingest",
    "screened": "screen",
    "accepted": "validate",
    "excluded": "validate",
}

# Master data model -> (store folder, refreshed table, fallback input).
_LISTS = {
    "product": ("refresh/catalog", "catalog", "article_catalog"),
    "location": ("refresh/locations", "transit_in", "location_list"),
}

_LOCATION_CHECK = "export/locations"


def describe_run(output: str, today: date, only: str | None = None) -> list[str]:
    """Describe each selected step and its output folder, without starting Spark."""
    folder = _week_folder(output, today)
    return [
        f"{step}: {getattr(WeeklyRun, step).__doc__} Writes to {folder}/{step}"
        for step in _select_steps(only)
    ]


class WeeklyRun:
    """The pipeline run for one date. A rerun in the same week replaces only the batches it loads.

    Args:
        workbooks: The stage tables that the export step also writes as XLSX workbooks.
        retries: Retry policy for read or write failures in each master data refresh and the fetch.

    Attributes:
        step: The step that is running, or at which the run ended.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        output: str,
        today: date,
        settings: Settings = DEFAULTS,
        workbooks: Collection[str] = ("import",),
        retries: Retries = Retries(),
    ):
        self.spark = spark
        self.inputs = inputs
        self.output = output.rstrip("/")
        self.today = today
        self.settings = settings
        self.workbooks = workbooks
        self.week_folder = _week_folder(output, today)
        self.retries = retries
        self.step: str | None = None
        self._journal = Journal(spark, f"{self.week_folder}/log", today)
        self._stores: dict[str, Store] = {}
        self._is_fresh: dict[str, bool] = {}

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        site: Site,
        today: date,
        inputs: Inputs | None = None,
        workbooks: Collection[str] = ("import",),
    ) -> "WeeklyRun":
        """Create a run from a site's configuration."""
        inputs = inputs or Inputs.of(spark, site)
        return cls(
            spark,
            inputs,
            site.path("output"),
            today,
            site.rules,
            workbooks,
            site.retries,
        )

    def store(self, step: str) -> Store:
        """Return the store that holds a step's tables."""
        if step not in self._stores:
            folder = f"{self.week_folder}/{step}"
            self._stores[step] = Store(
                self.spark, folder, batch_key=["feed", "file_name"]
            )
        return self._stores[step]

    def run(self, only: str | None = None) -> None:
        """Run all steps in order, or one. Raises ``RunInProgressError`` on a concurrent run."""
        self._run_steps(_select_steps(only))

    def raise_alerts(self) -> None:
        """Run only the steps and checks needed to record the same alerts as a full run."""
        self._run_steps(STEPS[: STEPS.index("validate")])
        self._check_locations(self._location_list()[0])

    def outcomes(self) -> DataFrame:
        """Return each feed's latest outcome, with row counts if its batch was processed."""
        feeds = self._feeds("validate").select("feed", "file_name", "status")
        exported = self.store("export").read_last_run(BATCHES)
        summaries = exported.filter(col("outcome") != WITHDRAWN).drop("file_name")
        return feeds.join(summaries, "feed", "left").select(
            "feed",
            "file_name",
            coalesce("outcome", "status").alias("outcome"),
            col("n_total").alias("n_rows"),
            "n_imported",
            "n_review",
            "n_missing_location",
            "n_duplicate",
        )

    def alerts(self) -> DataFrame:
        """Return the union of the alerts from each step's last run; see ``operators.alerts``."""
        stores = map(self.store, [*STEPS, _LOCATION_CHECK])
        alert_dfs = (
            store.read("alerts") for store in stores if store.has_table("alerts")
        )
        return reduce(DataFrame.unionByName, alert_dfs, alerts.empty_alerts(self.spark))

    def entries(self) -> DataFrame:
        """Return this run's log entries; see ``plans.journal``."""
        entries = read_journals(self.spark, self._journal.folder)
        return entries.filter(col("run_id") == self._journal.run_id)

    def is_fresh(self, model: str) -> bool:
        """Return whether this week's last 'product' or 'location' refresh produced any rows.

        The refresh caches the result, so only a step run on its own has to read the table.
        """
        folder, table, _ = _LISTS[model]
        if model not in self._is_fresh:
            store = self.store(folder)
            self._is_fresh[model] = (
                store.has_table(table) and not store.read(table).isEmpty()
            )
        return self._is_fresh[model]

    def refresh(self) -> None:
        """Rebuild the article catalog and the location tables from the landed pages."""

        def refresh_location_tables(pages: DataFrame, store: Store) -> Counts:
            return refresh_locations(pages, self._allowed(), store)

        catalog_alerts, location_alerts = run_concurrently(
            self.spark,
            partial(self._try_refresh, "product", refresh_catalog),
            partial(self._try_refresh, "location", refresh_location_tables),
        )
        with self.store("refresh").publish() as draft:
            _write_alerts(draft, catalog_alerts.unionByName(location_alerts))

    def fetch(self) -> Counts:
        """Take in each feed's newest extract if it is dated in this week."""
        stop_reason = (
            when(col("n_candidates") == 0, "fetch/no_file")
            .when(col("status") == "error", "fetch/bad_date")
            .when(col("status") == "not_ready", "fetch/not_this_week")
        )
        with self.store("fetch").publish() as draft:
            inbox = self.inputs.inbox_files()
            download_dir = f"{self.output}/downloads"
            fetched = write_fetch(draft, inbox, self.today, download_dir, self.settings)
            feeds = fetched.withColumns(
                {
                    "batch_id": col("file_id"),
                    "date_tag": date_tag("file_name"),
                    "stop": stop_reason,
                }
            ).selectExpr(
                *FILE_COLUMNS, "download_path AS path", "status", "stop AS stopped_by"
            )
            return _write_feed_status(
                draft, feeds, feeds.withColumn("missing_columns", lit(""))
            )

    def ingest(self) -> Counts:
        """Read the fetched extracts into lines."""
        feeds = self._feeds("fetch")
        downloads = self.store("fetch").read("taken_in")
        files = (
            _filter_ready_feeds(feeds)
            .filter("date_tag IS NOT NULL")
            .join(downloads, "path")
        )
        stop_reason = (
            when(isnull("date_tag"), "ingest/no_date_tag")
            .when(col("verdict") == "no_header", "ingest/no_header")
            .when(col("verdict") == "cannot_screen", "screen/missing_columns")
        )
        with self.store("ingest").publish() as draft:
            audit = write_ingest(draft, files)
            findings = audit.select(
                "batch_id", "verdict", "missing_columns", "extract_path"
            )
            return _mark_failed_feeds(
                draft, feeds.join(findings, "batch_id", "left"), stop_reason
            )

    def screen(self) -> Counts:
        """Give every line its reasons for being kept out of the register."""
        feeds = self._feeds("ingest")
        allowed = self._allowed()
        lines = filter_lines_by_batches(
            self.store("ingest").read_last_run("ingested"), _filter_ready_feeds(feeds)
        )
        screened = screening.screen(lines, allowed, self.settings)
        # Missing export columns only fail a batch that has rows to export.
        exports = (
            screening.accepted(screened)
            .selectExpr("batch_id", "true AS exports")
            .distinct()
        )
        stop_reason = when(
            expr("exports AND verdict = 'cannot_export'"), "export/missing_columns"
        )
        with self.store("screen").publish() as draft:
            line_counts, feed_counts, _ = run_concurrently(
                self.spark,
                partial(_write_lines, draft, "screened", screened, screening_metrics()),
                partial(
                    _mark_failed_feeds,
                    draft,
                    feeds.join(exports, "batch_id", "left"),
                    stop_reason,
                ),
                partial(screening.warn_if_nothing_allowed, allowed),
            )
        return line_counts | feed_counts

    def validate(self) -> Counts:
        """Set the excluded lines aside; translate and check the codes of the others."""
        screened = self.store("screen").read_last_run("screened")
        accepted = screening.accepted(screened)
        catalog = self._refreshed("product") or self.inputs.article_catalog()
        substitutions = articles.substitution_map(self.inputs.article_substitutions())
        validated = articles.validate(
            accepted, substitutions, articles.catalog_codes(catalog)
        )
        with self.store("validate").publish() as draft:
            counts, *_ = run_concurrently(
                self.spark,
                partial(
                    _write_lines, draft, "accepted", validated, validation_metrics()
                ),
                partial(draft.write_lines, "excluded", screening.excluded(screened)),
                partial(draft.replace_batches, self._feeds("screen")),
            )
        return counts

    def export(self) -> None:
        """Write each batch's import rows, workbooks, issues and manifest."""
        feeds = self._feeds("validate")
        store = self.store("export")
        batches = _filter_ready_feeds(feeds).select(*FILE_COLUMNS, "extract_path")
        if "import" in self.workbooks:
            batches = batches.withColumn(
                "workbooks_path", workbook_folder(store, "import")
            )
        failed = feeds.filter("status = 'failed'").selectExpr(
            *FILE_COLUMNS, "stopped_by AS reason"
        )
        fetched_batches = with_batch_name(feeds.filter("status IN ('ready', 'failed')"))
        sources = {table: self.store(step) for table, step in _STEP_BY_TABLE.items()}
        location_list, order_columns = self._location_list()

        def read_lines(table: str) -> DataFrame:
            return filter_lines_by_batches(sources[table].read_last_run(table), batches)

        with store.publish() as draft:
            folders = {
                table: source.last_folder(table) for table, source in sources.items()
            }
            folders["import"] = draft.folder("import")
            stages = read_lines("screened"), read_lines("accepted")
            prefixes = build_prefix_map(location_list, order_columns)
            run_concurrently(
                self.spark,
                partial(
                    write_export, draft, *stages, batches, prefixes, folders, failed
                ),
                partial(self._check_locations, location_list),
            )
            for table in self.workbooks:
                stage_df = read_lines(table) if table in sources else draft.read(table)
                write_stage_workbooks(draft, table, stage_df, fetched_batches)
        write_manifests(store)

    def report(self) -> None:
        """Write a notice for every exported batch, whatever its outcome."""
        run_report(self.store("export"), self.store("report"))

    def _run_steps(self, steps: Sequence[str]) -> None:
        with exclusive(self.spark, f"{self.week_folder}/_lease") as renew_lease:
            for step in steps:
                renew_lease()
                self.step = step
                log.info("Running step %s in %s", step, self.week_folder)
                retries = self.retries if step == "fetch" else NO_RETRIES
                self._journal.run(step, getattr(self, step), retries)

    def _allowed(self) -> DataFrame:
        return screening.allowed_prefixes(self.inputs.mission_allowlist())

    def _location_list(self) -> tuple[DataFrame, Sequence[str]]:
        """Return the active location list and its sort columns."""
        if transit_in := self._refreshed("location"):
            return transit_in, RECORD_ORDER
        return self.inputs.location_list(), ["row_no"]

    def _check_locations(self, location_list: DataFrame) -> None:
        with _log_and_suppress_errors(), self.store(_LOCATION_CHECK).publish() as draft:
            draft.replace_table("alerts", alerts.location_alerts(location_list))

    def _feeds(self, step: str) -> DataFrame:
        return self.store(step).read_last_run(BATCHES).drop("written_in")

    def _try_refresh(
        self, model: str, job: Callable[[DataFrame, Store], Counts]
    ) -> DataFrame:
        """Refresh one master data list and return its alerts.

        On failure, fall back to the stored list: stale data is preferable to blocking the import.
        """
        folder, table, fallback_input = _LISTS[model]
        store = self.store(folder)

        def build_fallback_alert(error: str | None) -> DataFrame:
            path = self.inputs.paths.get(fallback_input)
            modified_on = (
                FileSystem(self.spark, path).modified_on(path) if path else None
            )
            return alerts.fallback_alert(
                self.spark, model, error, modified_on, self.today
            )

        try:
            row_counts = self._journal.run(
                folder, lambda: job(self.inputs.erp_pages(), store), self.retries
            )
        except (*SPARK_ERRORS, SettingsError) as error:
            self._is_fresh[model] = False
            log.exception(
                "Refreshing the %s list failed; going on with the stored one", model
            )
            with store.publish() as draft:
                draft.replace_table(table, self.spark.range(0))
            return build_fallback_alert(f"{type(error).__name__}, see the log")
        self._is_fresh[model] = row_counts[table] > 0
        pull_alerts = alerts.pull_alerts(store.read("unusable_pulls"), self.today)
        return (
            pull_alerts
            if self.is_fresh(model)
            else pull_alerts.unionByName(build_fallback_alert(None))
        )

    def _refreshed(self, model: str) -> DataFrame | None:
        """Return the list from this week's last refresh, or None if it is missing or empty."""
        folder, table, _ = _LISTS[model]
        return self.store(folder).read(table) if self.is_fresh(model) else None


def _week_folder(output: str, today: date) -> str:
    return f"{output.rstrip('/')}/{week_tag_of(today)}"


def _select_steps(only: str | None) -> tuple[str, ...]:
    if only is not None and only not in STEPS:
        raise ValueError(f"unknown step '{only}'; the steps are {', '.join(STEPS)}")
    return (only,) if only else STEPS


def _filter_ready_feeds(feeds: DataFrame) -> DataFrame:
    return feeds.filter("status = 'ready'")


def _mark_failed_feeds(draft: Draft, feeds: DataFrame, stop: Column) -> Counts:
    """Write the feed statuses, marking ready feeds with a non-null ``stop`` reason as failed."""
    should_fail = (col("status") == "ready") & stop.isNotNull()
    updated = feeds.withColumns(
        {
            "status": when(should_fail, "failed").otherwise(col("status")),
            "stopped_by": when(should_fail, stop).otherwise(col("stopped_by")),
        }
    )
    return _write_feed_status(
        draft, updated, feeds.filter(should_fail).withColumn("stopped_by", stop)
    )


def _write_feed_status(
    draft: Draft, feeds: DataFrame, stopped_feeds: DataFrame
) -> Counts:
    n_ready = count_if(col("status") == "ready")
    (_, counts), _ = run_concurrently(
        draft.store.spark,
        partial(observed, feeds, draft.replace_batches, n_ready=n_ready),
        partial(_write_alerts, draft, alerts.feed_alerts(stopped_feeds)),
    )
    return {"n_feeds": counts["n_rows"], "n_ready": counts["n_ready"]}


def _write_lines(
    draft: Draft, table: str, lines: DataFrame, metrics: dict[str, Column]
) -> Counts:
    return observed(lines, partial(draft.write_lines, table), **metrics)[1]


def _write_alerts(draft: Draft, found: DataFrame) -> None:
    with _log_and_suppress_errors():
        draft.replace_table("alerts", found)


@contextmanager
def _log_and_suppress_errors() -> Iterator[None]:
    """Log and suppress Spark errors so that a failed alert write does not abort the import."""
    try:
        yield
    except SPARK_ERRORS:
        log.exception("Alerts could not be stored; going on without them")
