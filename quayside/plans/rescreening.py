"""Resume the import at the screening stage from extracts saved as workbooks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, isnotnull, lit, when

from quayside.distributed.scratch import materialize, run_concurrently
from quayside.layout import SCREENING_CELLS, headers
from quayside.operators.conform import has_data
from quayside.operators.deliveries import (
    filter_lines_by_batches,
    with_batch_name,
    with_tags,
)
from quayside.operators.screening import screen
from quayside.operators.summaries import WITHDRAWN
from quayside.plans.delivery import write_stage_workbooks
from quayside.plans.resume import latest_saves
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.files import copy_files, path_under
from quayside.sinks.manifests import write_manifests
from quayside.sinks.store import BATCHES, Draft, Store
from quayside.sinks.workbooks import EXTRA_CELLS, SheetLayout
from quayside.sources.workbooks import (
    CELL_HEADERS,
    DECISION_HEADERS,
    rejection_reason,
    scan_workbooks,
    get_workbook_summaries,
    get_workbook_lines,
)

# The recomputed decision columns, followed by all other input columns unchanged.
_SCREENED_SHEET = SheetLayout(DECISION_HEADERS | {EXTRA_CELLS: ""}, "pcl_no_serie_lot")


def screen_workbooks(
    workbooks: DataFrame,
    allowed_prefixes: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
) -> None:
    """Rescreen every row in the latest version of each workbook, ignoring stored decisions.

    Each workbook's ``outcome`` is recorded in ``batches``. For 'screened', its rows are written to
    ``screened`` and to a screened workbook. For 'empty_extract', a manifest points to a copy of the
    file. For 'unreadable' and 'cannot_screen', a ``reason`` is recorded. In all cases the
    workbook's previous rows, screened workbook and manifest are superseded.

    Args:
        workbooks: Rows with the ``review_workbooks`` schema, e.g. from ``read_workbook_folder``.
        store: A store created by ``resume.create_workbook_store``.
    """
    latest = with_batch_name(with_tags(latest_saves(workbooks)))
    files = workbooks.selectExpr("workbook_id AS batch_id", "content")
    previous = store.read(BATCHES) if store.has_table(BATCHES) else None
    with store.publish() as draft:
        latest_files = files.join(latest, "batch_id", "semi")
        decision_headers = set(DECISION_HEADERS.values())
        scan = scan_workbooks(
            latest_files, CELL_HEADERS, decision_headers, settings.date_cells
        )
        scan = scan.drop("n_date_cells")
        batches = materialize(_with_outcome(latest, scan, draft))
        lines = filter_lines_by_batches(
            get_workbook_lines(scan), batches.filter("outcome = 'screened'")
        )
        empty = batches.filter("outcome = 'empty_extract'").select(
            "batch_id", "extract_path"
        )

        def write_screened() -> None:
            draft.write_lines("screened", screen(lines, allowed_prefixes, settings))
            rows = draft.read("screened")
            write_stage_workbooks(
                draft, "screened", rows, batches, sheet=_SCREENED_SHEET
            )

        copies = copy_files(files.join(empty, "batch_id"), "extract_path")
        run_concurrently(
            store.spark,
            write_screened,
            partial(draft.replace_batches, batches),
            partial(draft.append, "copies", copies),
        )
    _write_manifests(store, previous)


def _with_outcome(batches: DataFrame, scan: DataFrame, draft: Draft) -> DataFrame:
    data_flags = scan.groupBy("batch_id").agg(bool_or(has_data()).alias("has_data"))
    reason = rejection_reason(headers(SCREENING_CELLS))
    outcome = (
        when(isnotnull("error"), "unreadable")
        .when(~col("has_data"), "empty_extract")
        .when(isnotnull(reason), "cannot_screen")
        .otherwise("screened")
    )
    is_empty = outcome == "empty_extract"
    copy_path = path_under(draft.folder("empty_extracts"), "feed", "file_name")
    return (
        batches.join(get_workbook_summaries(scan), "batch_id")
        .join(data_flags, "batch_id")
        .select(
            *batches.columns,
            outcome.alias("outcome"),
            when(~is_empty, reason).alias("reason"),
            when(is_empty, copy_path).alias("extract_path"),
        )
    )


def _write_manifests(store: Store, previous: DataFrame | None) -> None:
    """Write manifests for empty extracts and withdraw those of extracts no longer marked empty."""
    batches = store.read_last_run(BATCHES).withColumns(
        {"output_dir": lit(store.root), "total_rows": lit(0)}
    )
    is_empty = col("outcome") == "empty_extract"
    pending = batches.filter(is_empty)
    if previous:
        changed = batches.filter(~is_empty).join(
            previous.filter(is_empty), store.batch_key, "semi"
        )
        reason = expr("coalesce(reason, 'a later save holds data')")
        pending = pending.unionByName(
            changed.withColumns({"outcome": lit(WITHDRAWN), "reason": reason})
        )
    write_manifests(store, pending)
