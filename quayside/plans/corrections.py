"""Resume the import at the export stage from validated workbooks with corrected article codes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from quayside.distributed.scratch import materialize, run_concurrently
from quayside.functions.text import strip
from quayside.layout import EXPORT_CELLS, headers
from quayside.operators.articles import REVIEW, article_check
from quayside.operators.deliveries import with_tags
from quayside.operators.parts import batch_completeness
from quayside.operators.screening import mission_prefix
from quayside.plans.delivery import workbook_folder, write_stage_workbooks
from quayside.plans.importing import write_export
from quayside.settings import DEFAULTS, Settings
from quayside.sinks.manifests import write_manifests
from quayside.sinks.store import Store
from quayside.sources.numbered import NumberedWorkbooks, read_numbered_workbooks
from quayside.sources.workbooks import CELL_HEADERS, CHECK_HEADER

COLUMNS = CELL_HEADERS | {"article_check": CHECK_HEADER}

REQUIRED_HEADERS = (
    CHECK_HEADER,
    *headers(["fcl_art_code", "pct_cli_code_liv", *EXPORT_CELLS]),
)

# line_id packs the file number into the high bits and the sheet row into this many low bits.
_ROW_BITS = 21


def export_corrected(
    folder: str, prefixes: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> None:
    """Export the rows of the workbooks under a folder, using their codes and checks as is.

    Screening, substitution and the catalog lookup are not repeated. Locations and duplicates are
    recomputed across all workbooks of a batch. Each batch's ``import`` rows, ``issues``, import
    workbooks and manifest are overwritten in the store.

    ``rejected`` lists every unused workbook with its reason, and every missing part; see
    ``sources.numbered`` for the file naming convention. An incomplete batch is still exported, and
    its manifest and notice list the missing parts.
    """
    with store.publish() as draft:
        workbooks = read_numbered_workbooks(
            store.spark, folder, COLUMNS, REQUIRED_HEADERS, settings.date_cells
        )
        batches = materialize(_summarize_batches(workbooks))
        lines = _to_validated_lines(workbooks.rows)
        usable = batches.filter("reason IS NULL").withColumn(
            "workbooks_path", workbook_folder(store, "import")
        )
        folders = {"import": draft.folder("import")}
        failed = batches.filter("reason IS NOT NULL")
        run_concurrently(
            store.spark,
            partial(
                draft.replace_table,
                "rejected",
                workbooks.parts.filter("status <> 'used'"),
            ),
            partial(
                write_export, draft, lines, lines, usable, prefixes, folders, failed
            ),
        )
        write_stage_workbooks(draft, "import", draft.read("import"), batches)
    write_manifests(store)


def with_source_position(rows: DataFrame) -> DataFrame:
    """Add each exported row's source ``file_no`` and ``row_no``, decoded from ``line_id``."""
    return rows.selectExpr(
        "*",
        f"int(shiftright(line_id, {_ROW_BITS})) AS file_no",
        f"line_id % {2**_ROW_BITS} AS row_no",
    )


def _summarize_batches(workbooks: NumberedWorkbooks) -> DataFrame:
    """Return one row per batch with its ``lost_parts``, and a ``reason`` if no part is usable."""
    rejection_expr = (
        "array_min(filter(lost_parts, part -> part.status = 'rejected').reason)"
    )
    return with_tags(
        workbooks.batches.join(
            batch_completeness(workbooks.parts), "batch_id"
        ).selectExpr(
            "*",
            f"IF(n_used_parts = 0, coalesce({rejection_expr}, 'its workbooks are void'), NULL) AS reason",
            "nullif(regexp_extract(batch_name, '^(.*)_[0-9]{6}$'), '') AS feed",
            "'A5_EXTRACTION_' || batch_name || '.xlsx' AS file_name",
        )
    )


def _to_validated_lines(rows: DataFrame) -> DataFrame:
    """Convert scanned workbook rows to the schema of validated lines."""
    return rows.withColumns(
        {
            "line_id": expr(f"shiftleft(bigint(file_no), {_ROW_BITS}) + row_no"),
            "keep_reasons": lit(""),
            "mission_prefix": mission_prefix(),
            "substituted": lit(False),
            "article_check": article_check(~strip("article_check").eqNullSafe(REVIEW)),
        }
    ).drop("file_no", "row_no")
