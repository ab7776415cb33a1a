"""The ``quayside`` CLI. Configure paths, lists and rules with ``--settings`` or with options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.configuration import Pace, Retries, SettingsError, Site
from quayside.operators.locations import build_prefix_map
from quayside.operators.parts import IS_MISSING_OR_REJECTED
from quayside.operators.screening import allowed_prefixes
from quayside.plans import backfill as catching_up
from quayside.plans.archive import LOOKUP_TABLES
from quayside.plans.corrections import export_corrected
from quayside.plans.delivery import STAGE_NUMBERS
from quayside.plans.inputs import FILE_SETTINGS, Inputs
from quayside.plans.lease import RunInProgressError
from quayside.plans.lists import load_lists
from quayside.plans.reporting import run_report
from quayside.plans.rescreening import screen_workbooks
from quayside.plans.resume import deliver_resumed, resume_import, create_workbook_store
from quayside.plans.weekly import STEPS, WeeklyRun, describe_run
from quayside.queries import all_queries
from quayside.session import build_session
from quayside.settings import Settings
from quayside.sinks.files import with_copied_files
from quayside.sinks.store import BATCHES, Store
from quayside.sources.lists import LIST_READERS
from quayside.sources.originals import READERS
from quayside.sources.tables import TableReader
from quayside.sources.workbooks import read_workbook_folder
from quayside.streaming.extracts import landed_store, start_import

log = logging.getLogger(__name__)

# Exit codes. If only the report step failed, the import files are still usable.
OK, FAILED, REPORT_FAILED = 0, 1, 3

_FILE_HELP = {
    "inbox_files": "folder of extracts, one subfolder per feed",
    "erp_pages": "folder of master-data response pages",
    "mission_allowlist": "text file of mission prefixes",
    "article_substitutions": "workbook of recodings",
    "article_catalog": "workbook of the register's articles",
    "location_list": "workbook of transit locations",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        settings_path = vars(options).get("settings")
        options.site = (
            Site.from_file(settings_path) if settings_path else Site()
        ).updated(vars(options))
        return options.command(options)
    except SettingsError as error:
        parser.error(str(error))


def weekly(options: argparse.Namespace) -> int:
    """Run the weekly import for every feed, from the master-data refresh to notifications."""
    if options.dry_run:
        print(
            "\n".join(
                describe_run(options.site.path("output"), options.today, options.only)
            )
        )
        return OK
    spark = build_session(options.master)
    run = WeeklyRun.of(spark, options.site, options.today, workbooks=options.workbooks)
    try:
        run.run(options.only)
    except RunInProgressError as error:
        log.warning("Nothing more is done: %s", error)
        return OK
    except Exception:
        log.exception(
            "Step %s failed; once that is put right, it can be run alone", run.step
        )
        return REPORT_FAILED if run.step == "report" else FAILED
    run.alerts().show(options.show, truncate=False)
    return (
        OK if options.only else _show_outcomes(run.outcomes().orderBy("feed"), options)
    )


def backfill(options: argparse.Namespace) -> int:
    """Backfill past weeks using the extracts and master data available as of each week."""
    spark = build_session(options.master)
    outcomes = catching_up.backfill(spark, options.site, options.today, options.weeks)
    return _show_outcomes(outcomes.orderBy("run_date", "feed"), options)


def watch(options: argparse.Namespace) -> int:
    """Watch the landing directory and import each extract once, as it arrives."""
    spark, inputs, output_dir = _init_job(options)
    start_import(
        options.site.path("landing"),
        lambda: (allowed_prefixes(inputs.mission_allowlist()), inputs.lookups()),
        landed_store(spark, f"{output_dir}/tables"),
        options.site.rules,
        options.every,
        reports=Store(spark, f"{output_dir}/reports"),
        pace=options.site.pace,
    ).awaitTermination()
    return OK


def resume(options: argparse.Namespace) -> int:
    """Generate import workbooks from screened workbooks with edited keep decisions."""
    spark, inputs, output_dir = _init_job(options)
    tables, workbooks, reports = (
        create_workbook_store(spark, f"{output_dir}/{name}")
        for name in ("tables", "workbooks", "reports")
    )
    edited_workbooks = read_workbook_folder(spark, options.edited)
    resume_import(edited_workbooks, inputs.lookups(), tables, options.site.rules)
    deliver_resumed(tables, workbooks)
    run_report(tables, reports)
    return _show_rejected(tables.read("rejected"), options)


def rescreen(options: argparse.Namespace) -> int:
    """Rescreen extracts saved as workbooks against the current allowlist."""
    spark, inputs, output_dir = _init_job(options)
    store = create_workbook_store(spark, output_dir)
    workbooks = read_workbook_folder(spark, options.saved)
    screen_workbooks(
        workbooks,
        allowed_prefixes(inputs.mission_allowlist()),
        store,
        options.site.rules,
    )
    rejected = store.read_last_run(BATCHES).filter("reason IS NOT NULL")
    return _show_rejected(rejected.select("feed", "file_name", "reason"), options)


def export(options: argparse.Namespace) -> int:
    """Generate import workbooks from validated workbooks with corrected article codes."""
    spark, inputs, output_dir = _init_job(options)
    tables, reports = (
        Store(spark, f"{output_dir}/{name}") for name in ("tables", "reports")
    )
    prefixes = build_prefix_map(inputs.location_list())
    export_corrected(options.corrected, prefixes, tables, options.site.rules)
    run_report(tables, reports)
    skipped = tables.read("rejected")
    skipped.show(options.show, truncate=False)
    return OK if skipped.filter(IS_MISSING_OR_REJECTED).isEmpty() else FAILED


def lists(options: argparse.Namespace) -> int:
    """Validate and store the four manually maintained lists for use with --lists."""
    paths = {table: options.site.path(FILE_SETTINGS[table]) for table in LIST_READERS}
    output_dir = options.output or options.site.path("lists")
    load_lists(paths, Store(build_session(options.master), output_dir))
    return OK


def query(options: argparse.Namespace) -> int:
    """Run a predefined query against a directory of tables."""
    query_fn = all_queries()[options.name]
    site = options.site
    available_args = {
        "output": site.paths.get("output"),
        "today": options.today,
        "settings": site.rules,
        "settings_file": options.settings,
    }
    kwargs = {
        name: available_args[name]
        for name in available_args.keys() & inspect.signature(query_fn).parameters
    }
    result = query_fn(build_session(options.master), site.path("data"), **kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)
    return OK


def load(options: argparse.Namespace) -> int:
    """Load a raw source file or directory into a table in the data directory."""
    spark = build_session(options.master)
    df = READERS[options.table](spark, options.source)
    if options.table == "inbox_files":
        df = with_copied_files(df, f"{options.data}/large_inbox_files")
    df.write.parquet(TableReader(spark, options.data).path(options.table))
    return OK


def queries(_: argparse.Namespace) -> int:
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
    return OK


def _init_job(options: argparse.Namespace) -> tuple[SparkSession, Inputs, str]:
    output_dir = options.site.path("output")
    spark = build_session(options.master)
    return spark, Inputs.of(spark, options.site), output_dir


def _show_outcomes(outcomes: DataFrame, options: argparse.Namespace) -> int:
    outcomes.show(options.show, truncate=False)
    return OK if outcomes.filter("outcome IN ('error', 'failed')").isEmpty() else FAILED


def _show_rejected(rejected: DataFrame, options: argparse.Namespace) -> int:
    rejected.show(options.show, truncate=False)
    return OK if rejected.isEmpty() else FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quayside", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(command: Callable[[argparse.Namespace], int]) -> Callable:
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        return subparser.add_argument

    today_kwargs = {
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
        "metavar": "DAY",
    }

    add_arg = add_command(weekly)
    _add_job_options(add_arg, FILE_SETTINGS, Retries)
    add_arg("--today", **today_kwargs, help="the day to run for")
    add_arg(
        "--only",
        choices=STEPS,
        help="run one step, from the stored output of those before it",
    )
    add_arg("--dry-run", action="store_true", help="print the plan and stop")
    add_arg(
        "--workbooks",
        nargs="+",
        choices=STAGE_NUMBERS,
        default=["import"],
        help="XLSX stages",
    )

    add_arg = add_command(backfill)
    _add_job_options(add_arg, FILE_SETTINGS, Retries)
    add_arg("--today", **today_kwargs, help="the last day to catch up to")
    add_arg(
        "--weeks",
        nargs="+",
        metavar="TAG",
        help="redo only the runs with these week tags",
    )

    add_arg = add_command(watch)
    add_arg("landing", nargs="?", help=_FILE_HELP["inbox_files"])
    _add_job_options(add_arg, ["mission_allowlist", *LOOKUP_TABLES], Pace)
    add_arg(
        "--every", help="an interval such as '5 minutes'; by default catch up and end"
    )

    add_arg = add_command(resume)
    add_arg("edited", help="folder of workbooks, one subfolder per feed")
    _add_job_options(add_arg, LOOKUP_TABLES)

    add_arg = add_command(rescreen)
    add_arg("saved", help="folder of workbooks, one subfolder per feed")
    _add_job_options(add_arg, ["mission_allowlist"])

    add_arg = add_command(export)
    add_arg("corrected", help="folder with the corrected workbooks at any depth")
    _add_job_options(add_arg, ["location_list"])

    add_arg = add_command(lists)
    add_arg(
        "--settings",
        metavar="FILE",
        help="TOML file that names the lists and their folder",
    )
    add_arg("--output", help="folder for the stored lists")
    for table in LIST_READERS:
        add_arg(f"--{FILE_SETTINGS[table]}", metavar="PATH", help=_FILE_HELP[table])

    add_arg = add_command(query)
    add_arg(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="one of those that 'queries' lists",
    )
    _add_job_options(add_arg, [])
    add_arg("--today", **today_kwargs, help="the day to answer for")
    add_arg("--save", metavar="PATH", help="a new Parquet folder for the result")

    add_arg = add_command(load)
    add_arg("table", choices=READERS)
    add_arg("source", help="the file or folder to read")
    add_arg("--data", required=True, help="folder of the input tables")

    add_command(queries)
    return parser


def _add_job_options(
    add_arg: Callable, file_inputs: Collection[str], *config_classes: type
) -> None:
    """Add the common job options. Command-line values override those in the settings file."""
    add_arg(
        "--settings",
        metavar="FILE",
        help="TOML file of folders, lists, rules, retries and pace",
    )
    add_arg("--data", help="folder of the input tables")
    add_arg("--output", help="folder for all that the job stores")
    if file_inputs:
        add_arg(
            "--lists",
            metavar="PATH",
            help="output of the command 'lists', in place of its tables",
        )
    for table in file_inputs:
        help_text = f"{_FILE_HELP[table]}, in place of the table {table}"
        add_arg(f"--{FILE_SETTINGS[table]}", metavar="PATH", help=help_text)
    for field in (
        field
        for config_class in (Settings, *config_classes)
        for field in fields(config_class)
    ):
        is_flag = field.type is bool
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if is_flag
            else {"type": field.type}
        )
        add_arg(
            f"--{field.name.replace('_', '-')}",
            **kwargs,
            help=f"default: {field.default}",
        )
    add_arg(
        "--show", type=int, default=50, metavar="ROWS", help="how many rows to print"
    )
