"""Run a query on a few synthetic rows and compare it with a hand-computed result."""

from collections.abc import Callable
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from quayside.queries import all_queries
from tests.support.builders import DEFAULT_LISTS, write_tables
from tests.support.compare import assert_same_rows, collect_rows


def make_query_checker(spark: SparkSession, folder: Path) -> Callable:
    """Return ``check(name, expected, columns, **tables)``; omitted lists use ``DEFAULT_LISTS``."""

    def check(
        name: str, expected: list[tuple], columns: str = "*", **tables: list
    ) -> None:
        result_df = all_queries()[name](
            spark, write_tables(folder / name, **DEFAULT_LISTS | tables)
        )
        assert_same_rows(
            collect_rows(result_df.select(*columns.split())),
            map(_strip_timezones, expected),
        )

    return check


def _strip_timezones(row: tuple) -> list:
    return [
        value.replace(tzinfo=None) if isinstance(value, datetime) else value
        for value in row
    ]
