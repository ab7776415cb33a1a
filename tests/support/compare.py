"""Compare Spark results with DuckDB results and plain Python rows."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quayside.queries.sql import render_statement
from quayside.sources.tables import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def run_reference_sql(query_name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection.sql(render_statement(query_name))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the session time zone."""
    columns = df.toArrow().columns
    normalized = (
        c.cast("timestamp[us]") if str(c.type).startswith("timestamp") else c
        for c in columns
    )
    return list(zip(*(column.to_pylist() for column in normalized)))


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns."""
    rows = sorted(
        collect_rows(df.select(*columns)), key=lambda row: [(v is None, v) for v in row]
    )
    return rows if len(columns) > 1 else [value for [value] in rows]


def local(path: str) -> Path:
    """Convert a path or file URI from a stored table to a local ``Path``."""
    return Path(path.removeprefix("file:"))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, comparing floats to nine significant digits."""
    actual_counts = Counter(tuple(map(_normalize_value, row)) for row in actual)
    expected_counts = Counter(tuple(map(_normalize_value, row)) for row in expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, e.g. {sorted(unexpected, key=str)[:3]}; "
        f"{len(missing)} missing, e.g. {sorted(missing, key=str)[:3]}"
    )


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    expected = run_reference_sql(query_name, data_dir)
    types = (str(dtype).lower() for dtype in expected.types)
    assert result_df.dtypes == [
        (c, _SPARK_TYPES.get(t, t)) for c, t in zip(expected.columns, types)
    ]
    assert_same_rows(collect_rows(result_df), expected.fetchall())


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.9g}"
    return value.isoformat() if isinstance(value, datetime) else value
