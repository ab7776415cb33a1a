"""Handling of whitespace, blanks and null markers in extracts and manually maintained lists.

Functions that take a column ``name`` also accept any SQL string expression.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
)

# Unicode whitespace plus the separators U+001C to U+001F. Spark's trim removes only U+0020.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
_ASCII_SPACE = "".join(char for char in WHITE_SPACE if char.isascii())

# The WHITE_SPACE characters, for use inside a regex character class.
SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# Whole-cell values that spreadsheets and exports use to represent missing data.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip(name: str) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return expr(_strip_sql(name))


def strip_to_null(name: str) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return expr(f"nullif({_strip_sql(name)}, '')")


def match_key(name: str) -> Column:
    """Normalize a code or serial number for matching: strip, uppercase and map null to ''."""
    return expr(f"upper(coalesce({_strip_sql(name)}, ''))")


def _strip_sql(name: str) -> str:
    # Stripping dominates import time, and its cost grows with the trim character set. Nearly all
    # cells are ASCII, so they take a fast path whose trim set has a seventh as many bytes.
    is_ascii = f"octet_length({name}) = length({name})"
    return f"btrim({name}, IF({is_ascii}, '{_ASCII_SPACE}', '{WHITE_SPACE}'))"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(name: str) -> Column:
    """Check whether a value is null, empty or only whitespace. Never returns null."""
    return expr(f"NOT coalesce({name} RLIKE r'[^{SPACE_CLASS}]', false)")


def marker_to_null_sql(expression: str) -> str:
    """Wrap a SQL expression so that null markers evaluate to null."""
    return f"IF({expression} IN {NULL_MARKERS}, NULL, {expression})"


def replace_null_markers(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace null markers with null in the given columns."""
    return df.selectExpr(
        *(
            (
                f"{marker_to_null_sql(quoted(name))} AS {quoted(name)}"
                if name in columns
                else quoted(name)
            )
            for name in df.columns
        )
    )


def format_template(template: str) -> Column:
    """Replace each ``{name}`` placeholder with that column's value, or '' if it is null."""
    parts = re.split(r"\{(.*?)\}", template)
    parts[::2] = ("'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'" for text in parts[::2])
    parts[1::2] = (f"string({name})" for name in parts[1::2])
    return expr(f"concat_ws('', {', '.join(parts)})")


def format_truncated_list(items: str, total_count: str) -> Column:
    """Join an array with commas, appending "(+N more)" if ``total_count`` exceeds its size."""
    suffix_sql = f"' (+' || nullif({total_count} - array_size({items}), 0) || ' more)'"
    return expr(f"concat_ws('', array_join({items}, ', '), {suffix_sql})")


def words(text: Column | str) -> Column:
    """Return the sorted, distinct, lowercase alphanumeric tokens, or an empty array for null."""
    tokens = regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}0-9]+"), 0)
    return sort_array(array_distinct(tokens))
