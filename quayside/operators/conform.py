"""Conform shipment lines to the schema that the other operators expect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from quayside.functions.text import is_blank, marker_to_null_sql, quoted
from quayside.layout import CELLS, LINE_KEY, require_columns


def conform_schema(lines: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Order the expected columns ahead of any extra ones and convert null markers to null.

    A missing ``required`` column raises an error naming it. Other missing columns are added as null.
    """
    require_columns(lines, [*LINE_KEY, *required], "shipment lines")
    input_columns = lines.columns
    column_exprs = {
        name: marker_to_null_sql(name) if name in input_columns else "string(NULL)"
        for name in CELLS
    }
    return lines.selectExpr(
        *LINE_KEY,
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
        *(quoted(name) for name in input_columns if name not in (*LINE_KEY, *CELLS)),
    )


def has_data() -> Column:
    """Return whether a conformed line has any non-blank data column.

    The first column is checked separately because it almost always short-circuits the rest.
    """
    return ~is_blank(CELLS[0]) | ~is_blank(f"concat_ws('', {', '.join(CELLS[1:])})")
