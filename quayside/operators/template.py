"""Map shipment lines to the asset register's import template."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, replace, substring

from quayside.functions.text import strip_to_null, null_to_empty, strip

# Template columns and their headers, in the order the register expects.
IMPORT_HEADERS = {
    "article_code": "Article Code",
    "location": "Location",
    "status": "Status",
    "serial_number": "Serial number",
    "project_code": "Project Code",
    "brand": "Brand",
    "model": "Model",
    "comment": "Comment",
    "purchase_reference": "Purchase reference",
    "currency": "Currency",
    "price": "Price",
    "invoice_number": "Invoice Number",
    "warranty": "Warranty",
    "manufacturing_date": "Manufacturing date",
}

# Maximum field lengths. The register rejects the whole file if any value exceeds its limit.
FIELD_LIMITS = {"model": 50}

# Constant values used in every import row.
STATUS = "In Transit"
CURRENCY = "EUR"
COMMENT_PREFIX = "Shipped from BDO on "


def project_code(mission_code: str = "pct_cli_code_liv") -> Column:
    """Return the first five characters of a mission code: its country and project number."""
    return substring(strip(mission_code), 1, 5)


def decimal_point(price: str = "prix_vente_unit") -> Column:
    """Replace decimal commas with dots. The price stays a string to preserve malformed values."""
    return null_to_empty(replace(strip(price), lit(","), lit(".")))


def shipment_comment(
    ship_date: str = "sdt_dt_enlev", kit_code: str = "code_kit"
) -> Column:
    """Build a comment with the ship date and, if present, the kit code on a second line."""
    kit_suffix = concat(lit("\nwithin Kit "), strip_to_null(kit_code))
    return concat_ws("", lit(COMMENT_PREFIX), strip(ship_date), kit_suffix)


def warranty_label(months: str = "garantie") -> Column:
    """Append ' months' to the warranty value, even if non-numeric. Blank values become ''."""
    return null_to_empty(concat(strip_to_null(months), lit(" months")))


def truncate_fields(
    df: DataFrame, limits: Mapping[str, int] = FIELD_LIMITS
) -> DataFrame:
    """Truncate each column in ``limits``, if present, to its maximum length. Nulls become ''."""
    col_names = limits.keys() & df.columns
    return df.withColumns(
        {name: substring(null_to_empty(name), 1, limits[name]) for name in col_names}
    )


def to_template(
    located_lines: DataFrame,
    keep: Sequence[str] = (),
    overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Map each line to an import row: key columns, template columns, then the ``keep`` columns.

    Args:
        overrides: Expressions that replace the defaults, keyed by template column name.
    """
    column_exprs = {
        "article_code": col("fcl_art_code"),
        "location": col("location"),
        "status": lit(STATUS),
        "serial_number": col("pcl_no_serie_lot"),
        "project_code": project_code(),
        "brand": null_to_empty("marque"),
        "model": col("model"),
        "comment": shipment_comment(),
        "purchase_reference": col("pct_ref_cmde1"),
        "currency": lit(CURRENCY),
        "price": decimal_point(),
        "invoice_number": col("fct_no_facture"),
        "warranty": warranty_label(),
        "manufacturing_date": null_to_empty("date_fabrication"),
        **(overrides or {}),
    }
    template_cols = (column_exprs[name].alias(name) for name in IMPORT_HEADERS)
    return truncate_fields(
        located_lines.select("line_id", "batch_id", *template_cols, *keep)
    )
