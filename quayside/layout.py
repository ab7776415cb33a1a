"""Shipment line schema and validation of required columns.

Every table of lines is keyed by ``batch_id`` and ``line_id``, where ``line_id`` is unique
within its batch and increases in file order. Archived lines, landed extracts and saved
workbooks are all normalized to this schema, so the same operators work on all three.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

LINE_KEY = ("batch_id", "line_id")

# The columns of the supplier extract, in file order. File headers use the uppercase names.
CELLS = (
    "fcl_art_code",  # article code
    "art_des1",  # description
    "pcl_no_serie_lot",  # serial or lot number
    "pct_ref_cmde1",  # purchase reference
    "fct_no_facture",  # invoice number
    "fct_cli_code_fac",  # billed customer
    "pct_cli_code_liv",  # mission code
    "prix_vente_unit",  # unit price
    "qte",  # quantity
    "sdt_dt_enlev",  # ship date
    "code_kit",  # code of the parent kit
    "kit_no_serie_lot",  # serial number of the parent kit
    "kit_lot_no",  # lot number of the parent kit
    "date_fabrication",  # manufacturing date
    "garantie",  # warranty in months
    "marque",  # brand
    "model",
)

# Columns required for screening and for export, respectively. All other columns are optional.
SCREENING_CELLS = ("fcl_art_code", "fct_cli_code_fac", "pct_cli_code_liv")
EXPORT_CELLS = (
    "pcl_no_serie_lot",
    "pct_ref_cmde1",
    "prix_vente_unit",
    "fct_no_facture",
)

# The workbook document property that records how many parts the batch was split into.
PARTS_PROPERTY = "Parts"

# The name of the only sheet in a workbook that a later run has superseded.
SUPERSEDED_SHEET = "Superseded"


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


def headers(columns: Iterable[str]) -> list[str]:
    """Return the file header names for the given columns."""
    return [name.upper() for name in columns]


def header_array_sql(columns: Iterable[str] = CELLS) -> str:
    """Return the file header names as a SQL array expression."""
    return f"array({', '.join(map(repr, headers(columns)))})"


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Raise an error listing all missing required columns, without reading any data."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{input_name}: missing required column(s) {', '.join(missing)}"
        )
