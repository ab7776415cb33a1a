"""Preview the values that edited workbooks with native date cells would load into the register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from quayside.functions.text import null_to_empty
from quayside.operators.template import shipment_comment, warranty_label
from quayside.sources.numbered import read_numbered_workbooks
from quayside.sources.workbooks import CELL_HEADERS


def find_date_and_number_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the import columns containing dates or numbers for each workbook row under a folder.

    Spreadsheet applications store a typed date as a serial day number. These cells are read as
    ``YYYY-MM-DD HH:MM:SS``, as in any run resumed from workbooks with ``date_cells`` enabled, and
    are counted in ``n_date_cells``. Rows whose cells are all null are dropped.
    """
    rows = read_numbered_workbooks(spark, folder, CELL_HEADERS, date_cells=True).rows
    return rows.filter(coalesce(*CELL_HEADERS).isNotNull()).select(
        "batch_id",
        "file_no",
        "row_no",
        "n_date_cells",
        shipment_comment().alias("comment"),
        null_to_empty("date_fabrication").alias("manufacturing_date"),
        warranty_label().alias("warranty"),
    )
