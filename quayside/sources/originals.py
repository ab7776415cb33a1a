"""Build each input table from its raw source files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.layout import CELLS
from quayside.sources import lists
from quayside.sources.delimited import BLOCK_BYTES, WHOLE_BLOCKS
from quayside.sources.extracts import extract_files, extract_lines, parse_records
from quayside.sources.landing import (
    read_landing,
    read_listing,
    select_file_columns,
    with_content,
)
from quayside.sources.manifests import read_manifest_folder
from quayside.sources.pages import read_page_folder
from quayside.sources.workbooks import read_workbook_folder


def read_inbox(spark: SparkSession, landing: str) -> DataFrame:
    """Read the files in a landing folder with the ``inbox_files`` schema.

    Inline content can only be read whole, so large files stay external for tasks to read in blocks.
    """
    files = read_landing(spark, landing)
    is_large = col("size_bytes") > WHOLE_BLOCKS * BLOCK_BYTES
    inline_files = with_content(files.filter(~is_large)).drop("path", "size_bytes")
    inbox = inline_files.unionByName(files.filter(is_large), allowMissingColumns=True)
    return select_file_columns(inbox, ["file_id", "feed", "file_name", "modified_at"])


def read_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """List the extracts in a landing folder with the ``extract_batches`` schema."""
    files = extract_files(read_landing(spark, landing))
    return files.selectExpr("batch_id", "feed", "file_name", "modified_at AS landed_at")


def read_delivered_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Read the lines of the extracts in a landing folder with the ``shipment_lines`` schema."""
    files = select_file_columns(
        extract_files(read_landing(spark, landing)), ["batch_id"]
    )
    return extract_lines(parse_records(files)).select("line_id", "batch_id", *CELLS)


READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "shipment_lines": read_delivered_lines,
    "extract_batches": read_deliveries,
    "inbox_files": read_inbox,
    "review_workbooks": read_workbook_folder,
    "run_manifests": read_manifest_folder,
    "file_listing": read_listing,
    "erp_pages": read_page_folder,
    **lists.LIST_READERS,
}
