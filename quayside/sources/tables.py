"""Input tables, each stored as a ``<name>.parquet`` file or folder in a single data folder."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.distributed.scratch import run_concurrently
from quayside.layout import CELLS

_FILE_METADATA_SCHEMA = "feed string, file_name string, modified_at timestamp"

SCHEMAS = {
    "shipment_lines": "line_id long, batch_id long, "
    + ", ".join(f"{c} string" for c in CELLS),
    "extract_batches": "batch_id long, feed string, file_name string, landed_at timestamp",
    "inbox_files": f"file_id long, {_FILE_METADATA_SCHEMA}, content binary, path string, size_bytes long",
    "review_workbooks": f"workbook_id long, {_FILE_METADATA_SCHEMA}, content binary",
    "run_manifests": f"manifest_id long, {_FILE_METADATA_SCHEMA}, body string",
    "file_listing": (
        "entry_id long, feed string, area string, folder string, file_name string, "
        "size_bytes long, modified_at timestamp, folder_modified_at timestamp"
    ),
    "erp_pages": (
        "page_id long, company_id long, model string, pull_id long, page_offset long, "
        "fetched_at timestamp, body string"
    ),
    "article_catalog": (
        "article_code string, article_description string, source_type string, category string"
    ),
    "article_substitutions": "row_no long, article string, article_compose string",
    "stock_locations": (
        "location_id long, location_name string, complete_name string, location_usage string"
    ),
    "location_list": "row_no long, location_path string",
    "mission_allowlist": "line_no long, line_text string",
}


@dataclass(frozen=True)
class TableReader:
    """Reads input tables from a data folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema; columns missing from its files are null."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def discover(self, name: str) -> DataFrame:
        """Read a table with schema inference, for jobs that validate or preserve all columns."""
        return self.spark.read.parquet(self.path(name))

    def discover_all(self, *names: str) -> list[DataFrame]:
        """Run :meth:`discover` on several tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.discover, name) for name in names)
        )

    def stream(self, name: str, max_bytes_per_trigger: int = 64 * 2**30) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream.

        A large backlog is split into several micro-batches, so an interruption loses little work.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        # The file source requires a folder or a glob; using a glob also matches a single file.
        return reader.parquet(self.path(f"{{{name}}}"))
