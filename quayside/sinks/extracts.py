"""Write conformed extracts: UTF-8 CSV with the expected columns first and a source file column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, format_string, when

from quayside.functions.text import format_template, marker_to_null_sql
from quayside.layout import CELLS, header_array_sql
from quayside.sinks.files import write_files

SOURCE_HEADER = "SOURCE_FILE"

# Maximum records per part file, so that a large extract is not written by a single task.
RECORDS_PER_FILE = 1_000_000


def write_conformed_extracts(
    records_df: DataFrame, folder: Column, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write a folder of CSV files for each extract that has a header, skipping overlong records.

    Args:
        records_df: Parsed records with their ``file_name``, including header rows.
        folder: Output folder for each record's extract. Regardless of size, all records go to
            ``part-00001.csv``, ``part-00002.csv`` and so on, each with a header row.
    """
    headers_sql = (
        f"concat({header_array_sql()}, extra_cells.name, array('{SOURCE_HEADER}'))"
    )
    extras_sql = f"transform(extra_cells.value, value -> {marker_to_null_sql('value')})"
    values_sql = f"concat(array({', '.join(CELLS)}), {extras_sql}, array(file_name))"
    numbered_df = records_df.filter("line_id > 0 OR header IS NOT NULL").selectExpr(
        "*",
        f"line_id DIV {records_per_file} + 1 AS file_no",
        f"line_id % {records_per_file} = 0 AS opens_file",
    )
    part_path = format_string("%s/part-%05d.csv", folder, "file_no")
    header_line = when(col("opens_file"), _to_csv_line(headers_sql))
    data_line = when(expr("line_id > 0 AND overlong IS NULL"), _to_csv_line(values_sql))
    chunks_df = numbered_df.select(
        format_template("{batch_id}_{file_no}").alias("file"),
        when(col("opens_file"), part_path).alias("path"),
        "line_id",
        concat_ws("", header_line, data_line).alias("content"),
    )
    write_files(chunks_df, "line_id")


def _to_csv_line(fields_sql: str) -> Column:
    quoted_sql = r"""IF(field RLIKE '[;"\r\n]', '"' || replace(field, '"', '""') || '"', field)"""
    return expr(
        rf"array_join(transform({fields_sql}, field -> {quoted_sql}), ';', '') || '\n'"
    )
