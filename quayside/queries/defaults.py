"""Default argument values shared by the queries."""

from datetime import date

from pyspark.sql import SparkSession

from quayside.distributed.scratch import create_scratch_dir

# Queries never read the system clock, so results are reproducible. Scheduled runs pass their date.
TODAY = date(2027, 1, 7)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch folder scoped to the application."""
    return output or create_scratch_dir(spark, "output")
