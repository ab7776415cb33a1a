"""Deployment-specific settings."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Settings for customer filtering, extract file naming and workbook parsing.

    Attributes:
        customer_code: Only lines billed to this customer are imported as assets.
        file_prefix: Case-sensitive prefix of extract file names.
        file_suffix: Case-sensitive suffix of extract file names.
        date_cells: When restarting from workbooks, read date-formatted numeric cells as
            ``YYYY-MM-DD HH:MM:SS`` instead of the underlying serial day number.
    """

    customer_code: str = "ES001MES"
    file_prefix: str = "EXTRACTION_"
    file_suffix: str = ".csv"
    date_cells: bool = False


DEFAULTS = Settings()
