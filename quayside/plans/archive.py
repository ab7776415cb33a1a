"""Expose each import pipeline stage over archived lines as a named DataFrame."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quayside.layout import SCREENING_CELLS
from quayside.operators import articles, checks, screening
from quayside.operators.conform import conform_schema
from quayside.operators.deliveries import current_lines
from quayside.operators.locations import with_location, build_prefix_map
from quayside.settings import DEFAULTS, Settings
from quayside.sources.tables import TableReader

LOOKUP_TABLES = ("article_substitutions", "article_catalog", "location_list")


@dataclass(frozen=True)
class Lookups:
    """Lookup tables used to validate accepted lines, each with one row per key."""

    substitutions: DataFrame
    catalog_codes: DataFrame
    prefixes: DataFrame

    @classmethod
    def from_lists(
        cls, substitutions: DataFrame, catalog: DataFrame, location_list: DataFrame
    ) -> "Lookups":
        """Build lookups from the :data:`LOOKUP_TABLES`.

        Missing key columns raise an error that names the table.
        """
        return cls(
            articles.substitution_map(substitutions),
            articles.catalog_codes(catalog),
            build_prefix_map(location_list),
        )

    def narrowed_to(self, lines: DataFrame) -> "Lookups":
        """Prune lookups without changing results for ``lines``; see ``articles.prune_lookups``."""
        pruned = articles.prune_lookups(lines, self.substitutions, self.catalog_codes)
        return Lookups(*pruned, self.prefixes)


class Archive:
    """The source tables in a data directory and the pipeline stages derived from them.

    Stages are loaded lazily, and each reads only the tables it needs.

    Args:
        current_only: Exclude batches that were superseded by a redelivery or have no date tag.
            Lines then also include their batch's ``feed`` and ``landed_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        current_only: bool = False,
    ):
        self.tables = TableReader(spark, data_dir)
        self.settings = settings
        self._current_only = current_only

    @cached_property
    def batches(self) -> DataFrame:
        """Extract batches, one row per delivery."""
        return self.tables.read("extract_batches")

    @cached_property
    def allowed(self) -> DataFrame:
        """Mission prefixes on the allowlist."""
        return screening.allowed_prefixes(self.tables.read("mission_allowlist"))

    @cached_property
    def substitutions(self) -> DataFrame:
        """Lookup from article code to its replacement, one row per code."""
        return articles.substitution_map(self.tables.read("article_substitutions"))

    @cached_property
    def catalog_codes(self) -> DataFrame:
        """Article codes in the asset register's catalog."""
        return articles.catalog_codes(self.tables.read("article_catalog"))

    @cached_property
    def prefixes(self) -> DataFrame:
        """Lookup from mission prefix to location, one row per prefix."""
        return build_prefix_map(self.tables.read("location_list"))

    @cached_property
    def lookups(self) -> Lookups:
        """The substitution, catalog and location lookups."""
        return Lookups(self.substitutions, self.catalog_codes, self.prefixes)

    @cached_property
    def lines(self) -> DataFrame:
        """Shipment lines conformed to the expected schema."""
        lines = conform_schema(self.tables.discover("shipment_lines"), SCREENING_CELLS)
        return current_lines(lines, self.batches) if self._current_only else lines

    @cached_property
    def screened(self) -> DataFrame:
        """All lines, with their exclusion reasons."""
        return screening.screen(self.lines, self.allowed, self.settings)

    @cached_property
    def accepted(self) -> DataFrame:
        """Screened lines with no exclusion reasons."""
        return screening.accepted(self.screened)

    @cached_property
    def translated(self) -> DataFrame:
        """Accepted lines after article code substitution, before catalog validation."""
        return articles.substitute(self.accepted, self.substitutions)

    @cached_property
    def located(self) -> DataFrame:
        """Translated lines with their location, ready to map to the import template."""
        return with_location(self.translated, self.prefixes)

    @cached_property
    def validated(self) -> DataFrame:
        """Accepted lines after article code substitution and catalog validation."""
        return articles.validate(self.accepted, self.substitutions, self.catalog_codes)

    @cached_property
    def checked(self) -> DataFrame:
        """Validated lines with their location, data quality flags and severity."""
        return checks.check(self.validated, self.prefixes)

    @cached_property
    def flags(self) -> DataFrame:
        """Like :attr:`checked`, but with only the columns relevant to the flags."""
        return checks.compute_flags_only(self.validated, self.prefixes)
