"""Resolve the inputs of a run from source files, the list store or tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.configuration import SettingsError, Site
from quayside.plans.archive import Lookups
from quayside.sinks.store import Store
from quayside.sources.landing import read_landing
from quayside.sources.lists import LIST_READERS
from quayside.sources.pages import read_page_folder
from quayside.sources.tables import TableReader

# Maps each input that can be read from files instead of a table to its path setting.
FILE_SETTINGS = {
    "inbox_files": "landing",
    "erp_pages": "pages",
    "mission_allowlist": "allowlist",
    "article_substitutions": "substitutions",
    "article_catalog": "catalog",
    "location_list": "locations",
}

_FILE_READERS = {
    "inbox_files": read_landing,
    "erp_pages": read_page_folder,
    **LIST_READERS,
}

TableLoader = Callable[[], DataFrame]


@dataclass(frozen=True)
class Inputs:
    """Lazy loaders for the inputs of a run. Each is called only by the steps that need it.

    The catalog and location list are fallbacks for when the weekly refresh fails or is empty.

    Attributes:
        paths: Input paths by name, where known. Used to report the age of a list in alerts.
    """

    inbox_files: TableLoader
    erp_pages: TableLoader
    mission_allowlist: TableLoader
    article_substitutions: TableLoader
    article_catalog: TableLoader
    location_list: TableLoader
    paths: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, site: Site) -> "Inputs":
        """Resolve each input in order of precedence: source file, list store, then table."""
        loaders, paths = {}, {}
        for table, reader in _FILE_READERS.items():
            if path := site.paths.get(FILE_SETTINGS[table]):
                loaders[table], paths[table] = partial(reader, spark, path), path
            elif "lists" in site.paths and table in LIST_READERS:
                store = Store(spark, site.path("lists"))
                loaders[table], paths[table] = partial(
                    store.read, table
                ), store.last_folder(table)
            elif "data" in site.paths:
                tables = TableReader(spark, site.path("data"))
                loaders[table], paths[table] = partial(
                    tables.discover, table
                ), tables.path(table)
            else:
                loaders[table] = partial(_raise_missing_input, table)
        return cls(**loaders, paths=paths)

    def lookups(self) -> Lookups:
        """Build lookups from the substitutions and the stored catalog and location list."""
        lists = (
            self.article_substitutions(),
            self.article_catalog(),
            self.location_list(),
        )
        return Lookups.from_lists(*lists)

    def as_of(self, day: date) -> "Inputs":
        """Exclude extracts and pages that arrived after ``day`` (UTC). Lists are not filtered."""
        cutoff = datetime.combine(day + timedelta(days=1), time(), UTC)
        return replace(
            self,
            inbox_files=lambda: self.inbox_files().filter(col("modified_at") < cutoff),
            erp_pages=lambda: self.erp_pages().filter(col("fetched_at") < cutoff),
        )


def _raise_missing_input(table: str) -> DataFrame:
    raise SettingsError(f"{table} is needed: give --{FILE_SETTINGS[table]} or --data")
