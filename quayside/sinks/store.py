"""Versioned Parquet tables that persist between job runs.

A run writes its tables to new folders, ``<root>/<table>/version=<version>/``, and then
publishes them atomically with a small commit marker. Readers only see published versions.
As a result, a failed run has no visible effect, a rerun replaces its batches even if they are
now empty, and files are never deleted while a reader may be scanning them. Overwriting
partitions in place would provide none of these guarantees.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, expr, lit, row_number, struct
from pyspark.sql.types import StructType

from quayside.distributed.joins import lookup_join
from quayside.distributed.scratch import materialize, scratch_scope
from quayside.distributed.sizing import ensure_size_stats
from quayside.filesystem import FileSystem
from quayside.functions.text import quoted

BATCHES = "batches"

# Maximum number of values pushed down to the Parquet reader as an IN filter for data skipping.
# Above this limit, a min/max range filter is pushed down instead.
MAX_PUSHED_VALUES = 1_000

# The folder name that Spark uses for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class NotPublishedError(LookupError):
    """Raised when reading a table that has no published version."""


@dataclass(frozen=True)
class Write:
    """Commit marker metadata for one table. If only ``schema`` is set, the write is an append.

    Attributes:
        whole: Whether the write overwrites the entire table.
        key: Upsert key. The rows replace earlier rows with the same values in these columns.
        batch_order: Sort columns within a batch. If set, the rows are replaced with their batch.
    """

    schema: dict
    whole: bool = False
    key: Sequence[str] = ()
    batch_order: Sequence[str] = ()


class Store:
    """A folder of versioned tables that are committed together atomically.

    Args:
        batch_key: Upsert key of the ``batches`` table.
        partition_by: Partition columns of the line tables. Large batches benefit from a
            partition each; small ones share files, sorted by batch.
    """

    # Compact an upserted table once a read would have to merge this many versions.
    max_upserts: float = 20

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        batch_key: Sequence[str] = ("batch_id",),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.batch_key = list(batch_key)
        self.partition_by = list(partition_by)
        self._files = FileSystem(spark, root)
        self._markers: dict[str, dict[str, Write]] = {}
        self.root = self._files.qualify(root)

    def versions(self) -> list[str]:
        """Return the published versions, oldest first."""
        return self._files.names(f"{self.root}/_published")

    def has_published(self, label: str) -> bool:
        """Return whether a version with this label exists, so callers can avoid reprocessing."""
        return any(version.split("-", 2)[2] == label for version in self.versions())

    def has_table(self, table: str) -> bool:
        return bool(self.writes(table))

    @contextmanager
    def publish(self, label: str = "run") -> Iterator["Draft"]:
        """Yield a draft and commit its tables atomically if the block exits without an error.

        Scratch tables created in the block are removed on exit.
        """
        [draft] = self.drafts([label])
        with scratch_scope():
            yield draft
        self.commit(draft)

    def drafts(self, labels: Sequence[str]) -> list["Draft"]:
        """Create one draft per label. Drafts may be written concurrently but must commit in order."""
        numbered = enumerate(labels, len(self.versions()) + 1)
        return [
            Draft(self, f"{n:08d}-{uuid.uuid4().hex[:8]}-{label}")
            for n, label in numbered
        ]

    def commit(self, draft: "Draft") -> None:
        """Publish all tables of a completed draft by writing its commit marker."""
        marker = json.dumps(draft.tables, default=asdict)
        self._files.write_text(f"{self.root}/_published/{draft.version}", marker)
        self._markers[draft.version] = draft.tables

    def read(self, table: str) -> DataFrame:
        """Return the current snapshot of a table."""
        return self.merge(table, self._published(table))

    def read_matching(
        self, table: str, keys_df: DataFrame, spread_by: Sequence[str]
    ) -> DataFrame:
        """Semi-join the current snapshot to ``keys_df``, a stored table, on all of its columns.

        A filter on the first key column is pushed down to the Parquet reader. If the table is
        sorted by that column, the scan scales with the keys rather than the table's history.
        """
        keys_df, first_key = ensure_size_stats(keys_df.distinct()), keys_df.columns[0]
        key_values = (
            keys_df.select(first_key).distinct().limit(MAX_PUSHED_VALUES + 1).collect()
        )
        if len(key_values) <= MAX_PUSHED_VALUES:
            key_filter = col(first_key).isin([value for [value] in key_values])
        else:
            key_filter = col(first_key).between(
                *keys_df.agg(F.min(first_key), F.max(first_key)).first()
            )
        df = self.merge(table, self._published(table), key_filter)
        return lookup_join(df, keys_df, keys_df.columns, "left_semi", spread_by)

    def merge(
        self, table: str, writes: dict[str, Write], key_filter: Column | str = "true"
    ) -> DataFrame:
        """Merge the given versions, applying ``key_filter`` and dropping superseded rows."""
        *deltas, oldest = writes.items()
        latest = next(iter(writes.values()))
        if latest.key and deltas:
            # The oldest version is usually by far the largest, so exclude it from the dedup window.
            updates_df = self.scan(table, dict(deltas)).filter(key_filter)
            updates_df = (
                _latest_per_key(updates_df, latest.key)
                if len(deltas) > 1
                else updates_df
            )
            base_df = self.scan(table, dict([oldest])).filter(key_filter)
            return _upsert(base_df, updates_df, latest.key).drop("version")
        df = self.scan(table, self._in_use(writes)).filter(key_filter)
        if latest.batch_order and len(self.versions()) > 1:
            batches_df = self.read(BATCHES).selectExpr(
                "batch_id", "written_in AS version"
            )
            current_df = lookup_join(
                df, batches_df, batches_df.columns, "left_semi", latest.batch_order
            )
            df = current_df.selectExpr(*map(quoted, df.columns))
        return df.drop("version")

    def read_last_run(self, table: str) -> DataFrame:
        """Return only the rows from the latest run that wrote to a table."""
        latest = dict(list(self._published(table).items())[:1])
        df = self.scan(table, latest)
        if table == BATCHES:
            df = df.filter("written_in = version")
        return df.drop("version")

    def writes(self, table: str) -> dict[str, Write]:
        """Return a table's write metadata by version, newest first, back to its last overwrite."""
        writes_by_version = {}
        for version in reversed(self.versions()):
            if write := self._marker(version).get(table):
                writes_by_version[version] = write
                if write.whole:
                    break
        return writes_by_version

    def scan(self, table: str, writes: dict[str, Write]) -> DataFrame:
        """Read all rows of the given versions with their latest schema and a ``version`` column."""
        schema = StructType.fromJson(next(iter(writes.values())).schema).add(
            "version", "string"
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        df = reader.parquet(*(self.folder(table, version) for version in writes))
        return df.selectExpr(*map(quoted, schema.names))

    def superseded_folders(self, table: str) -> list[str]:
        """Return the table folders that are no longer read, which a retention policy may delete."""
        table_versions = [
            version for version in self.versions() if table in self._marker(version)
        ]
        in_use = self._in_use(self.writes(table))
        return [
            self.folder(table, version)
            for version in table_versions
            if version not in in_use
        ]

    def folder(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/version={version}"

    def last_folder(self, table: str) -> str:
        """Return the folder that :meth:`read_last_run` reads."""
        return self.folder(table, next(iter(self._published(table))))

    def batch_folder(self, folder: str | None) -> Column:
        """Build the partition path under a table's ``folder`` for each row of ``batches``."""
        segments = (
            expr(
                f"'/{column}=' || coalesce(string({column}), '{_HIVE_DEFAULT_PARTITION}')"
            )
            for column in self.partition_by
        )
        return concat(lit(folder).cast("string"), *segments)

    def _published(self, table: str) -> dict[str, Write]:
        if writes := self.writes(table):
            return writes
        raise NotPublishedError(f"no table '{table}' has been published in {self.root}")

    def _in_use(self, writes: dict[str, Write]) -> dict[str, Write]:
        """Prune versions whose batches are all superseded, always keeping the latest version."""
        latest_version = next(iter(writes), None)
        if len(writes) < 2 or not writes[latest_version].batch_order:
            return writes
        version_rows = self.read(BATCHES).select("written_in").distinct().collect()
        active_versions = {latest_version, *(version for [version] in version_rows)}
        return {
            version: write
            for version, write in writes.items()
            if version in active_versions
        }

    def _marker(self, version: str) -> dict[str, Write]:
        """Return a version's write metadata by table, cached because markers are immutable."""
        if version not in self._markers:
            marker = json.loads(
                self._files.read_text(f"{self.root}/_published/{version}")
            )
            self._markers[version] = {
                table: Write(**write) for table, write in marker.items()
            }
        return self._markers[version]


class Draft:
    """An uncommitted version of a store."""

    def __init__(self, store: Store, version: str):
        self.store = store
        self.version = version
        self.tables: dict[str, Write] = {}

    def folder(self, table: str) -> str:
        return self.store.folder(table, self.version)

    def read(self, table: str) -> DataFrame:
        """Read back the files that this draft wrote for a table."""
        return self.store.scan(table, {self.version: self.tables[table]}).drop(
            "version"
        )

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(table, df, whole=True)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self._write(table, df)

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key.

        Usually only ``df`` is written. Once the table spans ``max_upserts`` versions, it is
        compacted into one version, sorted by key.
        """
        should_compact = len(self.store.writes(table)) >= self.store.max_upserts
        if should_compact:
            df = _upsert(self.store.read(table), materialize(df), key).orderBy(*key)
        self._write(table, df, key=list(key), whole=should_compact)

    def replace_batches(self, batches: DataFrame) -> None:
        """Register the batches this version replaces, one row each, even if they have no lines."""
        versioned_df = batches.withColumn("written_in", lit(self.version))
        self.upsert(BATCHES, versioned_df, self.store.batch_key)

    def write_lines(
        self, table: str, lines_df: DataFrame, pre_partitioned: bool = False
    ) -> None:
        """Write lines for the batches in :meth:`replace_batches`, using the store's partitioning.

        Args:
            pre_partitioned: Skip the shuffle because each partition's lines are already co-located.
        """
        partition_columns = self.store.partition_by
        if partition_columns and not pre_partitioned:
            # Rebalancing co-locates a partition's rows but splits partitions too big for one task.
            lines_df = lines_df.hint("rebalance", *partition_columns)
        self.write_details(table, lines_df, levels=partition_columns)

    def write_details(
        self,
        table: str,
        df: DataFrame,
        order: Sequence[str] = ("line_id",),
        levels: Sequence[str] = (),
    ) -> None:
        """Write detail rows for the registered batches, sorted by batch.

        The output is unpartitioned unless ``levels`` specifies partition columns.
        """
        sorted_df = df.sortWithinPartitions(
            *dict.fromkeys([*levels, "batch_id", *order])
        )
        self._write(table, sorted_df, levels, batch_order=list(order))

    def _write(
        self, table: str, df: DataFrame, levels: Sequence[str] = (), **metadata
    ) -> None:
        df.write.partitionBy(*levels).parquet(self.folder(table))
        self.tables[table] = Write(df.schema.jsonValue(), **metadata)


def _upsert(base_df: DataFrame, updates_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates_df`` into ``base_df`` using null-safe key equality."""
    update_keys_df = updates_df.select(struct(*key).alias("_key"))
    unchanged_df = base_df.join(update_keys_df, struct(*key) == col("_key"), "anti")
    return updates_df.unionByName(unchanged_df, allowMissingColumns=True)


def _latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest version.

    Each key has at most one row per version, which bounds the window partition size.
    """
    version_rank = row_number().over(Window.partitionBy(*key).orderBy(desc("version")))
    return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
