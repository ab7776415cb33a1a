"""Read landing folders, which have one subfolder per feed, as DataFrames.

A DataFrame of files either stores each file inline (``content``) or references it externally
(``path`` and ``size_bytes``), as the readers here do; ``inbox_files`` may mix the two. Jobs accept
both, so their input can be a table, a folder or a stream over that folder.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    split,
    substr,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from quayside.distributed.sizing import deal_out
from quayside.filesystem import FileSystem, resolve
from quayside.sources.walk import WalkResult, walk

CONTENT_COLUMNS = ("content", "path", "size_bytes")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return a snapshot of the non-hidden files under a folder, listed on the executors.

    Unlike Spark's file sources, this includes zero-byte files and folder modification times.
    ``folders`` holds the folder names between the root and each file.
    """
    return list_new_files(spark, root).files.drop("is_doubtful")


def list_new_files(
    spark: SparkSession, root: str, positions: DataFrame | None = None
) -> WalkResult:
    """Like :func:`list_files`, but list only files new since the walk that gave ``positions``."""
    root = FileSystem(spark, root).qualify(root)
    walk_result = walk(spark, root, positions)
    return replace(walk_result, files=_with_path_metadata(walk_result.files, root))


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """List the landed files. Files directly under the root use its name as their feed."""
    return list_files(spark, root).drop("folders", "folder_modified_at")


def read_listing(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``<root>/<feed>/<area>/`` with the ``file_listing`` schema."""
    return (
        list_files(spark, root)
        .filter("size(folders) >= 2")
        .selectExpr(
            "file_id AS entry_id",
            "feed",
            "get(folders, 1) AS area",
            "nullif(array_join(slice(folders, 3, size(folders)), '/'), '') AS folder",
            "file_name",
            "size_bytes",
            "modified_at",
            "IF(size(folders) > 2, folder_modified_at, NULL) AS folder_modified_at",
        )
    )


def select_file_columns(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns plus any ``CONTENT_COLUMNS`` that are present."""
    return files.select(
        *columns, *(name for name in CONTENT_COLUMNS if name in files.columns)
    )


def file_size(files: DataFrame) -> Column:
    """Return each file's size in bytes, whether it is inline or external."""
    sizes = {"content": octet_length("content"), "size_bytes": col("size_bytes")}
    return coalesce(
        *(size for name, size in sizes.items() if name in files.columns), lit(0)
    )


def transform_by_storage_type(
    files: DataFrame,
    transform_inline: Callable[[DataFrame], DataFrame],
    transform_external: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply separate transforms to inline and external files and union the results."""
    if "content" not in files.columns:
        return transform_external(files)
    if "size_bytes" not in files.columns:
        return transform_inline(files)
    is_external = is_external_file(files)
    external_result = transform_external(files.filter(is_external).drop("content"))
    return transform_inline(files.filter(~is_external)).unionByName(external_result)


def is_external_file(files: DataFrame) -> Column:
    """Flag rows with a path but no content. Always false unless all ``CONTENT_COLUMNS`` exist."""
    if not set(CONTENT_COLUMNS) <= set(files.columns):
        return lit(False)
    return isnull("content") & isnotnull("path")


def with_content(files: DataFrame) -> DataFrame:
    """Populate ``content`` for every file, reading external files in full from their ``path``."""

    def load_content(external_files: DataFrame) -> DataFrame:
        schema = StructType(
            [*external_files.schema.fields, StructField("content", BinaryType())]
        )
        return deal_out(external_files, "path").mapInArrow(_read_files, schema)

    return transform_by_storage_type(files, lambda df: df, load_content)


def _with_path_metadata(files: DataFrame, root: str) -> DataFrame:
    """Add columns derived from each relative path. ``file_id`` is stable if the root moves."""
    relative_path = substr("path", lit(len(root) + 2))
    return files.withColumns(
        {"below": relative_path, "names": split(relative_path, "/")}
    ).select(
        expr("shiftrightunsigned(xxhash64(below), 1) AS file_id"),
        expr("IF(size(names) > 1, names[0], split_part(path, '/', -2)) AS feed"),
        expr("element_at(names, -1) AS file_name"),
        expr("slice(names, 1, size(names) - 1) AS folders"),
        *files.columns,
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, file in enumerate(batch.select(["path", "size_bytes"]).to_pylist()):
            content = pa.array(
                [_read_bytes(file["path"]) if file["size_bytes"] else b""], pa.binary()
            )
            yield batch.slice(index, 1).append_column("content", content)


def _read_bytes(path: str) -> bytes:
    filesystem, resolved_path = resolve(path)
    with filesystem.open_input_file(resolved_path) as stream:
        return stream.readall()
