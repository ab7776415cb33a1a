"""Write files with explicit names from the executors.

Spark's built-in writers name their output ``part-*``. Users and the asset register need files
named after their batch, so tasks write them through Arrow's filesystem API.
"""

import shutil
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    right,
    url_encode,
    when,
)

from quayside.distributed.sizing import deal_out
from quayside.filesystem import FileSystem, open_for_writing, resolve
from quayside.functions.text import null_to_empty
from quayside.sources.landing import transform_by_storage_type

_WRITE_RESULT_SCHEMA = "path string, size_bytes long"

# File names are limited to 255 bytes; leave room for anything callers add to a segment.
_MAX_SEGMENT_LENGTH = 200


def path_segment(name: Column | str) -> Column:
    """Sanitize a value into a single safe path segment that is not treated as a hidden file."""
    encoded = replace(url_encode(null_to_empty(name)), lit("*"), lit("%2A"))
    sanitized = regexp_replace(encoded, r"\A(?=[._]|\z)", "~")
    shortened = concat(md5(encoded), right(encoded, lit(_MAX_SEGMENT_LENGTH // 2)))
    return when(length(encoded) > _MAX_SEGMENT_LENGTH, shortened).otherwise(sanitized)


def path_under(folder: str, *segments: Column | str) -> Column:
    """Build a path under ``folder``, sanitizing each segment to prevent path traversal."""
    return concat_ws("/", lit(folder), *map(path_segment, segments))


def batch_file_stem(folder: str, batch_key: Sequence[str]) -> Column:
    """Build ``<folder>/<week tag>/<feed>/<batch>`` for each batch, without a file extension."""
    batch_name = concat_ws("_", *(column for column in batch_key if column != "feed"))
    week = coalesce("week_tag", lit("undated"))
    feed = coalesce("feed", lit("unlisted"))
    return path_under(folder, week, feed, batch_name)


def write_files(chunks_df: DataFrame, *sort_columns: str) -> None:
    """Write one file per ``file`` key, concatenating ``content`` in ``sort_columns`` order.

    Only the first row of a file needs a ``path``, which avoids repeating a long string per row.
    """
    sorted_df = deal_out(chunks_df, "file").sortWithinPartitions("file", *sort_columns)
    _plan_file_writes(sorted_df).write.format("noop").mode("append").save()


def copy_files(files_df: DataFrame, target_column: str) -> DataFrame:
    """Lazily copy each row's ``content``, or else the file at its ``path``, to a target path.

    ``target_column`` holds the target paths. An action on the result performs the copies and
    returns the ``path`` and ``size_bytes`` of each.
    """

    def write_inline(inline_df: DataFrame) -> DataFrame:
        return _plan_file_writes(
            inline_df.selectExpr(
                f"{target_column} AS file", f"{target_column} AS path", "content"
            )
        )

    def copy_external(external_df: DataFrame) -> DataFrame:
        return deal_out(external_df.select("path", target_column), "path").mapInArrow(
            _copy_partition, _WRITE_RESULT_SCHEMA
        )

    return transform_by_storage_type(files_df, write_inline, copy_external)


def with_copied_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Point file paths at copies in ``folder``, so they stay valid if the originals are removed.

    Copying is lazy: it is triggered by an action on the result.
    """
    folder = FileSystem(files_df.sparkSession, folder).qualify(folder)

    def copy_external(external_df: DataFrame) -> DataFrame:
        targets_df = external_df.withColumn(
            "copy", path_under(folder, col("file_id").cast("string"))
        )
        metadata_df = targets_df.drop("path", "size_bytes").withColumnRenamed(
            "copy", "path"
        )
        copies_df = metadata_df.join(copy_files(targets_df, "copy"), "path")
        return copies_df.withColumn("content", lit(None).cast("binary"))

    return transform_by_storage_type(files_df, lambda df: df, copy_external).select(
        files_df.columns
    )


def _plan_file_writes(chunks_df: DataFrame) -> DataFrame:
    binary_df = chunks_df.selectExpr("file", "path", "binary(content) AS content")
    return binary_df.mapInArrow(_write_partition, _WRITE_RESULT_SCHEMA)


def _write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, slices in group_consecutive_rows(batches, "file"):
        first_slice = next(slices)
        path = first_slice["path"][0].as_py()
        chunks = (
            b"".join(batch["content"].to_pylist())
            for batch in chain([first_slice], slices)
        )
        with open_for_writing(path) as stream:
            size_bytes = sum(map(stream.write, chunks))
        yield pa.record_batch({"path": [path], "size_bytes": [size_bytes]})


def _copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, target_path in zip(*batch.to_pydict().values()):
            fs, source_path = resolve(path)
            with fs.open_input_file(source_path) as src, open_for_writing(
                target_path
            ) as dst:
                shutil.copyfileobj(src, dst)
                size_bytes = src.tell()
            yield pa.record_batch({"path": [target_path], "size_bytes": [size_bytes]})


def group_consecutive_rows(
    batches: Iterator[pa.RecordBatch], name: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by column ``name`` across Arrow batches, without buffering."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for start, end in zip([0, *run_ends], run_ends):
                yield batch.slice(start, end - start)

    return groupby(iter_slices(), key=lambda batch: batch[name][0].as_py())
