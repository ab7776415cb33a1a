"""List a folder tree on the executors, either in full or incrementally from a checkpoint.

Each task scans a few folders under each input folder and returns the rest as pending, to be
repartitioned for the next pass. Listing is therefore parallel for any tree shape, and a small tree
needs only one job.

A walk also returns a checkpoint per folder, whose size does not depend on the file count:

* ``changed_ns``: the folder's mtime. The folder is not listed again until this changes.
* ``newest_ns``: the latest file mtime, used as a high-water mark to detect new files.
* ``digests``: bucketed hashes of the file names. They detect changes that mtimes alone would miss,
  such as a file moved in with an old mtime, or a file overwritten under the same name.
"""

import time
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.distributed.metrics import observed
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import deal_out
from quayside.filesystem import resolve

# Maximum number of folders a task scans per input folder before returning the rest as pending.
FOLDERS_PER_VISIT = 16

# A folder modified within this window may change again without a new mtime, especially if the
# storage clock is skewed. Its mtime is not checkpointed, so it will be listed again.
SETTLE_TIME_NS = 60 * 10**9

_NUM_BUCKETS = 16
_ENTRIES_PER_ARROW_BATCH = 10_000

_POSITION_COLUMNS = ("changed_ns", "newest_ns", "digests")

# ``kind`` is 'new' or 'doubtful' for files, and 'pending' or 'visited' for folders.
_ENTRY_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "below": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "folder_modified_at": pa.timestamp("us", "UTC"),
        "n_listed": pa.int64(),
        "changed_ns": pa.int64(),
        "newest_ns": pa.int64(),
        "digests": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class WalkResult:
    """The result of a walk. Hidden files and folders (prefixed with '.' or '_') are excluded.

    Attributes:
        files: The ``path``, ``size_bytes``, ``modified_at`` and ``folder_modified_at`` of every
            file not seen by the previous walk. May also include previously seen files; any file
            that the checkpoint cannot classify is flagged ``is_doubtful``.
        positions: Checkpoints for the next walk, one per folder, keyed by relative path (``below``).
        n_files: The number of ``files``, of which ``n_doubtful`` are flagged.
        n_bytes: The total size of ``files``.
        n_listed: The number of entries listed from storage.
    """

    files: DataFrame
    positions: DataFrame
    n_files: int
    n_doubtful: int
    n_bytes: int
    n_listed: int


def walk(
    spark: SparkSession, root: str, checkpoints: DataFrame | None = None
) -> WalkResult:
    """List all folders under the qualified path ``root``, or those changed since ``checkpoints``.

    Each folder is listed by a single task. If the storage has no folder mtimes, all are listed.
    """
    folders = checkpoints or spark.range(0, 1, 1, 1).selectExpr("'' AS below")
    metrics = {
        "n_pending": expr("count_if(kind = 'pending')"),
        "n_files": expr("count_if(kind IN ('new', 'doubtful'))"),
        "n_doubtful": expr("count_if(kind = 'doubtful')"),
        "n_bytes": expr("coalesce(sum(size_bytes), 0)"),
        "n_listed": expr("coalesce(sum(n_listed), 0)"),
    }
    pass_dfs, pass_counts = [], []
    while not pass_counts or pass_counts[-1]["n_pending"]:
        partitioned = deal_out(folders, "below") if pass_dfs or checkpoints else folders
        scanned = partitioned.mapInArrow(
            partial(_scan_folders, root), from_arrow_schema(_ENTRY_SCHEMA)
        )
        pass_df, counts = observed(scanned, materialize, **metrics)
        pass_dfs.append(pass_df)
        pass_counts.append(counts)
        folders = pass_df.where("kind = 'pending'").select("below")
        if checkpoints:
            folders = folders.join(checkpoints, "below", "anti")
    entries = reduce(DataFrame.unionByName, pass_dfs)
    files = entries.where("kind IN ('new', 'doubtful')").select(
        concat(lit(root), "below").alias("path"),
        "size_bytes",
        "modified_at",
        "folder_modified_at",
        expr("kind = 'doubtful' AS is_doubtful"),
    )
    totals = {
        name: sum(counts[name] for counts in pass_counts)
        for name in metrics.keys() - {"n_pending"}
    }
    return WalkResult(
        files,
        entries.where("kind = 'visited'").select("below", *_POSITION_COLUMNS),
        **totals,
    )


def _scan_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folders = (folder for batch in batches for folder in batch.to_pylist())
    entries = (entry for folder in folders for entry in _visit(root, folder))
    for chunk in batched(entries, _ENTRIES_PER_ARROW_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY_SCHEMA)


def _visit(root: str, folder: dict) -> Iterator[dict]:
    """Scan a folder and, if it is new, some subfolders (known ones have their own checkpoints)."""
    pending = deque([folder])
    for _ in range(1 if folder.get("digests") else FOLDERS_PER_VISIT):
        for entry in _scan_folder(root, pending.popleft()) if pending else ():
            if entry["kind"] == "pending":
                pending.append(entry)
            else:
                yield entry
    yield from pending


def _scan_folder(root: str, checkpoint: dict) -> Iterator[dict]:
    """Yield a folder's subfolders, files not covered by its checkpoint, and its new checkpoint."""
    relative_path = checkpoint["below"]
    filesystem, path = resolve(root + relative_path)
    # Read the folder's mtime first, so a file that arrives during the listing changes it again.
    now = time.time_ns()
    folder_info = filesystem.get_file_info(path)
    is_deleted = bool(relative_path) and folder_info.type != fs.FileType.Directory
    if is_deleted or (
        folder_info.mtime_ns is not None
        and folder_info.mtime_ns == checkpoint.get("changed_ns")
    ):
        yield checkpoint | {"kind": "visited"}
        return
    listing = filesystem.get_file_info(fs.FileSelector(path))
    files = {}
    for info in listing:
        if info.base_name.startswith((".", "_")):
            continue
        if info.type == fs.FileType.Directory:
            yield {"kind": "pending", "below": f"{relative_path}/{info.base_name}"}
        elif info.is_file:
            files[_hash_name(info.base_name)] = info
    for kind, info in _filter_new_files(checkpoint, files):
        yield {
            "kind": kind,
            "below": f"{relative_path}/{info.base_name}",
            "size_bytes": info.size,
            "modified_at": info.mtime,
            "folder_modified_at": folder_info.mtime if relative_path else None,
        }
    is_settled = (
        folder_info.mtime_ns is not None and now - folder_info.mtime_ns > SETTLE_TIME_NS
    )
    yield {
        "kind": "visited",
        "below": relative_path,
        "n_listed": len(listing),
        "changed_ns": folder_info.mtime_ns if is_settled else None,
        "newest_ns": max((info.mtime_ns or 0 for info in files.values()), default=None),
        "digests": _compute_bucket_digests(files),
    }


def _filter_new_files(
    checkpoint: dict, files: dict[int, fs.FileInfo]
) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield files that are or may be new since the checkpoint. ``files`` is keyed by name digest."""
    if checkpoint.get("newest_ns") is None:
        yield from (("new", info) for info in files.values())
        return
    older_digests = {
        digest
        for digest, info in files.items()
        if (info.mtime_ns or 0) <= checkpoint["newest_ns"]
    }
    diffs = [
        prev ^ curr
        for prev, curr in zip(
            checkpoint["digests"], _compute_bucket_digests(older_digests)
        )
    ]
    for digest, info in files.items():
        diff = diffs[digest % _NUM_BUCKETS]
        # If a bucket's XOR diff equals the digest of one older file, only that file was added.
        if diff and diff not in older_digests:
            yield "doubtful", info
        elif digest not in older_digests or digest == diff:
            yield "new", info


def _hash_name(name: str) -> int:
    return int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), signed=True)


def _compute_bucket_digests(digests: Iterable[int]) -> list[int]:
    buckets = [0] * _NUM_BUCKETS
    for digest in digests:
        buckets[digest % _NUM_BUCKETS] ^= digest
    return buckets
