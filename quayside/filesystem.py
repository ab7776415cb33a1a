"""Single-file I/O, using Hadoop for job metadata and Arrow inside tasks."""

import io
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Connecting to a remote file system costs a request or two, so connections are cached.
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}

_READ_AHEAD_BYTES = 2**20


class StorageError(Exception):
    """A read failed in the storage layer. This does not imply that the file is corrupt."""


class FileSystem:
    """Wrapper around the Hadoop file system for a path, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def modified_on(self, path: str) -> date | None:
        """Return the UTC modification date of a file or folder, or None if it does not exist."""
        if not self.exists(path):
            return None
        millis = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC).date()

    def names(self, folder: str) -> list[str]:
        """List a folder's non-hidden entries, sorted. A missing folder returns an empty list."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file atomically."""
        temp_path = self._path(self._path(path).getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not write {path}")

    def make_temporary_folder(self, path: str) -> Callable[[], None]:
        """Create a folder that is deleted on application exit. The path must not already exist.

        Returns a cleanup callback that deletes only this folder, without waiting for exit.
        """
        folder = self._path(path)
        if self._fs.exists(folder) or not self._fs.mkdirs(folder):
            raise OSError(f"could not make a new folder at {path}")
        self._fs.deleteOnExit(folder)

        def cleanup() -> None:
            self._fs.cancelDeleteOnExit(folder)
            self._fs.delete(folder, True)

        return cleanup


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    scheme, separator, rest = path.partition("://")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), rest or path.removeprefix("file:")
    authority, _, relative_path = rest.partition("/")
    root_uri = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystem_cache[root_uri]
    return filesystem, f"{base_path.rstrip('/')}/{relative_path}"


def is_file(path: str) -> bool:
    filesystem, resolved_path = resolve(path)
    return filesystem.get_file_info(resolved_path).is_file


@contextmanager
def open_for_reading(path: str) -> Iterator[BinaryIO]:
    """Open a buffered stream that reads and seeks like ``BytesIO`` but fetches data lazily."""
    filesystem, source_path = resolve(path)
    with filesystem.open_input_file(source_path) as file:
        yield io.BufferedReader(_StorageReader(file, path), _READ_AHEAD_BYTES)


@contextmanager
def open_for_writing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so a failed task publishes no partial file."""
    filesystem, target_path = resolve(path)
    folder = target_path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


class _StorageReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile, path: str):
        self._file = file
        self._path = path
        self._size = file.size()
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if offset < 0 and whence == io.SEEK_SET:
            raise ValueError(f"negative seek value {offset}")
        self._place = max((0, self._place, self._size)[whence] + offset, 0)
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._size - self._place)
        try:
            content = self._file.read_at(n_bytes, self._place) if n_bytes > 0 else b""
        except OSError as exc:
            raise StorageError(f"could not read {self._path}") from exc
        buffer[: len(content)] = content
        self._place += len(content)
        return len(content)
