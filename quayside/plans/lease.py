"""A lease-based lock in shared storage that prevents concurrent runs on the same output."""

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from quayside.filesystem import FileSystem


class RunInProgressError(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def exclusive(
    spark: SparkSession, folder: str, valid_for: timedelta = timedelta(hours=12)
) -> Iterator[Callable[[], None]]:
    """Hold the folder's lease for the duration of the block and yield a function to renew it.

    Each run creates its lock marker before checking for others, so at least one of two concurrent
    runs detects the conflict and aborts. This needs no atomic operation and also works on object
    stores. Marker names include their expiry time, so a crashed run's marker is eventually ignored.
    """
    fs = FileSystem(spark, folder)
    owner_id = uuid.uuid4().hex
    expiry_times: list[int] = []
    with ExitStack() as cleanup:

        def renew() -> None:
            expiry_times.append(time.time_ns() + int(valid_for.total_seconds() * 1e9))
            cleanup.callback(
                fs.make_temporary_folder(f"{folder}/{expiry_times[-1]}-{owner_id}")
            )
            if time.time_ns() >= min(expiry_times[-2:]):
                raise TimeoutError(
                    f"the lease on {folder} lapsed; another run may have taken it"
                )

        renew()
        for expires_at, marker_owner_id in (
            name.split("-") for name in fs.names(folder)
        ):
            if marker_owner_id != owner_id and int(expires_at) > time.time_ns():
                raise RunInProgressError(f"another run holds {folder}")
        yield renew
