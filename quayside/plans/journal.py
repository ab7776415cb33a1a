"""Run log that records the duration, outcome and counts of every step attempt.

Each entry is a separate small JSON file, so logging triggers no Spark job and existing entries
survive a crash. Spark can read the entries of any number of runs back as one table.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable
from datetime import UTC, date, datetime
from itertools import count
from time import monotonic, sleep

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from quayside.configuration import Retries
from quayside.filesystem import FileSystem

log = logging.getLogger(__name__)

SPARK_ERRORS = (PySparkException, Py4JJavaError, OSError)

NO_RETRIES = Retries(attempts=1)

Counts = dict[str, int]

_ENTRY_SCHEMA = (
    "run_date date, run_id string, step string, attempt int, started_at timestamp, seconds double, "
    "exit_code int, error string, counts map<string, long>"
)

# Matches I/O errors reported by Spark, the JVM and Python workers.
_STORAGE_ERROR_PATTERN = re.compile(
    r"PATH_NOT_FOUND|FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|TASK_WRITE_FAILED"
    r"|java\.(io|net|nio\.file)\.\w+Exception"
    r"|\b(OS|FileNotFound|Permission|Connection\w*|Timeout)Error\b"
)


def is_storage_error(error: Exception) -> bool:
    """Return whether this is an I/O error, which may be transient, unlike e.g. a missing column."""
    return isinstance(error, OSError) or bool(_STORAGE_ERROR_PATTERN.search(str(error)))


def with_retries[T](action: Callable[[int], T], retries: Retries) -> T:
    """Call ``action`` with the attempt number, retrying storage errors up to the attempt limit."""
    for attempt in count(1):
        try:
            return action(attempt)
        except SPARK_ERRORS as error:
            if attempt == retries.attempts or not is_storage_error(error):
                raise
            log.warning(
                "Attempt %d failed, the next is in %g s", attempt, retries.wait_seconds
            )
        sleep(retries.wait_seconds)


class Journal:
    """Executes the steps of a run and logs them to a folder shared with previous runs."""

    def __init__(self, spark: SparkSession, folder: str, run_date: date):
        self.folder = folder
        self.run_id = uuid.uuid4().hex
        self._run_date = run_date
        self._files = FileSystem(spark, folder)

    def run(
        self,
        step: str,
        action: Callable[[], Counts | None],
        retries: Retries = NO_RETRIES,
    ) -> Counts:
        """Run a step and return its counts, retrying storage errors according to ``retries``."""

        def run_attempt(attempt: int) -> Counts:
            started_at = datetime.now(UTC)
            timer_start = monotonic()
            entry = {"step": step, "attempt": attempt, "exit_code": 1, "counts": {}}
            try:
                entry |= {"counts": action() or {}, "exit_code": 0}
            except Exception as error:
                entry["error"] = (
                    f"{type(error).__name__}: {str(error).strip()}".splitlines()[0]
                )
                raise
            finally:
                self._write(
                    entry
                    | {"started_at": started_at, "seconds": monotonic() - timer_start}
                )
            return entry["counts"]

        return with_retries(run_attempt, retries)

    def _write(self, entry: dict) -> None:
        """Write a log entry. Write failures are only logged, so they don't abort the import."""
        log.info(
            "Step %(step)s took %(seconds).1f s, exit code %(exit_code)d: %(counts)s",
            entry,
        )
        entry |= {"run_date": self._run_date, "run_id": self.run_id}
        path = f"{self.folder}/{entry['started_at']:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}.json"
        try:
            self._files.write_text(
                path, json.dumps(entry, default=lambda value: value.isoformat())
            )
        except SPARK_ERRORS:
            log.exception("The log entry %s could not be written", path)


def read_journals(spark: SparkSession, *folders: str) -> DataFrame:
    """Read all log entries from the given folders, which may be glob patterns."""
    return spark.read.schema(_ENTRY_SCHEMA).json(list(folders))
