"""Scratch storage for intermediate DataFrames in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quayside.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted when the scope or application exits."""
    path = f"{get_shared_root(spark)}/quayside-{purpose}-{uuid.uuid4().hex}"
    fs = FileSystem(spark, path)
    cleanup = fs.make_temporary_folder(path)
    if scope := _scope.get():
        scope.callback(cleanup)
    return fs.qualify(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch directories on exit, so long-running jobs do not leak them."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to Parquet to avoid recomputing it on reuse or executor loss.

    Unlike a cached plan, the Parquet copy supports column pruning and has accurate size
    statistics, which determine whether it can be broadcast.
    """
    spark = table.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that none waits for another's stragglers."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def run_pipelined[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    on_result: Callable[[T], None],
    max_concurrency: int,
) -> None:
    """Run independent actions with bounded concurrency, passing results to ``on_result`` in order.

    If an action fails, ``on_result`` is not called for any later action.
    """
    futures = deque()
    with ThreadPoolExecutor(max_workers=max_concurrency) as pool:
        for action in map(inheritable_thread_target(spark), actions):
            futures.append(pool.submit(copy_context().run, action))
            if len(futures) == max_concurrency:
                on_result(futures.popleft().result())
        for action in futures:
            on_result(action.result())
