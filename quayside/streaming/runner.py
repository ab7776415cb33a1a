"""Write a stream to a store with exactly-once semantics per micro-batch."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.configuration import Pace
from quayside.distributed.scratch import run_pipelined, scratch_scope, run_concurrently
from quayside.sinks.store import Draft, Store
from quayside.sources.landing import list_new_files
from quayside.streaming.backlog import files_of, instalment_numbers, with_instalments

_POSITIONS = "folder_positions"
_BACKLOG = "backlog"

# These jobs must not drop late rows, so state never expires. Use RocksDB so it can exceed memory.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[Draft, DataFrame], object],
    trigger_interval: str | None = None,
    after_publish: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Publish each micro-batch as one store version, checkpointing under the store root.

    Spark replays the last micro-batch after a restart. Each version is labelled with its batch ID,
    so a batch that was already published is detected and not written twice.

    Args:
        write_batch: Writes a micro-batch's tables. For aggregations, it receives the updated rows.
        trigger_interval: Processing-time trigger interval, such as '5 minutes'. If omitted, the
            stream processes the available input and stops.
        after_publish: Called after a micro-batch is published, and again if it is replayed.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"stream{batch_id}"
        if store.has_published(label):
            # The batch must still be evaluated, or the streaming state would not advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            with store.publish(label) as draft:
                write_batch(draft, batch_df)
        if after_publish:
            after_publish()

    return _start(stream_df, publish_batch, f"{store.root}/_progress", trigger_interval)


def start_file_stream(
    folder: str,
    store: Store,
    write_batch: Callable[[Draft, DataFrame], object],
    trigger_interval: str | None = None,
    after_publish: Callable[[], None] | None = None,
    batch_limits: Pace = Pace(),
    max_concurrency: int = 1,
) -> StreamingQuery:
    """Start a stream like :func:`start_stream`, with one row per new file under ``folder``.

    Spark's file source lists the whole tree on the driver at every trigger, and skips files that
    are empty or a week older than others. Here the streaming source is only a timer. Executors list
    the modified folders and return the files past each stored position; see ``sources.walk``.
    New positions are committed with the micro-batch's tables, so each path is ingested once. The
    ``landed_files`` of earlier micro-batches are only checked when a position is inconclusive.

    Files must appear atomically, via a rename. A file that is deleted, absent for a micro-batch and
    then recreated is treated as new. A trigger that finds no new files publishes nothing.

    If the new files exceed ``batch_limits``, they are stored in ``backlog`` and processed in chunks
    (the ``instalment`` column), oldest first, with one version per chunk. A restart only loses the
    in-flight chunks, and the stream resumes from them without listing the folders again.

    Args:
        max_concurrency: Maximum number of in-flight chunks. They are still published sequentially,
            in order. Above 1, ``write_batch`` must not depend on the output of earlier chunks.
    """

    def ingest_new_files(label: str) -> None:
        is_first_batch = not store.has_table(_POSITIONS)
        listing = list_new_files(
            store.spark, folder, None if is_first_batch else store.read(_POSITIONS)
        )
        files_df = listing.files
        if listing.n_doubtful:
            possible_duplicates_df = files_df.filter("is_doubtful").select("file_id")
            ingested_df = store.read_matching(
                "landed_files", possible_duplicates_df, ["file_id"]
            )
            files_df = files_df.join(ingested_df, "file_id", "anti")
        if listing.n_files or is_first_batch:
            new_files_df = files_df.drop("folders", "folder_modified_at", "is_doubtful")
            with store.publish(label) as draft:
                if not batch_limits.admits(listing.n_files, listing.n_bytes):
                    draft.replace_table(
                        _BACKLOG,
                        with_instalments(new_files_df, batch_limits).sort("instalment"),
                    )
                    new_files_df = files_of(draft.read(_BACKLOG), 0)
                run_concurrently(
                    store.spark,
                    partial(draft.append, "landed_files", new_files_df),
                    partial(draft.replace_table, _POSITIONS, listing.positions),
                )
                write_batch(draft, draft.read("landed_files"))

    def write_chunk(draft: Draft, files_df: DataFrame) -> Draft:
        with scratch_scope():
            draft.append("landed_files", files_df)
            write_batch(draft, draft.read("landed_files"))
        return draft

    def publish_chunk(draft: Draft) -> None:
        store.commit(draft)
        if after_publish:
            after_publish()

    def process_backlog(label: str) -> None:
        backlog_df = store.read(_BACKLOG)
        later_chunk_ids = (
            chunk_id for chunk_id in instalment_numbers(backlog_df) if chunk_id
        )
        pending_ids = list(
            dropwhile(
                lambda chunk_id: store.has_published(f"{label}.{chunk_id}"),
                later_chunk_ids,
            )
        )
        drafts = store.drafts([f"{label}.{chunk_id}" for chunk_id in pending_ids])
        write_tasks = (
            partial(write_chunk, draft, files_of(backlog_df, chunk_id))
            for draft, chunk_id in zip(drafts, pending_ids)
        )
        run_pipelined(store.spark, write_tasks, publish_chunk, max_concurrency)

    def process_trigger(_: DataFrame, batch_id: int) -> None:
        if not store.has_published(label := f"watch{batch_id}"):
            with scratch_scope():
                ingest_new_files(label)
        if after_publish and store.has_published(label):
            after_publish()
        # Spark replays a batch until it completes, so later ones never see this backlog unfinished.
        if any(version.endswith(f"-{label}") for version in store.writes(_BACKLOG)):
            process_backlog(label)

    trigger_df = store.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return _start(trigger_df, process_trigger, f"{store.root}/_ticks", trigger_interval)


def append_and_read_history(
    draft: Draft,
    table: str,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Append a micro-batch and return its rows along with all earlier rows for the same keys."""
    draft.append(table, batch_df.sortWithinPartitions(*key_cols))
    appended_df = draft.read(table)
    if not draft.store.has_table(table):
        return appended_df
    return appended_df.unionByName(
        draft.store.read_matching(table, appended_df.select(*key_cols), spread_by)
    )


def _start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_default_settings(stream_df.sparkSession, _STATE_STORE_CONFIG):
        return writer.start()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the user has not set. A streaming query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
