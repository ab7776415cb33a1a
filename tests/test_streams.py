"""Test that streaming output matches a batch run despite incremental input and mid-commit crashes."""

import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from quayside.filesystem import FileSystem
from quayside.sinks.store import Store
from quayside.streaming.runner import append_and_read_history, start_stream
from tests.support.builders import make_batch, make_extract
from tests.support.compare import values
from tests.support.scans import capture_input_row_counts


def crash_during_publish(monkeypatch, run_stream, published: bool) -> None:
    """Crash after a micro-batch is written, and optionally published, but before its checkpoint commit."""
    write_text = FileSystem.write_text

    def crash(*args) -> None:
        if published:
            write_text(*args)
        raise InterruptedError

    expect_failure = pytest.raises(StreamingQueryException, match="InterruptedError")
    with monkeypatch.context() as patch, expect_failure:
        patch.setattr(FileSystem, "write_text", crash)
        run_stream()


def test_rows_scanned_stay_bounded_across_micro_batches(spark, tmp_path):
    batch_size = 500
    landing_dir = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "out"))
    rows_read = []
    landing_dir.mkdir()
    for n in range(30):
        pq.write_table(
            pa.table({"batch_id": [n] * batch_size}), landing_dir / f"{n}.parquet"
        )

    def upsert_line_counts(draft, batch_df) -> None:
        history_df = append_and_read_history(
            draft, "lines", batch_df, ["batch_id"], ["batch_id"]
        )
        draft.upsert("sizes", history_df.groupBy("batch_id").count(), ["batch_id"])

    def write_batch(draft, batch_df) -> None:
        rows_read.append(
            sum(
                capture_input_row_counts(
                    spark, lambda: upsert_line_counts(draft, batch_df)
                )
            )
        )

    reader = spark.readStream.schema("batch_id long").option("maxFilesPerTrigger", 1)
    start_stream(
        reader.parquet(str(landing_dir)), store, write_batch
    ).awaitTermination()
    assert len(rows_read) == 30 and max(rows_read) < rows_read[1] + batch_size
    assert values(store.read("sizes"), "count") == [batch_size] * 30
