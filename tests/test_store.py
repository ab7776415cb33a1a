"""Test atomic table commits and mutual exclusion between concurrent runs."""

import re
import time
from datetime import timedelta

import pyarrow as pa
import pytest

from quayside.filesystem import open_for_writing
from quayside.plans.lease import RunInProgressError, exclusive
from quayside.sinks import store as store_module
from quayside.sinks.files import path_segment
from quayside.sinks.store import NotPublishedError, Store
from tests.support.compare import values
from tests.support.scans import capture_input_row_counts


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed."""


def rows(spark, columns: str, *records):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, records))} AS rows({columns})"
    )


def test_interrupted_publish_leaves_store_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.publish() as draft:
        draft.replace_table("numbers", spark.range(2))
    with pytest.raises(SimulatedCrash), store.publish() as draft:
        draft.replace_table("numbers", spark.range(9))
        draft.replace_table("more", spark.range(9))
        raise SimulatedCrash

    reopened = Store(spark, str(tmp_path))
    assert values(reopened.read("numbers"), "id") == [0, 1]
    with pytest.raises(NotPublishedError, match="more"):
        reopened.read("more")


def test_batch_is_overwritten_even_when_replacement_is_empty(spark, tmp_path):
    store = Store(spark, str(tmp_path), partition_by=["batch_id"])
    for batch_ids, lines in (
        ([1, 2, 3], [(1, 10), (2, 20), (3, 30)]),
        ([1, 2], [(1, 11)]),
    ):
        with store.publish() as draft:
            draft.replace_batches(rows(spark, "batch_id", *batch_ids))
            draft.write_lines("lines", rows(spark, "batch_id, line_id", *lines))
    assert values(store.read("lines"), "line_id") == [11, 30]
    assert values(store.read_last_run("lines"), "line_id") == [11]
    assert store.superseded_folders("lines") == []
    with store.publish() as draft:
        draft.replace_batches(rows(spark, "batch_id", 3))
    assert store.superseded_folders("lines") == [
        store.folder("lines", store.versions()[0])
    ]


def test_reads_skip_superseded_folders(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch_id, line_id in ((1, 10), (2, 20), (2, 21), (2, 22)):
        with store.publish() as draft:
            draft.replace_batches(rows(spark, "batch_id", batch_id))
            draft.write_lines(
                "lines", rows(spark, "batch_id, line_id", (batch_id, line_id))
            )
    with store.publish() as draft:
        draft.replace_batches(rows(spark, "batch_id", 2))

    superseded = store.superseded_folders("lines")
    assert superseded == [
        store.folder("lines", version) for version in store.versions()[1:3]
    ]
    for lines_df, expected in (
        (store.read("lines"), [10]),
        (store.read_last_run("lines"), [22]),
    ):
        assert values(lines_df, "line_id") == expected
        input_files = " ".join(lines_df.inputFiles())
        assert not any(
            folder.removeprefix(store.root) in input_files for folder in superseded
        )


def test_upserts_are_merged_and_periodically_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Store, "max_upserts", 2)
    store = Store(spark, str(tmp_path))
    for n in range(1, 5):
        with store.publish() as draft:
            draft.upsert("latest", rows(spark, "key, value", (0, n), (n, n)), ["key"])
        assert store.read("latest").count() == n + 1
    assert values(store.read("latest"), "key", "value") == [
        (0, 4),
        *((n, n) for n in range(1, 5)),
    ]
    superseded = [store.folder("latest", version) for version in store.versions()[:2]]
    assert store.superseded_folders("latest") == superseded


def test_read_matching_prunes_by_range_when_keys_exceed_pushdown_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PUSHED_VALUES", 2)
    store = Store(spark, str(tmp_path))
    for ids_df in (spark.range(5_000), spark.range(5_000, 5_010)):
        with store.publish() as draft:
            draft.append("seen", ids_df)
    matched_df = store.read_matching(
        "seen", rows(spark, "id", 5_001, 5_004, 5_008, "NULL"), ["id"]
    )
    assert 0 < sum(capture_input_row_counts(spark, matched_df.collect)) < 100
    assert values(matched_df, "id") == [5_001, 5_004, 5_008]


def test_failed_write_preserves_existing_file_and_retry_overwrites_it(tmp_path):
    file = tmp_path / "notice.txt"
    file.write_text("old")
    with pytest.raises(SimulatedCrash), open_for_writing(f"file:{file}") as stream:
        stream.write(b"half")
        raise SimulatedCrash
    assert file.read_text() == "old"
    with open_for_writing(f"file:{file}") as stream:
        stream.write(b"new")
    assert [path.read_text() for path in tmp_path.glob("[!.]*")] == ["new"]


def test_path_segments_are_unique_valid_and_not_hidden(spark):
    names = [
        "..",
        "_x",
        "~_x",
        "",
        "a/b",
        "a%2Fb",
        "a b",
        "a+b",
        "*",
        "é" * 300,
        "é" * 301,
    ]
    df = spark.createDataFrame(pa.table({"name": names}))
    segments = values(df.withColumn("name", path_segment("name")), "name")
    assert len(set(segments)) == len(names)
    assert all(re.fullmatch(r"[^._/][^/*]{0,200}", segment) for segment in segments)


def test_lease_is_exclusive_and_released_on_failure(spark, tmp_path):
    with pytest.raises(SimulatedCrash), exclusive(spark, str(tmp_path)) as renew:
        with pytest.raises(RunInProgressError), exclusive(spark, str(tmp_path)):
            pass
        renew()
        raise SimulatedCrash
    with exclusive(spark, str(tmp_path)):
        pass


def test_lease_expires_when_not_renewed(spark, tmp_path, monkeypatch):
    with exclusive(spark, str(tmp_path), timedelta(hours=1)) as renew:
        two_hours_later = time.time_ns() + 7_200 * 10**9
        monkeypatch.setattr(time, "time_ns", lambda: two_hours_later)
        with exclusive(spark, str(tmp_path)), pytest.raises(TimeoutError):
            renew()
