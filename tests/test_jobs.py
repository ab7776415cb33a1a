"""Test the stored output of batch jobs, including after reruns and interruptions."""

import json
import logging

import pytest

from quayside.analytics.past_runs import summarize_manifest_issues
from quayside.distributed import sizing
from quayside.plans.archive import Archive
from quayside.plans.master_data import merge_catalog, refresh_catalog
from quayside.plans.redelivery import DeliveredLines
from quayside.plans.register import load_register
from quayside.queries import importing
from quayside.queries.reporting import batch_manifests
from quayside.sinks.store import Draft, Store
from quayside.sources.manifests import parse_manifests, read_manifest_folder
from tests.support.builders import (
    DEFAULT_LISTS,
    make_batch,
    make_delivery,
    make_line,
    make_page,
    table,
    write_tables,
)
from tests.support.compare import values

KIT = make_line("KMED001")


def stop(*_, **__):
    raise InterruptedError


def make_archive(
    spark, folder, lines, deliveries=(), current_only=False, **list_overrides
) -> Archive:
    data_path = write_tables(
        folder,
        shipment_lines=lines,
        extract_batches=deliveries,
        **DEFAULT_LISTS | list_overrides,
    )
    return Archive(spark, data_path, current_only=current_only)


def test_small_and_large_manifests_share_schema_and_cover_all_issues(
    harsh_spark, tmp_path
):
    lines = make_batch(1, [make_line("NEW", f"S{n}") for n in range(3)]) + make_batch(
        2, [make_line("NEW")] * 2500
    )
    data_path = write_tables(
        tmp_path / "data",
        shipment_lines=lines,
        extract_batches=[make_delivery(1), make_delivery(2)],
        **DEFAULT_LISTS,
    )
    batch_manifests(harsh_spark, data_path, str(tmp_path / "out"))
    small, large = (
        json.loads(file.read_text()) for file in tmp_path.glob("out/manifests/*/N/*")
    )
    assert {k: type(v) for k, v in small.items()} == {
        k: type(v) for k, v in large.items()
    }
    manifests = parse_manifests(
        read_manifest_folder(harsh_spark, str(tmp_path / "out/manifests"))
    )
    assert values(
        summarize_manifest_issues(manifests), "issue", "n_rows", "n_values"
    ) == [
        ("duplicate", 2500, 1),
        ("review", 3, 3),
        ("review", 2500, 1),
    ]


def test_large_archive_sorted_by_batch_is_written_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "has_few_splits", lambda df: False)
    archive = make_archive(
        spark,
        tmp_path / "data",
        make_batch(1, [make_line(), KIT]) + make_batch(2, [KIT]),
    )
    monkeypatch.setattr(type(archive.lines), "hint", stop)
    screened_df = importing.screen_shipments(
        spark, archive.tables.folder, str(tmp_path / "out")
    )
    assert values(screened_df, "line_id", "family") == [
        (101, "ELAP"),
        (102, "KMED"),
        (201, "KMED"),
    ]
    assert len(list(tmp_path.glob("out/screened/*/batch_id=*/*.parquet"))) == 2


def test_handles_duplicate_out_of_order_and_interrupted_deliveries(
    spark, tmp_path, monkeypatch
):
    lines = (
        make_batch(1, [make_line()])
        + make_batch(2, [make_line()])
        + make_batch(3, [KIT])
        + make_batch(4, [make_line(), make_line()])
    )
    deliveries = [
        make_delivery(1, day=4),
        make_delivery(2, day=5),
        make_delivery(3, day=6),
        make_delivery(4, feed="S"),
    ]
    archive = make_archive(spark, tmp_path / "data", lines, deliveries)
    delivered = DeliveredLines(spark, str(tmp_path / "out"))

    def apply_batches(batch_ids: str) -> None:
        delivered.apply(
            archive.batches.filter(f"batch_id IN ({batch_ids})"), archive.accepted
        )

    apply_batches("1, 4")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "write_lines", stop)
        apply_batches("3")
    assert values(delivered.lines(), "line_id") == [101, 401, 402]
    apply_batches("3")
    apply_batches("1, 2, 4")
    assert values(
        delivered.state(), "feed", "batch_id", "n_deliveries", "n_stored"
    ) == [
        ("N", 3, 3, 0),
        ("S", 4, 1, 2),
    ]


def test_register_is_independent_of_load_order(spark, tmp_path):
    lines = make_batch(1, [make_line(), make_line(None)])
    lines += make_batch(
        2, [make_line(serial=" s1"), make_line(serial="S2"), make_line()]
    )
    deliveries = [make_delivery(1, "261228", day=1), make_delivery(2)]
    located_df = make_archive(
        spark, tmp_path / "data", lines, deliveries, current_only=True
    ).located
    store = Store(spark, str(tmp_path / "out"))
    load_register(located_df.filter("batch_id = 2"), store)
    load_register(located_df, store)
    assert values(store.read("register"), "serial_key", "line_id", "n_blocked") == [
        ("S1", 101, 2),
        ("S2", 202, 0),
    ]
    assert values(store.read("rejects"), "line_id", "reason") == [
        (102, "no_article"),
        (201, "blocked"),
        (203, "blocked"),
    ]


def test_incomplete_pull_is_reported_and_previous_catalog_is_retained(spark, tmp_path):
    pages = [
        make_page(1, 1, [{"default_code": "OLD"}]),
        make_page(2, 2, [{"default_code": "NEW"}], length=9),
    ]
    store = Store(spark, str(tmp_path))
    refresh_catalog(table(spark, "erp_pages", pages), store)
    assert values(store.read("catalog"), "article_code") == ["OLD"]
    assert values(store.read("unusable_pulls"), "status", "current_pull_id") == [
        ("short", 1)
    ]


def test_catalog_merge_is_idempotent_and_ignores_empty_refresh(spark, tmp_path):
    existing_df = table(spark, "article_catalog", [("A", "Pump"), ("B", "Tank")])
    refresh_df = table(spark, "article_catalog", [(" A", "Hand pump"), ("C", "Lamp")])
    store = Store(spark, str(tmp_path))
    merge_catalog(refresh_df, existing_df, store)
    assert values(store.read("changes"), "change_type") == [
        "added",
        "changed",
        "removed",
    ]
    for rerun_df in (refresh_df, refresh_df.limit(0)):
        merge_catalog(rerun_df, existing_df, store)
        assert values(store.read("changes"), "change_type") == ["unchanged"] * 2
    assert values(store.read("catalog"), "article_description") == ["Hand pump", "Lamp"]
