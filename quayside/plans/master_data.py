"""Jobs that rebuild the article catalog and the location tables from landed response pages."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from quayside.analytics.catalog import diff_catalogs, deduplicate_catalog
from quayside.distributed.metrics import materialize_and_count, observed
from quayside.distributed.scratch import run_concurrently
from quayside.operators.locations import deployed_locations, is_coordination_transit
from quayside.sinks.store import Draft, Store
from quayside.sources.pages import Pulls

log = logging.getLogger(__name__)

# Sort key that preserves the order in which records were pulled.
RECORD_ORDER = ("company_id", "position")

LOCATION_TABLES = ("all", "transit_in", "deployed")


def fresh_catalog(pulls: Pulls) -> DataFrame:
    """Return the products from each company's latest complete pull."""
    return _get_current_records(pulls, "product_id")


def refresh_catalog(pages: DataFrame, store: Store) -> dict[str, int]:
    """Publish ``catalog``, and list companies whose latest pull is unusable in ``unusable_pulls``.

    Returns:
        The number of rows in each table.
    """
    with store.publish() as draft:
        pulls = Pulls(pages, "product")
        return _write_with_report(draft, "catalog", fresh_catalog(pulls), pulls)


def refresh_locations(
    pages: DataFrame, allowed: DataFrame, store: Store
) -> dict[str, int]:
    """Publish ``all`` locations, the ``transit_in`` list for imports and the ``deployed`` sites.

    Returns:
        The number of rows in each table.
    """
    with store.publish() as draft:
        pulls = Pulls(pages, "location")
        counts = _write_with_report(
            draft, "all", _get_current_records(pulls, "location_id"), pulls
        )
        paths = draft.read("all").select(*RECORD_ORDER, "location_id", "location_path")
        transit_in = paths.filter(is_coordination_transit("location_path"))
        tables = {
            "transit_in": transit_in,
            "deployed": deployed_locations(paths, allowed),
        }
        return counts | _write_and_count(draft, tables)


def merge_catalog(refreshed: DataFrame, initial: DataFrame, store: Store) -> None:
    """Merge a refresh into the store's ``catalog`` and publish the diff as ``changes``.

    ``initial`` is the baseline if the store has no catalog yet. A refresh with no usable rows
    is treated as failed and removes nothing.
    """
    stored = (
        store.read("catalog")
        if store.has_table("catalog")
        else deduplicate_catalog(initial)
    )
    with store.publish() as draft:
        incoming, n_incoming = materialize_and_count(deduplicate_catalog(refreshed))
        changes = diff_catalogs(stored, incoming if n_incoming else stored)
        draft.replace_table("changes", changes)
        merged = (
            draft.read("changes").filter("change_type <> 'removed'").drop("change_type")
        )
        draft.replace_table("catalog", merged)


def _get_current_records(pulls: Pulls, id_col: str) -> DataFrame:
    records = pulls.current_records().drop("model").withColumnRenamed("id", id_col)
    return records.select(
        *RECORD_ORDER, *(c for c in records.columns if c not in RECORD_ORDER)
    )


def _write_with_report(
    draft: Draft, table: str, records: DataFrame, pulls: Pulls
) -> dict[str, int]:
    ordered = records.sortWithinPartitions(*RECORD_ORDER)
    counts = _write_and_count(
        draft, {table: ordered, "unusable_pulls": pulls.unusable_newest()}
    )
    if n_unusable := counts["unusable_pulls"]:
        folder = draft.folder("unusable_pulls")
        log.warning(
            "The newest pull of %d companies is not usable; see %s", n_unusable, folder
        )
    return counts


def _write_and_count(draft: Draft, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    def write_table(name: str) -> int:
        return observed(tables[name], partial(draft.replace_table, name))[1]["n_rows"]

    counts = run_concurrently(
        draft.store.spark, *(partial(write_table, name) for name in tables)
    )
    return dict(zip(tables, counts))
