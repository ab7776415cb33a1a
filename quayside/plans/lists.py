"""Load the manually maintained lists once, so import jobs don't need to read the source files."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by

from quayside.distributed.scratch import run_concurrently
from quayside.operators.alerts import location_alerts
from quayside.operators.articles import catalog_entries, substitution_entries
from quayside.operators.locations import audit_prefixes
from quayside.operators.screening import (
    allowed_prefixes,
    allowlist_entries,
    warn_if_nothing_allowed,
)
from quayside.sinks.store import Store
from quayside.sources.lists import LIST_READERS

log = logging.getLogger(__name__)


def load_lists(paths: Mapping[str, str], store: Store) -> None:
    """Publish all four lists atomically, each with the name and schema of its input table.

    A missing file or key column aborts the load and leaves the previous lists in place.
    Problems in the location list are logged and written to ``alerts``.

    Args:
        paths: The file, or folder of numbered workbooks, for each name in ``LIST_READERS``.
    """
    with store.publish() as draft:

        def load_list(name: str) -> None:
            draft.replace_table(name, LIST_READERS[name](store.spark, paths[name]))

        run_concurrently(
            store.spark, *(partial(load_list, name) for name in LIST_READERS)
        )
        warn_if_nothing_allowed(allowed_prefixes(draft.read("mission_allowlist")))
        draft.replace_table("alerts", location_alerts(draft.read("location_list")))
        for reason, count in draft.read("alerts").groupBy("reason").count().collect():
            log.warning(
                "Location list: %d of %s; see %s", count, reason, draft.folder("alerts")
            )


def list_entries(store: Store) -> DataFrame:
    """Return the lookup entries derived from the loaded lists, with their source row counts."""
    null_value = expr("string(NULL)")
    n_rows = F.count("*")
    lookups = {
        "catalog": catalog_entries(store.read("article_catalog"))
        .groupBy("code")
        .agg(null_value, n_rows),
        "substitutions": substitution_entries(store.read("article_substitutions"))
        .groupBy("article")
        .agg(max_by("target", "row_no"), n_rows),
        "locations": audit_prefixes(store.read("location_list")).select(
            "mission_prefix", "location_path", "n_rows"
        ),
        "allowlist": allowlist_entries(store.read("mission_allowlist"))
        .groupBy("mission_prefix")
        .agg(null_value, n_rows),
    }
    labeled_entries = (
        entries.select(lit(name), "*").toDF(
            "list_name", "entry_key", "entry_value", "n_rows"
        )
        for name, entries in lookups.items()
    )
    return reduce(DataFrame.unionByName, labeled_entries)
