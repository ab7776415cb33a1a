"""Maintain an asset register that is unique on article and serial, rejecting later duplicates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quayside.analytics.assets import deduplicate_assets
from quayside.distributed.joins import lookup_join
from quayside.distributed.scratch import materialize, run_concurrently
from quayside.layout import LINE_KEY
from quayside.operators.checks import ASSET_KEY, with_asset_key
from quayside.operators.template import project_code
from quayside.sinks.store import Store

_DETAIL_COLUMNS = ("location", "project_code")


def load_register(lines: DataFrame, store: Store) -> None:
    """Merge complete batches of translated, located lines with their ``landed_at`` into a store.

    ``register`` holds one row per asset, and each load upserts only the affected assets. Rejected
    lines are appended to ``rejects`` as 'blocked' or 'no_article'. Previously loaded batches are
    skipped. The earliest line per asset is kept regardless of which load contains it, so the
    register does not depend on how batches are split across loads. Assets are never deleted:
    a correction that arrives after its batch was loaded is treated as a new batch.
    """
    if store.versions():
        lines = lookup_join(
            lines, store.read("loaded_batches"), ["batch_id"], "left_anti"
        )
    keyed = with_asset_key(lines).withColumn("project_code", project_code())
    with store.publish() as draft:
        incoming = materialize(
            keyed.select(*ASSET_KEY, *LINE_KEY, "landed_at", *_DETAIL_COLUMNS)
        )
        candidates = incoming.selectExpr("*", "0L AS n_blocked")
        if store.versions():
            affected_keys = incoming.select(*ASSET_KEY).distinct()
            existing = store.read("register").join(
                affected_keys, list(ASSET_KEY), "semi"
            )
            candidates = candidates.unionByName(existing)
        run_concurrently(
            store.spark,
            partial(
                draft.upsert,
                "register",
                deduplicate_assets(candidates, _DETAIL_COLUMNS),
                ASSET_KEY,
            ),
            partial(
                draft.append, "loaded_batches", incoming.select("batch_id").distinct()
            ),
        )
        rejected = candidates.join(
            draft.read("register").select(*LINE_KEY), list(LINE_KEY), "anti"
        )
        reason = when(col("article_key") == "", "no_article").otherwise("blocked")
        draft.append("rejects", rejected.drop("n_blocked").withColumn("reason", reason))
