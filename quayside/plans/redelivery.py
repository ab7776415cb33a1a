"""Maintain a table of accepted lines that stays consistent when an extract is redelivered."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from quayside.distributed.joins import lookup_join
from quayside.distributed.scratch import run_concurrently
from quayside.operators.deliveries import (
    DELIVERY_KEY,
    LANDING_ORDER,
    current_deliveries,
    tagged_deliveries,
)
from quayside.sinks.store import BATCHES, Store


class DeliveredLines:
    """Stores the accepted lines of the latest delivery for each feed and date tag."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(
            spark, root, batch_key=DELIVERY_KEY, partition_by=DELIVERY_KEY
        )

    def apply(self, deliveries: DataFrame, accepted_lines: DataFrame) -> None:
        """Overwrite each delivery's (feed, date tag) partition, even if it has no accepted lines.

        Deliveries that were already applied, or are older than the stored one, leave the lines
        unchanged. Only the lines of the latest delivery per partition are written.
        """
        incoming = tagged_deliveries(deliveries)
        if self.store.versions():
            existing = self.store.read("deliveries")
            incoming = incoming.join(existing, "batch_id", "anti")
            latest = current_deliveries(existing.unionByName(incoming))
            updates = latest.join(incoming.select("batch_id"), "batch_id", "semi")
        else:
            updates = current_deliveries(incoming)
        updates = updates.select("batch_id", *DELIVERY_KEY)
        lines = lookup_join(accepted_lines, updates, ["batch_id"], "inner")
        with self.store.publish() as draft:
            run_concurrently(
                self.store.spark,
                partial(draft.append, "deliveries", incoming),
                partial(draft.replace_batches, updates),
                partial(draft.write_lines, "lines", lines),
            )

    def lines(self) -> DataFrame:
        """Return the current lines, restoring empty feed partition values, which read as null."""
        return self.store.read("lines").fillna({"feed": ""})

    def state(self) -> DataFrame:
        """Return the current batch, delivery count and stored line stats per feed and date tag."""
        key = list(DELIVERY_KEY)
        deliveries = self.store.read("deliveries")
        delivery_counts = deliveries.groupBy(key).agg(count("*").alias("n_deliveries"))
        line_stats = (
            self.lines()
            .groupBy(key)
            .agg(
                count("*").alias("n_stored"),
                F.min("line_id").alias("first_line_id"),
                F.max("line_id").alias("last_line_id"),
            )
        )
        current = self.store.read(BATCHES).select(*key, "batch_id")
        return (
            current.join(delivery_counts, key)
            .join(line_stats, key, "left")
            .fillna({"n_stored": 0})
        )


def split_first_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into the earliest per feed and date tag, and all the others."""
    earliest = (
        tagged_deliveries(deliveries)
        .groupBy(*DELIVERY_KEY)
        .agg(F.min(struct(*LANDING_ORDER))["batch_id"].alias("batch_id"))
        .select("batch_id")
    )
    return deliveries.join(earliest, "batch_id", "semi"), deliveries.join(
        earliest, "batch_id", "anti"
    )
