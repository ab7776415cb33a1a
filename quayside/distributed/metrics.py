"""Collect aggregate metrics during a write to avoid running a second Spark job."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if, expr

from quayside.distributed.scratch import materialize


def observed[T](
    rows: DataFrame, write: Callable[[DataFrame], T], **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Run ``write`` and return its result with the observed metrics, including ``n_rows``.

    ``write`` must run one action over all of ``rows``. Spark counts each task in the final stage
    once, even if retried, so the metrics are exact as long as ``write`` adds no shuffle.
    """
    metric_cols = (
        metric.alias(name) for name, metric in {"n_rows": count("*"), **metrics}.items()
    )
    observation = Observation()
    result = write(rows.observe(observation, *metric_cols))
    return result, observation.get


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the number of rows matching ``condition``."""
    materialized, metrics = observed(rows, materialize, n_met=count_if(expr(condition)))
    return materialized, metrics["n_met"]
