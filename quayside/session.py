"""SparkSession builder and recommended configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only; job results do not depend on these settings.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which ``config`` may override.

    Leave ``master`` unset under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("quayside")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()
