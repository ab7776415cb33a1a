"""Capture input row counts, shuffle metrics and query plans for a Spark action."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Spark evicts old stages, skipped ones first, so a long session must be set to retain them all.
RETAIN_ALL_STAGES_CONFIG = {"spark.ui.retainedStages": "1000000"}


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the status of each of its stages."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    action()
    context.listenerBus().waitUntilEmpty()
    # Some stages are assigned an ID but never submitted, so they have no status entry.
    tracker = spark.sparkContext.statusTracker()
    submitted_ids = filter(
        tracker.getStageInfo, range(first_stage_id, get_next_stage_id())
    )
    return [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in submitted_ids
    ]


def capture_input_row_counts(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the input row count of each of its stages."""
    return [stage.inputRecords() for stage in capture_stages(spark, action)]


def capture_plans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run an action and return the description and physical plan of each query it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    previous_ids = {execution.executionId() for execution in list_executions()}
    action()
    new_queries = (
        query for query in list_executions() if query.executionId() not in previous_ids
    )
    return [
        f"{query.description()}\n{query.physicalPlanDescription()}"
        for query in new_queries
    ]


def count_table_scans(
    spark: SparkSession, table: str, query: Callable[[], DataFrame]
) -> int:
    """Count the scans of an input table planned while building and collecting a query."""
    plans = capture_plans(spark, lambda: query().collect())
    return sum(
        len(re.findall(rf"Location: .*/{table}\.parquet", plan)) for plan in plans
    )
