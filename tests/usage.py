"""Helpers for capturing Spark stage metrics and physical plans in tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Metrics summed across stages, plus the maximum task count of any stage (``widest_stage``)."""

    widest_stage: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    spilled_bytes: int = 0
    written_rows: int = 0
    written_bytes: int = 0
    task_memory_bytes: int = 0
    result_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield a ``StageMetrics`` that is populated on exit from the stages run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = StageMetrics()
    start_stage_id = _get_next_stage_id(spark)
    yield metrics
    next_stage_id = _get_next_stage_id(spark)
    for stage_id in range(start_stage_id, next_stage_id - 1):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.widest_stage = max(metrics.widest_stage, stage.numCompleteTasks())
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.spilled_bytes += stage.diskBytesSpilled()
            metrics.written_rows += stage.outputRecords()
            metrics.written_bytes += stage.outputBytes()
            metrics.task_memory_bytes += stage.peakExecutionMemory()
            metrics.result_bytes += stage.resultSize()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        _get_next_stage_id(spark)
        return status_store.executionsList().last().executionId()

    start_execution_id = get_latest_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(start_execution_id, get_latest_execution_id())
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def _get_next_stage_id(spark: SparkSession) -> int:
    """Run a marker job and return the next stage ID, draining the listener bus so prior stages are recorded."""
    sc = spark.sparkContext
    spark.range(1, numPartitions=1).collect()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc._jsc.sc().statusStore().jobsList(None).head().stageIds().head() + 1
