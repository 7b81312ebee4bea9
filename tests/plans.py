"""Helpers for inspecting physical plans and execution metrics."""

import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_initial_plan(df: DataFrame) -> str:
    """Return the physical plan as a string without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final adaptive execution plan."""
    df.collect()
    return get_initial_plan(df).split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows its file scans output after pruning and data skipping."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                node.plan()
                if node_type.endswith("QueryStageExec")
                else node.executedPlan()
            )
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_scan_rows(fresh_df._jdf.queryExecution().executedPlan())


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> Counter:
    """Run ``job`` and return total bytes ``shuffled`` and ``written``, and the highest per-stage peak ``memory``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        n
        for job_id in tracker.getJobIdsForGroup(job_group)
        for n in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), written=stage.outputBytes()
            )
            metrics["memory"] = max(metrics["memory"], stage.peakExecutionMemory())
    return metrics
