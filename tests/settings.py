"""Helpers for overriding session config and inspecting query plans and stage metrics."""

import re
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Strip the initial plans, printed as indented subtrees of the query and each subquery.
    while heading := re.search(r"^([ :+-]*)== Initial Plan ==\n", plan, re.MULTILINE):
        subtree = re.compile(rf"([ :]{{{len(heading[1])}}}.*\n)*").match(
            plan, heading.end()
        )
        plan = plan[: heading.start()] + plan[subtree.end() :]
    return plan


def _recorded_stages(store, stage_ids: set[int]):
    """Yield the last attempt of each stage that is still in the status store.

    A full store evicts skipped stages first, even recent ones. They ran no tasks, so they are
    safe to ignore.
    """
    for stage_id in stage_ids:
        try:
            yield store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if "No stage with id" not in str(error):
                raise


@contextmanager
def measured(spark: SparkSession):
    """Yield a dict that is populated on exit with the block's input rows and shuffle bytes."""
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = {}
    first_job_id = jvm_sc.dagScheduler().numTotalJobs()
    yield metrics
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, jvm_sc.dagScheduler().numTotalJobs())
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    stages = list(_recorded_stages(jvm_sc.statusStore(), stage_ids))
    metrics["rows_read"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled"] = sum(stage.shuffleWriteBytes() for stage in stages)
