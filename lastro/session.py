"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Joins rely on adaptive query execution (AQE) to handle skewed keys, so use low thresholds and
# apply the optimization even if it adds a shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}

# A load runs many short queries, so sessions created here minimize per-query startup overhead.
DEFAULT_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.buffer.pageSize": "4m",
    # A small batch can span many table partitions, which a single task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for warehouse workloads. ``master`` defaults to spark-submit's.

    Jobs produce the same results on any other session and never modify its configuration.
    """
    builder = SparkSession.builder.appName("lastro")
    builder = builder.config(
        map={**SKEW_SETTINGS, **DEFAULT_SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently and return their results in order.

    A single job on a small table underutilizes the cluster. All jobs finish before the first
    failure is raised, so no writes are still in flight when the caller retries.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with side_jobs(spark, len(jobs)) as submit:
        futures = list(map(submit, jobs))
    return [future.result() for future in futures]


@contextmanager
def side_jobs(
    spark: SparkSession, at_once: int = 1
) -> Iterator[Callable[[Callable], Future]]:
    """Yield a function that submits background jobs, and wait for all of them on exit."""
    with ThreadPoolExecutor(at_once) as pool:
        yield lambda job: pool.submit(inheritable_thread_target(spark)(job))
