"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings are for performance and housekeeping only; they don't affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batch jobs run many similar steps and streams repeat the same ones, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # List a table's monthly partitions on the driver rather than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    name: str = "duebook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Master, memory and partitions are left to the deployment."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Concurrently run tasks that submit Spark jobs, so that writing a small table doesn't leave executors idle.

    Waits for all of them and then raises the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
