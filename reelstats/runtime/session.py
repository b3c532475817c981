"""Spark session setup for the CLI, and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and concurrent reports need more codegen cache entries than the default 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def start_session(app_name: str) -> SparkSession:
    """Get or create the session. Master, memory and partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for all items concurrently, so straggler tasks don't leave the cluster idle.

    The threads inherit the caller's job group, so cancelling it cancels them too. A failure is
    raised only after the other jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
