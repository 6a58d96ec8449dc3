"""Concurrent execution of independent Spark actions."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 4
# Target number of runnable tasks per core, high enough that cores are rarely idle.
_TASKS_PER_CORE = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    n_tasks: int = 1,
) -> list[Result]:
    """Apply `action` to each item in a bounded thread pool and return the results in input order.

    Iterative fitting leaves the cluster idle between iterations, so concurrent actions improve
    utilization. Concurrency is reduced when each action has enough tasks (`n_tasks`) that running
    more would only add memory pressure. Threads inherit the caller's job group and scheduler pool.
    """
    n_threads = math.ceil(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism / n_tasks
    )
    with ThreadPoolExecutor(min(n_threads, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
