"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently and return the results in input order.

    Every job runs even if another fails; the first error is raised afterwards. Jobs inherit the
    caller's job group and tags, so cancelling the caller also cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` concurrently via :func:`map_in_parallel` and return their results in order."""
    return map_in_parallel(spark, lambda job: job(), jobs)
