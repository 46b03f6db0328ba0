"""SQL execution against published tables, with a timeout."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from doclake.storage.scratch import checkpoint

SQL_TIMEOUT_SECONDS = 300.0

Result = TypeVar("Result")


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] | None = None,
    timeout: float = SQL_TIMEOUT_SECONDS,
) -> DataFrame:
    """Eagerly execute a statement with ``:name`` or ``?`` parameters and return its result.

    Errors and timeouts are raised here, not when the result is read. The result is checkpointed to
    shared storage, so it can be of any size.
    """
    return within(spark, timeout, lambda: checkpoint(spark.sql(statement, parameters)))


def within(spark: SparkSession, seconds: float, func: Callable[[], Result]) -> Result:
    """Return ``func()``, or cancel its Spark jobs and raise :class:`TimeoutError` on timeout."""
    sc = spark.sparkContext
    job_group = f"doclake-{uuid.uuid4().hex}"
    future: Future[Result] = Future()

    def run() -> None:
        try:
            sc.setJobGroup(
                job_group, "statement with a time limit", interruptOnCancel=True
            )
            future.set_result(func())
        except Exception as error:
            future.set_exception(error)

    worker = threading.Thread(target=inheritable_thread_target(spark)(run), daemon=True)
    worker.start()
    worker.join(seconds)
    if not future.done():
        # A statement can span several jobs, and only the JVM API also cancels unsubmitted ones.
        sc._jsc.sc().cancelJobGroupAndFutureJobs(job_group)
        raise TimeoutError(f"no result after {seconds:g} seconds")
    return future.result()
