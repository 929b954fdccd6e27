"""Run independent Spark jobs concurrently, so small jobs use capacity that large ones leave idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, submitting and returning results in input order.

    On failure, pending jobs are cancelled and running jobs are awaited, so nothing is still
    writing when the error reaches the caller.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        # Wrap each job separately: threads must not share one set of Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
