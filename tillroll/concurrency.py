"""Run independent Spark actions concurrently, so that small jobs do not queue behind large ones."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 16


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _MAX_THREADS,
) -> list[Result]:
    """Run ``action`` on every item using up to ``max_workers`` threads, and return the results in input order.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    They also inherit its context variables, so their temporary data is cleaned up with the caller's.
    All actions finish before the first exception is re-raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
