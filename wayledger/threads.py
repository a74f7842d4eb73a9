"""Concurrent execution of independent Spark jobs, so small ones don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# Each table being processed holds query plans, buffers and threads in the driver process.
MAX_CONCURRENT_TABLES = 4


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Collection[Item],
    max_workers: int | None = None,
) -> dict[Item, Result]:
    """Apply `func` to the items concurrently, in threads that inherit the caller's job group.

    `max_workers` limits the concurrency; the remaining items are queued in order.
    If any call fails, the first exception in item order is raised once all calls have finished.
    """
    with ThreadPoolExecutor(max_workers or max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


class ComputeOnceCache(Generic[Result]):
    """A thread-safe cache. The first caller for a key computes its value while the others wait."""

    def __init__(self) -> None:
        self._outcomes: dict[Hashable, Future[Result]] = {}

    def get(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the result for `key`, or re-raise the exception from computing it."""
        new_future: Future[Result] = Future()
        cached_future = self._outcomes.setdefault(key, new_future)
        if cached_future is new_future:
            try:
                new_future.set_result(compute())
            except BaseException as exc:
                new_future.set_exception(exc)
        return cached_future.result()
