"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_THREADS = 8


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _DEFAULT_THREADS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Spark jobs started by ``func`` inherit the caller's job group.
    """
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each call separately so that threads don't share Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
