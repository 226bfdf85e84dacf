"""Submit independent Spark actions concurrently, so that small jobs can use cores left idle by large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently and return their results in input order.

    They inherit the caller's job group and scheduler pool. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(thread_name_prefix="ordermill") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
