"""Submit independent Spark jobs concurrently, so that short jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run the callables in a thread pool, wait for all of them, and raise the first error, if any.

    Each thread inherits the caller's job group, scheduler pool and `scratch_block` context.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(func)) for func in funcs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` concurrently to a small number of items, such as tables or exports."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
