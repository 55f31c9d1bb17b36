"""Helpers for running independent Spark jobs concurrently to improve cluster utilization."""

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 5


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, func: Callable, *args
) -> Future:
    """Run ``func(*args)`` in ``pool`` with the caller's job group and scratch folder."""
    return pool.submit(
        contextvars.copy_context().run, inheritable_thread_target(spark)(func), *args
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable,
    inputs: Iterable,
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Return ``[func(x) for x in inputs]``, running up to ``max_workers`` calls concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [submit(pool, spark, func, item) for item in inputs]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> tuple:
    """Run independent ``steps`` concurrently and return their results in input order."""
    return tuple(map_concurrently(spark, lambda step: step(), steps))
