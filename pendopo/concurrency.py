"""Submit independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit(
    spark: SparkSession, pool: ThreadPoolExecutor, action: Callable, *args
) -> Future:
    """Submit an action to a thread pool with the caller's job group, tags and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(action), *args)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run all actions to completion, then return results in order or raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [submit(spark, pool, action) for action in actions]
    return [future.result() for future in futures]
