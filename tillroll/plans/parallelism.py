"""Helpers for task parallelism and concurrent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive work, with an explicit count so AQE cannot coalesce by size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Cache the result of ``compute`` on first use; concurrent callers block until it is ready."""
    lock, cached_compute = Lock(), cache(compute)

    def wrapper() -> Result:
        with lock:
            return cached_compute()

    return wrapper
