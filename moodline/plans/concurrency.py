"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from moodline.sources.sinks import write_parquet

MAX_CONCURRENT_JOBS = 6


def run_in_parallel(
    spark: SparkSession,
    jobs: Mapping[Hashable, Callable[[], Any]],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> dict[Hashable, Any]:
    """Run ``jobs`` in a thread pool and return their results under the same keys.

    Model fits and small writes are sequences of short Spark jobs that leave most cores idle. The
    threads inherit the caller's job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job))
            for key, job in jobs.items()
        }
        return {key: future.result() for key, future in futures.items()}


def write_all(dfs: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each DataFrame as Parquet to ``<folder>/<name>`` in parallel and read it back."""
    spark = next(iter(dfs.values())).sparkSession
    jobs = {
        name: partial(write_parquet, df, f"{folder}/{name}") for name, df in dfs.items()
    }
    return run_in_parallel(spark, jobs)
