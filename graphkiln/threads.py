"""Run independent Spark jobs concurrently so that a small job does not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_STEPS = 32

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps concurrently and return their results in argument order.

    Their Spark jobs inherit the caller's job group and tags, so they can be cancelled. No step is left running: if any
    fail, the first exception in argument order is raised after all have finished.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
