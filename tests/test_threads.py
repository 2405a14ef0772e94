"""Tests for running steps concurrently."""

import threading
import time

import pytest

from graphkiln.threads import run_concurrently


def test_steps_run_concurrently_preserve_result_order_and_inherit_job_tags(spark):
    context = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def step(name):
        barrier.wait()
        return name, set(context.getJobTags())

    context.addJobTag("nightly")
    try:
        assert run_concurrently(spark, lambda: step("a"), lambda: step("b")) == [
            ("a", {"nightly"}),
            ("b", {"nightly"}),
        ]
    finally:
        context.removeJobTag("nightly")
    assert run_concurrently(spark) == []


def test_exception_is_raised_only_after_all_steps_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
