import time
from threading import Barrier

import pytest

from ebbwatch.jobs.together import run_concurrently


def test_steps_run_concurrently_and_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def get_pool(name):
        barrier.wait()
        return name, sc.getLocalProperty("spark.scheduler.pool")

    sc.setLocalProperty("spark.scheduler.pool", "reports")
    try:
        results = run_concurrently(
            spark, lambda: get_pool("first"), lambda: get_pool("second")
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert results == [("first", "reports"), ("second", "reports")]


def test_local_properties_are_isolated_between_steps(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def set_description(name):
        sc.setJobDescription(name)
        barrier.wait()
        return sc.getLocalProperty("spark.job.description")

    assert run_concurrently(
        spark, lambda: set_description("a"), lambda: set_description("b")
    ) == ["a", "b"]


def test_error_propagates_after_running_steps_finish(spark):
    written = []

    def write_slowly():
        time.sleep(0.2)
        written.append(spark.range(3).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, write_slowly)
    assert written == [3]
