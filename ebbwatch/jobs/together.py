"""Submit independent job steps to Spark concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Step = Callable[[], Any]


def run_concurrently(spark: SparkSession, *steps: Step) -> list[Any]:
    """Run the steps in parallel threads so that small steps do not leave the cluster idle.

    Returns their results in order. Exceptions are raised only after all steps have finished, so no
    writes are still in flight when the job is restarted.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(_with_caller_context(spark, step)) for step in steps]
    return [future.result() for future in futures]


def _with_caller_context(spark: SparkSession, step: Step) -> Step:
    """Wrap `step` to run with its own copy of the caller's job group, tags and scheduler pool."""
    decorator = inheritable_thread_target(spark)
    # There is nothing to inherit when pinned thread mode is disabled.
    return decorator(step) if callable(decorator) else step
