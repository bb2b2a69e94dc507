"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.plans import (
    customers,
    estimates,
    history,
    reports,
    segments,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Plan]:
    """Return all public plans with the signature `(spark, folder)`, keyed by name."""
    return {
        name: plan
        for module in (
            customers,
            segments,
            history,
            reports,
            upkeep,
            streams,
            estimates,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(plan).parameters) == ["spark", "folder"]
    }
