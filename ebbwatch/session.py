"""SparkSession setup for the CLI."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution handles skew that is too mild to need salting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("ebbwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' PYTHONPATH.

    This supports notebooks that have only extended their own `sys.path`. Remote workers still
    need the package installed or shipped with --py-files.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    python_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*python_paths, root]))
