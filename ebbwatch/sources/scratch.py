"""Materialize intermediate tables in scratch storage shared across the cluster."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in spark.checkpoint.dir. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ebbwatch-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the scratch root, to be deleted when the application exits."""
    path = f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    folder.file_system.mkdirs(folder.hadoop_path)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return path


class Scratch:
    """Temporary folder for intermediate tables, deleted on context or application exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = create_scratch_folder(spark, "scratch")
        self._folder = Folder(spark, self._path)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, so it is computed only once.

        Unlike caching, this survives executor loss and truncates the lineage. The result also has
        a known size, so Spark broadcasts it only if it is small and shuffles it otherwise.
        """
        path = f"{self._path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.file_system.delete(self._folder.hadoop_path, True)
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table that is retained until the application exits."""
    return Scratch(df.sparkSession).materialize(df)
