"""Partition-level overwrites for result tables partitioned by report date or run."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from ebbwatch.sources.files import Folder


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Iterable[date | str | int]
) -> DataFrame:
    """Overwrite the partitions in `values` with `df` and return the stored table.

    Other partitions are unchanged. Dynamic overwrite alone would leave stale data in a partition
    for which a rerun produces no rows, so such partitions are explicitly emptied. Raises ValueError
    if the directory contains anything other than such a table.
    """
    table_dir = Folder(df.sparkSession, path)
    table_dir.claim(f"partitions-by-{column}")
    partitions = {f"{column}={value}" for value in values}
    # File names are unique per write, so if an old file remains, its partition was not overwritten.
    sample_files = [
        file
        for partition in partitions.intersection(table_dir.find(f"{column}=*"))
        for file in table_dir.find(f"{partition}/part-*")[:1]
    ]
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)

    empty_partitions = [
        file.split("/")[0] for file in sample_files if table_dir.has(file)
    ]
    if not table_dir.find(f"{column}=*"):
        # Readers infer the schema from a data file, so even an empty table needs one.
        empty_partitions = sorted(partitions)[:1]
    for partition in empty_partitions:
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{partition}")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
