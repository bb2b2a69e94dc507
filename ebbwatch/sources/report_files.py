"""Read and write reports as text files, partitioned by run minute and then by report keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from ebbwatch.sources.files import Folder
from ebbwatch.sources.schemas import Schema, to_ddl

# File name for saved reports and attachments, formatted with the run stamp.
FILE_NAME_TEMPLATE = "churn_report_%s.txt"


def save_reports(
    reports: DataFrame, folder: str, run_stamps: Sequence[str], by: Sequence[str] = ()
) -> None:
    """Write each `report` as a UTF-8 file with a single trailing newline.

    Fully overwrites the partitions in `run_stamps`, including `by` groups that no longer have a
    report. Other partitions are unchanged. If `by` is empty, every run stamp must have a report.
    """
    output_folder = Folder(reports.sparkSession, folder)
    output_folder.claim("-by-".join(["report-files", *by]))
    if by:
        for run_stamp in run_stamps:
            run_reports = reports.filter(col("run_stamp") == run_stamp).select(
                *by, "report"
            )
            _write(run_reports, f"{folder}/run_stamp={run_stamp}", by, "static")
    else:
        _write(reports.select("run_stamp", "report"), folder, ["run_stamp"], "dynamic")

    # Spark generates the file names. Each partition has one report, so one part file to rename.
    for run_stamp in run_stamps:
        for part_file in output_folder.find(
            f"run_stamp={run_stamp}/{'*/' * len(by)}part-*"
        ):
            output_folder.rename(
                part_file,
                f"{part_file.rpartition('/')[0]}/{FILE_NAME_TEMPLATE % run_stamp}",
            )


def read_reports(
    spark: SparkSession, folder: str, by: Schema | None = None
) -> DataFrame:
    """Read saved reports, stripping the trailing newline. `by` maps report keys to SQL types."""
    partition_schema = {"run_stamp": "string", **(by or {})}
    if not Folder(spark, folder).find(
        f"{'*/' * len(partition_schema)}{FILE_NAME_TEMPLATE % '*'}"
    ):
        return spark.createDataFrame(
            [], to_ddl({**partition_schema, "file_name": "string", "report": "string"})
        )
    reader = spark.read.schema(to_ddl({"value": "string", **partition_schema}))
    return reader.text(
        folder, wholetext=True, pathGlobFilter=FILE_NAME_TEMPLATE % "*"
    ).select(
        *partition_schema,
        col("_metadata.file_name"),
        regexp_replace("value", r"\n\z", "").alias("report"),
    )


def _write(
    df: DataFrame, path: str, partition_columns: Sequence[str], overwrite_mode: str
) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_columns).text(path, compression="none")
