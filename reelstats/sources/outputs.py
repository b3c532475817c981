"""Writers for job outputs that are overwritten on each run.

An output is always a named subdirectory of the caller's output directory, never that directory
itself, and it is overwritten only if it contains nothing but Spark output files.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from reelstats.runtime import files

QUARANTINE = "quarantine"

# Part files, markers, checksums and ``column=value`` partitions.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|_.*|\..*\.crc|\.spark-staging-.*|\w+=.*")


def write_table(
    rows: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    spark = rows.sparkSession
    path = _require_overwritable_path(spark, output_dir, name)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def write_quarantine(rejected: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write rejected lines to the table ``quarantine/<name>``."""
    return write_table(rejected, files.join_path(output_dir, QUARANTINE), name)


def write_text(lines: DataFrame, output_dir: str, name: str) -> str:
    """Write sorted lines as UTF-8 part files, ordered by file name, and return the directory."""
    path = _require_overwritable_path(lines.sparkSession, output_dir, name)
    lines.write.mode("overwrite").text(path)
    return path


def _require_overwritable_path(spark: SparkSession, output_dir: str, name: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(f"{name!r} is not a plain folder name")
    path = files.join_path(output_dir, name)
    for entry in files.list_names(spark, path):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(entry):
            raise FileExistsError(
                f"will not replace {path}: {entry} is not a job's output"
            )
    return path
