"""Choose partition counts based on input size."""

import math

from pyspark.sql import DataFrame

# Measured as compressed Parquet; roughly half a million ratings.
BYTES_PER_TASK = 4 * 2**20
_BYTES_PER_ROW = 8


def spread(rows: DataFrame, *keys: str, fan_out: float = 1) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the size of the scanned files.

    Use this before an aggregation that has nearly as many groups as rows. Otherwise Spark's partial
    aggregation holds every group of a file split in memory while combining few rows. All rows of a
    key stream through one task. ``fan_out`` is the approximate number of groups per input row.
    """
    num_tasks = math.ceil(fan_out * _scanned_bytes(rows) / BYTES_PER_TASK)
    if num_tasks <= 1:
        return rows
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def estimate_join_tasks(rows: DataFrame) -> int | None:
    """Estimate the task count that keeps a join's sorts small, or None if one per core suffices."""
    num_tasks = math.ceil(_scanned_bytes(rows) / BYTES_PER_TASK)
    return (
        num_tasks
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def estimate_row_count(rows: DataFrame) -> int:
    """Estimate the row count from file sizes, assuming narrow rows. Does not run a Spark job."""
    return _scanned_bytes(rows) // _BYTES_PER_ROW


def _scanned_bytes(rows: DataFrame) -> int:
    """Return the size of the largest source table. Spark's post-join estimates are far too high."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    tables = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return max((table.sizeInBytes() for table in tables), default=0)
