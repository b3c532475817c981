"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table survives the loss of any executor and cuts the lineage behind it. It also tells
Spark its true size, so a later join broadcasts it only if it really is small.
"""

import re
import tempfile
import time
import uuid
from collections.abc import Callable, Mapping
from contextvars import ContextVar
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from reelstats.runtime import files

TableWithMetrics = tuple[DataFrame, dict[str, Any]]
Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

# Writer options for large tables of ids, timestamps and line numbers (delta-encoded in Parquet v2).
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": "8192",
}

# Writes that take longer than this leave enough shuffle files to justify a garbage collection.
_LONG_WRITE_SECONDS = 10

# Directories of the scratch tables written by the innermost active `frees_scratch` job.
_job_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("job_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named scratch directory that is deleted when the application exits."""
    path = files.join_path(
        get_checkpoint_dir(spark), f"reelstats-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table with the given writer ``options`` and read it back."""
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    path = files.join_path(create_table_dir(rows.sparkSession, label), "rows")
    return _write(rows, path, {}, partition_by, options)[0]


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> TableWithMetrics:
    """Like `materialize`, but also return the named ``metrics`` aggregated over the whole table."""
    return _write(
        rows,
        files.join_path(create_table_dir(rows.sparkSession, label), "rows"),
        metrics,
    )


def create_table_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that `frees_scratch` deletes unless the job's result reads it."""
    table_dir = create_scratch_dir(spark, label)
    _job_tables.get([]).append((spark, table_dir))
    return table_dir


def frees_scratch(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate ``job`` to delete its scratch tables on exit, except those that its result reads.

    The result must be a DataFrame, a tuple containing DataFrames, or a value that contains none.
    Ownership of the retained tables passes to the calling job.
    """

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        parent_tables = _job_tables.get([])
        tables = []
        result = None
        token = _job_tables.set(tables)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _job_tables.reset(token)
            referenced_paths = _get_input_paths(result) if tables else ""
            for spark, table_dir in tables:
                fs, hadoop_path = files.resolve_hadoop_path(spark, table_dir)
                if hadoop_path.getName() in referenced_paths:
                    parent_tables.append((spark, table_dir))
                else:
                    fs.delete(hadoop_path, True)

    return wrapper


class IterationState:
    """Materialized state of an iterative algorithm. Only the last two iterations are retained."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = create_table_dir(spark, label)
        self._written: list[str] = []

    def save(self, rows: DataFrame, /, **metrics: Column) -> TableWithMetrics:
        """Write this iteration's table and return it with the metrics that control the loop."""
        path = files.join_path(self._folder, f"pass-{len(self._written)}")
        saved = _write(rows, path, metrics)
        self._written.append(path)
        if len(self._written) > 2:
            fs, stale_path = files.resolve_hadoop_path(
                rows.sparkSession, self._written[-3]
            )
            fs.delete(stale_path, True)
        return saved


def _write(
    rows: DataFrame,
    path: str,
    metrics: dict[str, Column],
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> TableWithMetrics:
    start_time = time.monotonic()
    rows.write.options(**options or {}).parquet(path, partitionBy=partition_by)
    if time.monotonic() - start_time > _LONG_WRITE_SECONDS:
        # Spark deletes shuffle files only after their plan is GC'd, which can take 30 minutes.
        rows.sparkSession._jvm.System.gc()
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    if not metrics:
        return table, {}
    # An Observation would avoid this scan of a few columns, but in Spark 4.1 it leaves the session
    # unserializable, which breaks every MLlib model that keeps a training summary.
    metrics_df = table.agg(*(expr.alias(name) for name, expr in metrics.items()))
    return table, metrics_df.first().asDict()


def _get_input_paths(result: object) -> str:
    """Return the root paths scanned by the DataFrames in ``result`` as a single string."""
    if isinstance(result, tuple):
        return " ".join(map(_get_input_paths, result))
    if not isinstance(result, DataFrame):
        return ""
    leaves = result._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    )
    return " ".join(
        relation.location().rootPaths().toString()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )
