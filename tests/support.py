"""Helpers to build small data folders and to compare results."""

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelstats.definitions import with_shared_views
from reelstats.sources.tables import SCHEMAS, file_name

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.utf8(),
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """An Arrow table from tuples and a schema such as ``"id bigint, name string"``."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from tuples. ``schema`` is a table name or a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def make_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a ratings DataFrame from ``(user_id, movie_id[, rating[, ts[, shard]]])`` tuples."""
    defaults = (None, None, 4.0, 1_600_000_000, 1)
    return make_df(spark, [(*row, *defaults[len(row) :]) for row in rows], "ratings")


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all tables of a data folder, leaving those missing from ``tables`` empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(table, []), schema), folder / file_name(table)
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run self-contained SQL on a data folder in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            # Use a table, not a view: Parquet statistics ignore NaN, which breaks filter pushdown.
            conn.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{file_name(table)}'"
            )
        result = conn.sql(statement)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement that may reference the shared views and return its rows."""
    return run_sql(data_dir, with_shared_views(statement))[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert all(matches), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame has the column names and rows of a self-contained SQL statement."""
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_same_rows(df, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. The plan is final once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle in the plan, excluding cached subplans."""
    partitionings, cache_depth = [], math.inf
    for line in get_executed_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth <= cache_depth:
            cache_depth = depth if "InMemoryTableScan" in line else math.inf
            partitionings += re.findall(r"\bExchange (.*), \[plan_id", line)
    return partitionings


@contextmanager
def records_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of task metrics for the ``with`` block, populated when the block exits.

    ``read``, ``wrote`` and ``shuffled`` are the input, output and shuffle write record counts.
    ``widest`` is the maximum number of tasks in a stage, and ``bytes`` the total shuffle size.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        event_log = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        event_log.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(event_log)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(event_log)
            event_log.stop()
        events = list(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )
        stages = filter(None, (event.get("Stage Info") for event in events))
        metrics["widest"] = max(
            (stage["Number of Tasks"] for stage in stages), default=0
        )
        for task in filter(None, (event.get("Task Metrics") for event in events)):
            metrics["read"] += task["Input Metrics"]["Records Read"]
            metrics["wrote"] += task["Output Metrics"]["Records Written"]
            metrics["shuffled"] += task["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["bytes"] += task["Shuffle Write Metrics"]["Shuffle Bytes Written"]


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: Sequence) -> list[str]:
    """Sort by non-float values first, so rounding errors cannot reorder rows differing in them."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact + [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b and isinstance(a, float) == isinstance(b, float)
