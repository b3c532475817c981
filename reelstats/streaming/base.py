"""Shared streaming infrastructure: the file source, checkpointing and exactly-once sinks."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from reelstats.operators import spread
from reelstats.runtime import files
from reelstats.sources.commits import CommitTable
from reelstats.sources.tables import SCHEMAS

# Process a backlog in micro-batches of this size to limit reprocessing after a failure.
MAX_BATCH_BYTES = 256 * 2**30

# State grows unbounded without a watermark, so keep it on disk rather than on the heap, checkpoint
# only each micro-batch's changes, and skip row count tracking, which costs an extra lookup per row.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader limited to ``max_batch_bytes`` per trigger."""
    return spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)


def rating_stream(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream typed ratings from a directory of Parquet files, or from a single file."""
    if files.is_file(spark, path):
        # The file source only accepts a directory or a glob, so wrap the file name in a glob.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return (
        create_file_stream_reader(spark, max_batch_bytes)
        .schema(SCHEMAS["ratings"])
        .parquet(path)
    )


class StreamJob(ABC):
    """Base class for jobs that update result tables in ``folder`` exactly once across restarts."""

    # The static tables that the constructor takes after ``folder``.
    lookup_tables: ClassVar[tuple[str, ...]] = ()
    # Whether the aggregation is high-cardinality: about one group per rating in a micro-batch.
    has_many_groups: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def batch_bytes(self) -> int:
        """Return the target micro-batch size in bytes. A file is never split across batches.

        Each task holds its partition's groups in memory, so for high-cardinality aggregations the
        batch size scales with the number of parallel tasks.
        """
        if not self.has_many_groups:
            return MAX_BATCH_BYTES
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return spread.BYTES_PER_TASK * min(
            partitions, self.spark.sparkContext.defaultParallelism
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval``, or if unset, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._with_sink(self._transform(stream_df).writeStream)
            .option("checkpointLocation", files.join_path(self.folder, "checkpoint"))
            .trigger(**trigger)
        )
        with _use_state_store_defaults(stream_df.sparkSession):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch, even while the job is running."""

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Aggregations here emit only updated rows."""
        return stream_df

    @abstractmethod
    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""


class AppendStreamJob(StreamJob):
    """Streaming job that appends to the Parquet table ``<folder>/table`` via Spark's file sink."""

    schema: ClassVar[str]
    partition_by: ClassVar[tuple[str, ...]] = ()

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        path = files.join_path(self.folder, "table")
        return (
            writer.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", path)
        )

    def _written(self) -> DataFrame:
        path = files.join_path(self.folder, "table")
        if not files.exists(self.spark, path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)


class UpsertStreamJob(StreamJob):
    """Streaming job that upserts changed rows into commit tables.

    Spark may replay a micro-batch after a restart. To make replays idempotent, jobs commit under
    the batch id and read their own tables only as they were before that batch.
    """

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(self._apply)

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of the transformed stream."""

    def _table(self, name: str, schema: str, key: Sequence[str] = ()) -> CommitTable:
        return CommitTable(self.spark, files.join_path(self.folder, name), schema, key)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset state store configs while a starting query copies them."""
    with _QUERY_START_LOCK:
        missing = [
            name for name in _STATE_STORE_DEFAULTS if spark.conf.get(name, None) is None
        ]
        for name in missing:
            spark.conf.set(name, _STATE_STORE_DEFAULTS[name])
        try:
            yield
        finally:
            for name in missing:
                spark.conf.unset(name)
