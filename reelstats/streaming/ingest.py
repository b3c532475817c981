"""Streaming ingestion and deduplication of ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.totals import aggregate, filter_valid_ratings
from reelstats.sources.delivery import RATINGS
from reelstats.streaming.base import (
    MAX_BATCH_BYTES,
    AppendStreamJob,
    create_file_stream_reader,
)
from reelstats.streaming.kernels import distinct_rows

_RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"


def rating_line_stream(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream ``shard, file, line`` rows from the rating text files under ``folder``, recursively.

    The shard is the number after the last ``ratings_`` in the file path, or null if there is none.
    """
    lines = create_file_stream_reader(spark, max_batch_bytes).text(
        folder, recursiveFileLookup=True
    )
    path = F.col("_metadata.file_path")
    digits = F.regexp_extract(F.substring_index(path, "ratings_", -1), r"\A-?[0-9]+", 0)
    shard = digits.try_cast("int")
    return lines.select(
        shard.alias("shard"), path.alias("file"), F.col("value").alias("line")
    )


class IngestRatings(AppendStreamJob):
    """Appends well-formed lines to `ratings` and malformed lines to `quarantine`.

    Both are partitions of the same table, so each micro-batch is committed to them atomically.
    """

    schema = (
        f"{_RATING_SCHEMA}, shard int, file string, line string, reason string, bad_field string,"
        " outcome string"
    )
    partition_by = ("outcome",)

    def ratings(self) -> DataFrame:
        """Return the ratings accepted so far, with the schema of the stored ratings table."""
        return (
            self._written()
            .filter("outcome = 'accepted'")
            .select(*RATINGS.fields, "shard")
        )

    def quarantine(self) -> DataFrame:
        """Return the lines rejected so far, with their source files and rejection reasons."""
        rejected = self._written().filter("outcome = 'rejected'")
        return rejected.select("shard", "file", "line", "reason", "bad_field")

    def result(self) -> DataFrame:
        """Return per-shard line counts by outcome, and the accepted ratings' mean and time span."""
        return aggregate(
            self._written(),
            "shard",
            accepted_count=F.count("rating"),
            rejected_count=F.count("reason"),
            avg_rating=F.avg("rating"),
            min_ts=F.min("ts"),
            max_ts=F.max("ts"),
        )

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        is_valid = RATINGS.is_well_formed()
        error_cols = {"file": F.col("file"), "line": F.col("line"), **RATINGS.faults()}
        return RATINGS.parse(stream_df).select(
            *(F.when(is_valid, F.col(name)).alias(name) for name in RATINGS.fields),
            "shard",
            *(F.when(~is_valid, col).alias(name) for name, col in error_cols.items()),
            F.when(is_valid, "accepted").otherwise("rejected").alias("outcome"),
        )


class DistinctRatings(AppendStreamJob):
    """Deduplicates ratings, no matter how late a duplicate arrives."""

    schema = _RATING_SCHEMA

    def result(self) -> DataFrame:
        """Return all distinct ratings written so far."""
        return self._written()

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_ratings(stream_df, *RATINGS.fields, dated=True).select(
            *RATINGS.fields
        )
        # Adding zero normalizes -0.0 to 0.0; the state store would treat them as different keys.
        valid_df = valid_df.withColumn("rating", F.col("rating") + 0.0)
        # All duplicates of a rating shuffle to one task, so deduplicate map-side to limit skew.
        return valid_df.mapInArrow(distinct_rows, self.schema).dropDuplicates()
