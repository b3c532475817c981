"""Entry points that run a streaming job until it has processed all ratings in a data folder.

A later call with the same ``output_dir`` resumes the job and reads only new rating files.
If ``output_dir`` is omitted, the job writes to a scratch directory scoped to the session.
"""

from pyspark.sql import DataFrame, SparkSession

from reelstats.runtime import files
from reelstats.runtime.scratch import create_scratch_dir
from reelstats.sources.tables import file_name, read_tables
from reelstats.streaming.base import StreamJob, rating_stream
from reelstats.streaming.ingest import DistinctRatings
from reelstats.streaming.segments import AudienceYearlyStats, GenreDailyStats
from reelstats.streaming.sessions import RatingSessions


def stream_genre_daily_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute the mean rating and count per genre and day."""
    return _run_stream_job(GenreDailyStats, spark, data_dir, output_dir)


def stream_audience_yearly_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute the mean rating and count per year, occupation and age band."""
    return _run_stream_job(AudienceYearlyStats, spark, data_dir, output_dir)


def stream_distinct_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream of incoming ratings."""
    return _run_stream_job(DistinctRatings, spark, data_dir, output_dir)


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's ratings, splitting on gaps longer than 30 minutes."""
    return _run_stream_job(RatingSessions, spark, data_dir, output_dir)


def _run_stream_job(
    kind: type[StreamJob], spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    lookup_dfs = read_tables(spark, data_dir, *kind.lookup_tables)
    job = kind(spark, output_dir or create_scratch_dir(spark, "stream"), *lookup_dfs)
    ratings_path = files.join_path(data_dir, file_name("ratings"))
    return job.catch_up(rating_stream(spark, ratings_path, job.batch_bytes()))
