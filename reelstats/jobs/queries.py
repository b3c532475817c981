"""Entry points that run the batch jobs on a data folder. Each returns the data it wrote.

Outputs go to ``output_dir``, which defaults to a session-scoped scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.jobs import loads, marts
from reelstats.jobs.erasure import ErasableStore
from reelstats.jobs.merges import (
    MovieCatalogue,
    MovieTotals,
    RatingHistory,
    Store,
    UserHistory,
)
from reelstats.plans import core, report_layouts
from reelstats.runtime.scratch import create_scratch_dir
from reelstats.sources.outputs import write_text
from reelstats.sources.tables import read_table, read_tables
from reelstats.sources.text import read_lines


def load_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both rating files into one typed table, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "rating_lines")
    return loads.load_ratings(lines, output_dir or create_scratch_dir(spark, "load"))


def load_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the movie file into a typed catalogue, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "movie_lines")
    return loads.load_movies(
        lines, output_dir or create_scratch_dir(spark, "load")
    ).drop("genre_list")


def load_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the user and occupation files into one lookup table, quarantining malformed lines."""
    lines = read_tables(spark, data_dir, "user_lines", "occupation_lines")
    return loads.load_users(
        *lines, output_dir or create_scratch_dir(spark, "load")
    ).drop("line_no")


def load_occupations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the occupation file into a typed lookup table, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "occupation_lines")
    return loads.load_occupations(
        lines, output_dir or create_scratch_dir(spark, "load")
    )


def upsert_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered movies into the stored catalogue."""
    return _merge_into_store(MovieCatalogue, spark, data_dir, output_dir)


def merge_user_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered users into the user history, keeping previous versions (SCD Type 2)."""
    return _merge_into_store(UserHistory, spark, data_dir, output_dir)


def append_new_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append and return the delivered ratings that are not already in the history."""
    return _merge_into_store(RatingHistory, spark, data_dir, output_dir).filter(
        F.isnotnull("line_no")
    )


def incremental_movie_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the historical per-movie totals with each delivered rating file."""
    return _merge_into_store(MovieTotals, spark, data_dir, output_dir)


def erase_departed_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase stored users who are missing from the delivery, and recompute the totals."""
    store = ErasableStore(spark, output_dir or create_scratch_dir(spark, "store"))
    store.seed(*read_tables(spark, data_dir, "users", "ratings"))
    store.erase_departed(read_table(spark, data_dir, "user_lines"))
    return store.movie_figures()


def enriched_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table of ratings with movie, user and year attributes."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "users", "occupations")
    return marts.write_enriched_ratings(
        *tables, output_dir or create_scratch_dir(spark, "mart")
    )


def movie_segment_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each movie's audience breakdown as maps, and return it with one row per segment."""
    tables = read_tables(spark, data_dir, "ratings", "users", "occupations")
    maps = marts.write_segment_maps(
        *tables, output_dir or create_scratch_dir(spark, "mart")
    )
    exploded = maps.select("*", F.explode("segments").alias("segment", "figures"))
    return exploded.select("movie_id", "dimension", "segment", "figures.*")


def stored_movie_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the movie report from the stored tables rather than from a delivery."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    lines = report_layouts.movie_report(core.movie_totals(ratings), movies)
    report_dir = write_text(
        lines, output_dir or create_scratch_dir(spark, "report"), "stored_movie_report"
    )
    return read_lines(spark, [report_dir]).selectExpr("line_no AS row_no", "line")


def _merge_into_store(
    kind: type[Store], spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    store = kind(spark, output_dir or create_scratch_dir(spark, "store"))
    store.seed(read_table(spark, data_dir, kind.line_format.table))
    store.merge(read_table(spark, data_dir, kind.line_format.source))
    return store.read()
