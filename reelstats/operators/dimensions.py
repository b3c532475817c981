"""Movie and user dimension tables, deduplicated by keeping the last source line for each id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import UNKNOWN
from reelstats.functions.attributes import age_band, split_genres
from reelstats.operators.lookups import get_latest_per_key, lookup, lookup_or_default

AUDIENCE_DIMENSIONS = ("gender", "age_band", "occupation")


def get_current_movies(movies: DataFrame, *columns: str) -> DataFrame:
    """Return ``movie_id`` and ``columns`` from each movie's latest record."""
    return get_latest_per_key(movies, "movie_id").select("movie_id", *columns)


def get_current_users(users: DataFrame, *columns: str) -> DataFrame:
    """Return each user's ``user_id`` and latest ``columns``, deriving ``age_band`` if requested."""
    latest = get_latest_per_key(users, "user_id")
    if "age_band" in columns:
        latest = latest.withColumn("age_band", age_band("age"))
    return latest.select("user_id", *columns)


def with_occupation(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Add the ``occupation`` name for ``occupation_id``, defaulting to ``Unknown``."""
    occupation_names = get_latest_per_key(occupations, "occupation_id").select(
        "occupation_id", "occupation"
    )
    return lookup_or_default(users, occupation_names, "occupation_id")


def get_user_occupations(
    users: DataFrame, occupations: DataFrame, *columns: str
) -> DataFrame:
    """Return ``user_id``, ``columns`` and the ``occupation`` name for each user."""
    current_users = get_current_users(users, *columns, "occupation_id")
    return with_occupation(current_users, occupations).drop("occupation_id")


def get_user_segments(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Return each user's ``gender, age_band, occupation``, filling nulls with ``Unknown``."""
    return get_user_occupations(users, occupations, "gender", "age_band").fillna(
        UNKNOWN
    )


def get_movie_genres(movies: DataFrame, *columns: str, once: bool = False) -> DataFrame:
    """Return each movie's ``genre_list``, deduplicating its genres if ``once`` is set."""
    genres = (
        F.array_distinct(split_genres("genres")) if once else split_genres("genres")
    )
    current_movies = get_current_movies(movies, *columns, "genres")
    return current_movies.select("movie_id", *columns, genres.alias("genre_list"))


def join_and_explode_genres(df: DataFrame, genres: DataFrame) -> DataFrame:
    """Join to `get_movie_genres` output and explode by ``genre``, dropping unmatched movies."""
    return explode_genres(lookup(df, genres, "movie_id"))


def explode_genres(df: DataFrame) -> DataFrame:
    """Replace ``genre_list`` with one row per ``genre``."""
    return df.withColumn("genre", F.explode("genre_list")).drop("genre_list")


def with_user_labels(user_metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join user attributes to metrics with a few rows per user, defaulting to ``Unknown``."""
    return user_metrics.join(labels, "user_id", "left").fillna(UNKNOWN)


def join_catalogue_lines(movie_metrics: DataFrame, movies: DataFrame) -> DataFrame:
    """Prepend ``line_no, movie_id, title`` to movie metrics, one row per matching catalogue line."""
    return lookup(
        movies.select("line_no", "movie_id", "title"), movie_metrics, "movie_id"
    )
