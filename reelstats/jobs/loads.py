"""Load delivered lines into typed tables.

Every line is either accepted or quarantined, and a rerun overwrites both outputs. The tables use
the same names and columns as stored tables, so the output folder can serve as a data folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.attributes import split_genres
from reelstats.operators.dimensions import (
    get_current_movies,
    get_current_users,
    with_occupation,
)
from reelstats.operators.lookups import lookup
from reelstats.sources.delivery import MOVIES, OCCUPATIONS, RATINGS, USERS, LineFormat
from reelstats.sources.outputs import write_quarantine, write_table
from reelstats.sources.tables import file_name


def load_ratings(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return well-formed ratings from all shards, including duplicates and outliers."""
    return _publish(RATINGS, lines, RATINGS.accepted(lines), output_dir)


def load_movies(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return movies with ``genre_list``. ``is_current`` flags each id's last line."""
    accepted = MOVIES.accepted(lines).select("line_no", *MOVIES.fields)
    last_lines = get_current_movies(accepted, "line_no").withColumnRenamed(
        "line_no", "last_line_no"
    )
    catalogue = lookup(accepted, last_lines, "movie_id").select(
        *accepted.columns,
        split_genres("genres").alias("genre_list"),
        F.size(split_genres("genres")).alias("genre_count"),
        (F.col("line_no") == F.col("last_line_no")).alias("is_current"),
    )
    return _publish(MOVIES, lines, catalogue, output_dir)


def load_occupations(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the occupation lookup table, including duplicate ids."""
    occupations = OCCUPATIONS.accepted(lines).select("line_no", *OCCUPATIONS.fields)
    return _publish(OCCUPATIONS, lines, occupations, output_dir)


def load_users(
    user_lines: DataFrame, occupation_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Load occupations, then write and return one row per user with age band and occupation."""
    occupations = load_occupations(occupation_lines, output_dir)
    attributes = ["gender", "age", "age_band", "occupation_id"]
    latest_users = get_current_users(
        USERS.accepted(user_lines), "line_no", *attributes, "zip_code"
    )
    users = with_occupation(latest_users, occupations).select(
        "line_no", "user_id", *attributes, "occupation", "zip_code"
    )
    return _publish(USERS, user_lines, users, output_dir)


def _publish(
    line_format: LineFormat, lines: DataFrame, output_df: DataFrame, output_dir: str
) -> DataFrame:
    write_quarantine(line_format.rejected(lines), output_dir, line_format.source)
    return write_table(output_df, output_dir, file_name(line_format.table))
