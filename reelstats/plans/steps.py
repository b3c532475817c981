"""Intermediate report tables, for debugging unexpected results.

Each function runs an analysis over a data directory up to a single step. Steps are listed in
pipeline order: parsing, derived attributes, lookups, aggregation, selection and formatting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import UNKNOWN
from reelstats.functions.attributes import GENDERS
from reelstats.functions.dates import utc_year
from reelstats.functions.formatting import format_two_decimals
from reelstats.operators.dimensions import (
    get_current_users,
    get_movie_genres,
    join_catalogue_lines,
    join_and_explode_genres,
    get_user_occupations,
)
from reelstats.operators.lookups import (
    get_latest_per_key,
    lookup_or_default,
    salted_lookup,
)
from reelstats.operators.ordering import order_by_mean_desc, with_rank
from reelstats.operators.totals import (
    filter_valid_ratings,
    filter_by_min_count,
    collect_segment_maps,
    totals_by,
    with_mean,
)
from reelstats.plans import core, report_layouts
from reelstats.sources.delivery import MOVIES, RATINGS
from reelstats.sources.tables import read_table, read_tables


def movie_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie line into fields, exposing titles that were split on a comma."""
    return MOVIES.parse(read_table(spark, data_dir, "movie_lines")).drop("line")


def rating_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields of each rating line; missing or unparsable values become null."""
    return RATINGS.parse(read_table(spark, data_dir, "rating_lines")).drop(
        "line", "field_count"
    )


def all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and delivered ratings without deduplicating."""
    stored, lines = read_tables(spark, data_dir, "ratings", "rating_lines")
    delivered = RATINGS.accepted(lines).selectExpr(
        *stored.columns, "'delivered' AS origin"
    )
    return stored.selectExpr("*", "'stored' AS origin").unionByName(delivered)


def winning_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user, as used in lookups."""
    return get_latest_per_key(read_table(spark, data_dir, "users"), "user_id")


def user_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age band of each user."""
    return get_current_users(read_table(spark, data_dir, "users"), "age", "age_band")


def rating_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each rating's UTC year, or null if the yearly analysis cannot use its timestamp."""
    return read_table(spark, data_dir, "ratings").withColumn(
        "rating_year", utc_year("ts")
    )


def genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genres as a JSON array, making empty and padded names visible."""
    genres = get_movie_genres(read_table(spark, data_dir, "movies"))
    return genres.withColumn("genre_list", F.to_json("genre_list"))


def ratings_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid rating of a catalogued movie to that movie's genres."""
    ratings = filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    return salted_lookup(ratings, genre_lists(spark, data_dir), "movie_id")


def ratings_with_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's gender to each valid rating, defaulting to ``Unknown``."""
    ratings, users = read_tables(spark, data_dir, "ratings", "users")
    return lookup_or_default(
        filter_valid_ratings(ratings), get_current_users(users, "gender"), "user_id"
    )


def ratings_with_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's occupation to each valid rating, or ``Unknown`` if either lookup misses."""
    ratings, users, occupations = read_tables(
        spark, data_dir, "ratings", "users", "occupations"
    )
    return lookup_or_default(
        filter_valid_ratings(ratings),
        get_user_occupations(users, occupations),
        "user_id",
    )


def movie_gender_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rating with the grouping key of the gender analysis."""
    ratings = ratings_with_gender(spark, data_dir).select(
        "movie_id", "gender", "rating"
    )
    return ratings.filter(F.isnotnull("movie_id"))


def movie_gender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating sum and count per movie id and gender."""
    return totals_by(movie_gender_ratings(spark, data_dir), "movie_id", "gender")


def movie_gender_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON object per movie id that maps each gender to its rating mean and count."""
    return _gender_maps(spark, data_dir).withColumn("segments", F.to_json("segments"))


def unknown_gender_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``Unknown`` gender's mean and count per movie id, which the report omits."""
    unknown_stats = F.try_element_at("segments", F.lit(UNKNOWN))
    return _gender_maps(spark, data_dir).select(
        "movie_id",
        F.map_contains_key("segments", UNKNOWN).alias("has_unknown"),
        unknown_stats["avg_rating"].alias("avg_rating"),
        F.zeroifnull(unknown_stats["rating_count"]).alias("rating_count"),
    )


def movie_gender_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the F and M cells for every rated movie id, including ids not in the catalogue."""
    return core.movie_cells(
        *read_tables(spark, data_dir, "ratings", "users"), "gender", GENDERS
    )


def movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating sum and count per movie id."""
    return core.movie_totals(read_table(spark, data_dir, "ratings"))


def movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating mean and count per movie id."""
    return with_mean(movie_totals(spark, data_dir))


def titled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating sum and count for each catalogue line whose movie has ratings."""
    return join_catalogue_lines(
        movie_totals(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def genre_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating sum and count that each movie contributes to each of its genres."""
    genres = get_movie_genres(read_table(spark, data_dir, "movies"))
    return join_and_explode_genres(movie_totals(spark, data_dir), genres)


def qualified_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie ids that meet the minimum rating count for ranking."""
    return filter_by_min_count(movie_means(spark, data_dir))


def best_movie_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top qualified movie id. Unlike the report's top movie, it may be uncatalogued."""
    return (
        qualified_movies(spark, data_dir)
        .orderBy(order_by_mean_desc("movie_id"))
        .limit(1)
    )


def movies_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movie ids by descending mean rating."""
    return with_rank(
        movie_means(spark, data_dir), order_by_mean_desc("movie_id")
    ).orderBy("rank_no")


def movies_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rated catalogue lines in the sort order of the per-movie reports."""
    stats = core.movie_stats(*read_tables(spark, data_dir, "ratings", "movies"))
    return with_rank(stats, ["movie_id", "line_no"]).orderBy("rank_no")


def printed_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie id's mean rating, both raw and formatted to two decimals for reports."""
    return movie_means(spark, data_dir).withColumn(
        "printed", format_two_decimals("avg_rating")
    )


def gender_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the gender report line for each rated catalogue line."""
    stats = core.movie_gender_stats(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )
    return stats.select(
        "line_no", report_layouts.format_cells_line(GENDERS).alias("line")
    )


def best_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie report's footer: the top movie, or a message if none qualifies."""
    stats = core.movie_stats(*read_tables(spark, data_dir, "ratings", "movies"))
    return report_layouts.best_movie_lines(stats)


def _gender_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = with_mean(movie_gender_totals(spark, data_dir))
    return collect_segment_maps(stats, "movie_id", segment="gender")
