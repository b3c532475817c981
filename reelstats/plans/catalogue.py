"""Movie catalogue analyses by genre, release decade and title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.attributes import extract_release_decade, normalize_title
from reelstats.operators.dimensions import (
    get_current_movies,
    explode_genres,
    get_movie_genres,
)
from reelstats.operators.lookups import lookup
from reelstats.operators.totals import MIN_RATINGS, aggregate, roll_up, with_mean
from reelstats.plans.core import movie_totals


def movie_genre_bridge(movies: DataFrame) -> DataFrame:
    """Build the movie-genre bridge table, with each genre's position in the original list."""
    exploded = get_movie_genres(movies).selectExpr(
        "movie_id",
        "size(genre_list) AS genre_count",
        "posexplode(genre_list) AS (offset, genre)",
    )
    return exploded.selectExpr(
        "movie_id", "offset + 1 AS genre_no", "genre", "genre_count"
    )


def genre_catalogue_coverage(
    ratings: DataFrame, movies: DataFrame, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Count the movies per genre that are unrated, below ``min_count`` or qualified for ranking."""
    per_movie = get_movie_genres(movies, once=True).join(
        movie_totals(ratings), "movie_id", "left"
    )
    rating_count = F.col("rating_count")
    return aggregate(
        explode_genres(per_movie),
        "genre",
        movie_count=F.count("*"),
        unrated_movies=F.count_if(rating_count.isNull()),
        thin_movies=F.count_if(rating_count < min_count),
        qualified_movies=F.count_if(rating_count >= min_count),
    )


def genre_pair_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rated movie count, mean and rating count for each pair of co-occurring genres.

    Movies are pre-aggregated by genre set. Each set is then exploded once, regardless of its movie
    and rating counts, and only into pairs that appear in the result.
    """
    per_movie = movie_totals(ratings).join(
        get_movie_genres(movies, once=True), "movie_id"
    )
    sorted_genres = F.sort_array("genre_list").alias("names")
    genre_pairs = (
        roll_up(per_movie, sorted_genres, movie_count=F.count("*"))
        .selectExpr("*", "posexplode(names) AS (offset, genre_a)")
        .selectExpr("*", "explode(slice(names, offset + 2, size(names))) AS genre_b")
    )
    stats = with_mean(
        roll_up(genre_pairs, "genre_a", "genre_b", movie_count=F.sum("movie_count"))
    )
    return stats.select(
        "genre_a", "genre_b", "movie_count", "avg_rating", "rating_count"
    )


def release_decade_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rated movie count, mean and rating count per release decade parsed from the title."""
    per_movie = movie_totals(ratings).join(
        get_current_movies(movies, "title"), "movie_id"
    )
    stats = roll_up(
        per_movie,
        extract_release_decade("title").alias("decade"),
        movie_count=F.count("*"),
    )
    return with_mean(stats).select(
        "decade", "movie_count", "avg_rating", "rating_count"
    )


def shared_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find duplicate titles whose ratings are split across multiple movie ids.

    Title matching ignores case, quotes and spacing. Each row has the movie's own statistics and
    the combined statistics of all movies with that title.
    """
    titles = get_current_movies(movies, "title").withColumn(
        "title_key", normalize_title("title")
    )
    per_movie = titles.filter("title_key != ''").join(
        movie_totals(ratings), "movie_id", "left"
    )
    duplicates = roll_up(per_movie, "title_key", id_count=F.count("*")).filter(
        "id_count > 1"
    )
    combined = with_mean(duplicates).toDF(
        "title_key", "combined_avg", "combined_count", "id_count"
    )
    return (
        lookup(with_mean(per_movie), combined, "title_key")
        .fillna(0, ["rating_count", "combined_count"])
        .drop("title_key")
    )
