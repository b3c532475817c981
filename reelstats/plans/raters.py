"""User-level analyses: latest ratings, profiles, cohort retention and re-rating transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.dates import SECONDS_PER_DAY, epoch_day, utc_year
from reelstats.operators.dimensions import explode_genres, get_movie_genres
from reelstats.operators.lookups import lookup, salted_lookup
from reelstats.operators.spread import spread
from reelstats.operators.totals import (
    USER_MOVIE_KEY,
    aggregate,
    filter_valid_ratings,
    roll_up,
    totals_by,
    with_mean,
)
from reelstats.runtime.scratch import materialize


def recency_key() -> Column:
    """Return the sort key for a user's ratings of a movie: ``ts`` (nulls first), then rating."""
    return F.struct("ts", "rating")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating and the number of ratings for each user-movie pair."""
    return aggregate(
        filter_valid_ratings(ratings, *USER_MOVIE_KEY),
        *USER_MOVIE_KEY,
        latest=F.max(recency_key()),
        times_rated=F.count("*")
    ).select(*USER_MOVIE_KEY, "latest.rating", "latest.ts", "times_rated")


def user_rating_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rater's activity, actual and expected mean rating, and most rated genre.

    ``expected_rating`` is based on the mean rating that all users gave the same movies.
    """
    user_movie_totals = materialize(
        totals_by(
            spread(filter_valid_ratings(ratings, *USER_MOVIE_KEY), *USER_MOVIE_KEY),
            *USER_MOVIE_KEY
        ),
        "rated",
    )
    movie_means = with_mean(roll_up(user_movie_totals, "movie_id")).selectExpr(
        "movie_id", "avg_rating AS usual"
    )
    user_totals = roll_up(
        spread(lookup(user_movie_totals, movie_means, "movie_id"), "user_id"),
        "user_id",
        movie_count=F.count("*"),
        expected_rating=F.sum(F.col("usual") * F.col("rating_count"))
        / F.sum("rating_count"),
    )
    totals_with_genres = spread(
        lookup(user_movie_totals, get_movie_genres(movies, once=True), "movie_id"),
        "user_id",
    )
    top_genres = aggregate(
        roll_up(explode_genres(totals_with_genres), "user_id", "genre"),
        "user_id",
        top_genre=F.min_by("genre", F.struct(-F.col("rating_count"), "genre")),
    )
    return with_mean(user_totals.join(top_genres, "user_id", "left")).select(
        "user_id",
        "rating_count",
        "movie_count",
        "avg_rating",
        "expected_rating",
        "top_genre",
    )


def rater_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Return yearly retention and rating statistics per cohort (the year of the first rating)."""
    year = utc_year("ts").alias("rating_year")
    user_years = totals_by(
        filter_valid_ratings(ratings, "user_id", dated=True), "user_id", year
    ).withColumn(
        "cohort_year", F.min("rating_year").over(Window.partitionBy("user_id"))
    )
    cohorts = roll_up(
        user_years, "cohort_year", "rating_year", active_users=F.count("*")
    )
    # Every member is active in the cohort's first year, so peak active users equals cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_year"))
    retention = (F.col("active_users") / cohort_size).alias("retention")
    return with_mean(cohorts).select(
        "cohort_year",
        "rating_year",
        "active_users",
        retention,
        "avg_rating",
        "rating_count",
    )


def rerating_transitions(ratings: DataFrame) -> DataFrame:
    """Count transitions between a user's consecutive ratings of a movie, with the mean time gap."""
    valid_ratings = filter_valid_ratings(ratings, *USER_MOVIE_KEY, dated=True).select(
        *USER_MOVIE_KEY, "ts", "rating"
    )
    # Nearly all user-movie pairs have a single rating, so filter to re-rated pairs before sorting.
    is_rerated = (F.min("ts") < F.max("ts")) | (F.min("rating") < F.max("rating"))
    rerated_pairs = materialize(
        aggregate(valid_ratings, *USER_MOVIE_KEY, varies=is_rerated).filter("varies"),
        "rerated",
    )
    events = salted_lookup(
        valid_ratings, rerated_pairs, USER_MOVIE_KEY, "left_semi"
    ).distinct()
    return aggregate(
        _with_previous_rating(events).filter(F.isnotnull("previous")),
        F.col("previous.rating").alias("from_rating"),
        F.col("rating").alias("to_rating"),
        transition_count=F.count("*"),
        avg_gap_days=F.avg(F.col("ts") - F.col("previous.ts")) / SECONDS_PER_DAY,
    )


def _with_previous_rating(events: DataFrame) -> DataFrame:
    """Add ``previous``, the ``ts`` and ``rating`` of the user-movie pair's preceding rating.

    A bot may rate one movie any number of times, so the first window is also partitioned by day
    to limit skew. Only each day's first rating then shares a window partition across days.
    """
    day_window = Window.partitionBy(*USER_MOVIE_KEY, "day").orderBy("ts", "rating")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_day_window = Window.partitionBy(*USER_MOVIE_KEY, "settled_on").orderBy("ts")
    return (
        events.withColumn("day", epoch_day("ts"))
        .withColumns(
            {
                "previous": F.lag(recency_key()).over(day_window),
                "closing": F.max(recency_key()).over(full_day_window),
            }
        )
        .withColumn("settled_on", F.when(F.isnotnull("previous"), F.col("day")))
        .withColumn(
            "previous", F.coalesce("previous", F.lag("closing").over(cross_day_window))
        )
    )
