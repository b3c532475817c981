"""Movie rankings and rating distributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.dates import utc_year
from reelstats.functions.stars import MAX_DISLIKE_RATING, is_like
from reelstats.operators.dimensions import (
    get_current_movies,
    get_movie_genres,
    join_and_explode_genres,
)
from reelstats.operators.lookups import lookup
from reelstats.operators.ordering import (
    order_by_mean_desc,
    top_per_group,
    with_rank,
    with_running_aggregates,
)
from reelstats.operators.totals import (
    MIN_RATINGS,
    aggregate,
    filter_valid_ratings,
    means_by,
    filter_by_min_count,
    totals_by,
    with_mean,
)
from reelstats.plans.core import movie_totals
from reelstats.runtime.scratch import materialize, materialize_with_metrics


def top_movie_contenders(
    ratings: DataFrame, movies: DataFrame, min_count: int = MIN_RATINGS, z: float = 1.96
) -> DataFrame:
    """Return the qualified movies that could rank first, given their confidence intervals.

    The margin of error is ``z`` standard errors, based on the pooled within-movie variance.
    A movie is included if its upper bound is at least the highest lower bound.
    """
    totals = totals_by(
        filter_valid_ratings(ratings, "movie_id"),
        "movie_id",
        variance=F.var_samp("rating"),
    )
    stats, metrics = materialize_with_metrics(
        get_current_movies(movies, "title").join(
            filter_by_min_count(with_mean(totals), min_count), "movie_id"
        ),
        "qualified",
        variance=F.expr(
            "try_divide(sum(variance * (rating_count - 1)), sum(rating_count - 1))"
        ),
    )
    margin = z * F.sqrt((metrics["variance"] or 0.0) / F.col("rating_count"))
    intervals = stats.drop("variance").withColumns(
        {
            "lower_bound": F.col("avg_rating") - margin,
            "upper_bound": F.col("avg_rating") + margin,
        }
    )
    return intervals.filter(
        F.col("upper_bound") >= intervals.agg(F.max("lower_bound")).scalar()
    )


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, top_n: int = 10, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Return the top-rated movies per genre among those with at least ``min_count`` ratings."""
    qualified_movies = filter_by_min_count(with_mean(movie_totals(ratings)), min_count)
    by_genre = join_and_explode_genres(
        qualified_movies, get_movie_genres(movies, "title", once=True)
    )
    return top_per_group(
        by_genre, ["genre"], order_by_mean_desc("movie_id"), top_n
    ).select("genre", "rank_no", "movie_id", "title", "avg_rating", "rating_count")


def best_movie_by_genre_year(
    ratings: DataFrame, movies: DataFrame, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Return the top-rated movie per genre and year, with null movie columns if none qualifies."""
    year = utc_year("ts").alias("rating_year")
    yearly_means = means_by(
        filter_valid_ratings(ratings, "movie_id", dated=True), "movie_id", year
    )
    is_qualified = F.col("rating_count") >= min_count
    sort_key = F.when(is_qualified, F.struct(-F.col("avg_rating"), "movie_id"))
    return aggregate(
        join_and_explode_genres(
            yearly_means, get_movie_genres(movies, "title", once=True)
        ),
        "genre",
        "rating_year",
        qualified_movies=F.count_if(is_qualified),
        winner=F.min_by(
            F.struct("movie_id", "title", "avg_rating", "rating_count"), sort_key
        ),
    ).select("genre", "rating_year", "qualified_movies", "winner.*")


def weighted_movie_ranking(
    ratings: DataFrame, movies: DataFrame, prior_count: int = MIN_RATINGS
) -> DataFrame:
    """Rank rated movies by Bayesian average, adding ``prior_count`` ratings at the overall mean."""
    catalogue_totals, metrics = materialize_with_metrics(
        get_current_movies(movies, "title").join(movie_totals(ratings), "movie_id"),
        "listed-totals",
        mean=F.sum("rating_sum") / F.sum("rating_count"),
    )
    prior_sum = prior_count * (metrics["mean"] or 0.0)
    score = (F.col("rating_sum") + prior_sum) / (F.col("rating_count") + prior_count)
    return with_rank(
        with_mean(catalogue_totals.withColumn("score", score)),
        [F.desc("score"), "movie_id"],
    )


def popularity_long_tail(ratings: DataFrame) -> DataFrame:
    """Rank movie ids by rating count, with the cumulative share of all ratings at each rank."""
    counts, metrics = materialize_with_metrics(
        movie_totals(ratings).drop("rating_sum"),
        "popularity",
        count=F.sum("rating_count"),
    )
    ranked = with_running_aggregates(
        counts,
        [F.desc("rating_count"), "movie_id"],
        {
            "rank_no": (F.sum, F.lit(1)),
            "cumulative_count": (F.sum, F.col("rating_count")),
        },
    )
    share = F.col("cumulative_count") / F.lit(metrics["count"])
    return ranked.withColumn("cumulative_share", share)


def movie_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return exact quartiles, standard deviation and low and high rating counts per movie id.

    Uses a per-movie histogram to avoid collecting a movie's ratings in memory.
    """
    rating = F.col("rating")
    frequency = F.col("times")
    histogram = aggregate(
        filter_valid_ratings(ratings, "movie_id"),
        "movie_id",
        "rating",
        times=F.count("*"),
    )
    histogram = materialize(histogram, "histogram")
    movie_stats = aggregate(
        histogram,
        "movie_id",
        rating_count=F.sum(frequency),
        mean=F.sum(rating * frequency) / F.sum(frequency),
    )
    cumulative = with_running_aggregates(
        histogram, ["rating"], {"up_to": (F.sum, frequency)}, group=["movie_id"]
    )
    sum_squared_deviations = F.sum(frequency * (rating - F.col("mean")) ** 2)
    return aggregate(
        lookup(cumulative, movie_stats, "movie_id"),
        "movie_id",
        "rating_count",
        lower_quartile=_interpolate_quantile(0.25),
        median_rating=_interpolate_quantile(0.5),
        upper_quartile=_interpolate_quantile(0.75),
        rating_stddev=F.sqrt(
            F.try_divide(sum_squared_deviations, F.col("rating_count") - 1)
        ),
        low_count=F.sum(F.when(rating <= MAX_DISLIKE_RATING, frequency).otherwise(0)),
        high_count=F.sum(F.when(is_like(rating), frequency).otherwise(0)),
    )


def _interpolate_quantile(probability: float) -> Column:
    """Compute a quantile from the cumulative histogram using linear interpolation."""
    position = (F.col("rating_count") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("up_to") > index, F.col("rating")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (position - F.floor(position)) * (upper - lower)
