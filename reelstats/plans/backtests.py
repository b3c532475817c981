"""Evaluate the grouping factors and minimum-count thresholds used by the reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import UNKNOWN
from reelstats.functions.dates import utc_year
from reelstats.operators.dimensions import (
    AUDIENCE_DIMENSIONS,
    get_current_movies,
    get_user_segments,
)
from reelstats.operators.ordering import top_per_group
from reelstats.operators.totals import (
    aggregate,
    filter_valid_ratings,
    roll_up,
    totals_by,
    variance,
)
from reelstats.runtime.scratch import materialize, materialize_with_metrics

THRESHOLDS = (1, 5, 25, 125)


def rating_variance_explained(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Compute the share of rating variance explained (eta squared) by each of six factors.

    Every finite rating counts towards every factor; ratings with no value for a factor are grouped
    with ``Unknown``. The share is null if all ratings are equal.
    """
    # Compute per-movie, per-user, per-year and grand totals in a single pass.
    stacked = (
        filter_valid_ratings(ratings)
        .withColumn("year", utc_year("ts").cast("bigint"))
        .selectExpr(
            "stack(4, 'movie', movie_id, 'user', user_id, 'year', year, 'all', 0L) AS (grain, id)",
            "rating",
        )
    )
    is_grand_total = F.col("grain") == "all"
    totals, metrics = materialize_with_metrics(
        totals_by(
            stacked,
            "grain",
            "id",
            variance=variance(F.when(is_grand_total, F.col("rating"))),
        ),
        "totals",
        mean=F.max(F.when(is_grand_total, F.expr("rating_sum / rating_count"))),
        squares=F.max(F.expr("variance * (rating_count - 1)")),
    )
    per_movie, per_user, per_year = (
        totals.filter(F.col("grain") == grain).withColumnRenamed("id", f"{grain}_id")
        for grain in ("movie", "user", "year")
    )
    with_genres = per_movie.join(
        get_current_movies(movies, "genres"), "movie_id", "left"
    )
    per_user = per_user.join(
        get_user_segments(users, occupations), "user_id", "left"
    ).fillna(UNKNOWN)
    per_segment = materialize(roll_up(per_user, *AUDIENCE_DIMENSIONS), "segments")
    totals_by_factor = {
        "movie": per_movie,
        "genres": roll_up(with_genres.fillna(UNKNOWN), "genres"),
        **{name: roll_up(per_segment, name) for name in AUDIENCE_DIMENSIONS},
        "year": per_year,
    }

    deviation = F.col("rating_sum") / F.col("rating_count") - F.lit(metrics["mean"])
    share = F.least(
        F.sum(F.col("rating_count") * deviation * deviation) / metrics["squares"],
        F.lit(1.0),
    )
    aggs = {
        "group_count": F.count("*"),
        "rating_count": F.zeroifnull(F.sum("rating_count")),
        "explained_share": share if metrics["squares"] else F.expr("double(NULL)"),
    }
    summaries = (
        aggregate(df, factor=F.lit(factor), **aggs)
        for factor, df in totals_by_factor.items()
    )
    return reduce(DataFrame.union, summaries)


def threshold_backtest(
    ratings: DataFrame,
    movies: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    top_n: int = 10,
) -> DataFrame:
    """Evaluate the top movies of all prior years on each year's ratings, per minimum count.

    ``expected_avg`` is the mean predicted for that year from the movies' prior means, and
    ``later_avg`` is the observed mean. A threshold that is too low selects movies with high means
    due to sampling noise, which then underperform.
    """
    dated_ratings = filter_valid_ratings(ratings, "movie_id", dated=True)
    yearly = totals_by(dated_ratings, "movie_id", utc_year("ts").alias("year"))
    window = Window.partitionBy("movie_id").orderBy("year")
    # A movie's cumulative stats apply until the end of the next year in which it is rated.
    cumulative_stats, metrics = materialize_with_metrics(
        yearly.join(get_current_movies(movies), "movie_id").select(
            "movie_id",
            "year",
            F.sum("rating_count").over(window).alias("earlier_count"),
            (
                F.sum("rating_sum").over(window) / F.sum("rating_count").over(window)
            ).alias("mean"),
            F.lead(F.struct("year", "rating_sum", "rating_count"))
            .over(window)
            .alias("next"),
        ),
        "standings",
        years=F.collect_set("year"),
    )
    exploded_years = F.explode(F.lit(metrics["years"]).cast("array<int>"))
    exploded_thresholds = F.explode(F.lit(list(thresholds)))
    trial_key = ["rating_year", "min_count"]
    qualified = (
        cumulative_stats.withColumn("rating_year", exploded_years)
        .filter("year < rating_year AND rating_year <= nvl(next.year, rating_year)")
        .withColumn("min_count", exploded_thresholds)
        .filter("earlier_count >= min_count")
    )
    top_movies = top_per_group(
        qualified, trial_key, [F.desc("mean"), "movie_id"], top_n
    )
    outcomes = aggregate(
        top_movies.filter("next.year = rating_year"),
        *trial_key,
        later_count=F.sum("next.rating_count"),
        later_avg=F.expr("sum(next.rating_sum) / sum(next.rating_count)"),
        expected_avg=F.expr("sum(mean * next.rating_count) / sum(next.rating_count)"),
    )
    trial_years = cumulative_stats.selectExpr("year AS rating_year").distinct()
    return (
        trial_years.withColumn("min_count", exploded_thresholds)
        .join(
            aggregate(qualified, *trial_key, qualified_movies=F.count("*")),
            trial_key,
            "left",
        )
        .join(outcomes, trial_key, "left")
        .fillna(0, ["qualified_movies", "later_count"])
    )
