"""Rating statistics by user demographics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import UNKNOWN
from reelstats.functions.attributes import GENDERS, age_band, extract_zip_prefix
from reelstats.operators.as_of import as_of_lookup
from reelstats.operators.dimensions import (
    AUDIENCE_DIMENSIONS,
    get_current_movies,
    get_current_users,
    get_movie_genres,
    join_and_explode_genres,
    get_user_occupations,
    get_user_segments,
    with_occupation,
    with_user_labels,
)
from reelstats.operators.lookups import lookup, lookup_or_default, salted_lookup
from reelstats.operators.ordering import order_by_mean_desc, top_per_group
from reelstats.operators.spread import estimate_join_tasks
from reelstats.operators.totals import (
    MIN_RATINGS,
    aggregate,
    filter_valid_ratings,
    means_by,
    filter_by_min_count,
    roll_up,
    totals_by,
    variance,
    with_mean,
)
from reelstats.operators.unseen import find_first_unseen
from reelstats.runtime.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)


def movie_segment_stats(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Compute mean and count per movie id and segment, including ``Unknown`` and rare segments."""
    valid_ratings = filter_valid_ratings(ratings, "movie_id")
    segments = get_user_segments(users, occupations)
    enriched = lookup_or_default(
        valid_ratings, segments, "user_id", tasks=estimate_join_tasks(ratings)
    )
    # Each join task sees every movie, so partial aggregation would hold about one group per rating.
    # Partitioning by movie lets ratings combine early, and a rebalance still splits skewed movies.
    by_movie = enriched.hint("rebalance", "movie_id")
    unpivoted = by_movie.unpivot(
        ["movie_id", "rating"], AUDIENCE_DIMENSIONS, "dimension", "segment"
    )
    return means_by(unpivoted, "movie_id", "dimension", "segment")


def top_movies_per_segment(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    count: int = 10,
    min_count: int = MIN_RATINGS,
) -> DataFrame:
    """Return the top-rated catalogue movies for each gender, age band and occupation."""
    stats = filter_by_min_count(
        movie_segment_stats(ratings, users, occupations), min_count
    )
    with_titles = stats.join(get_current_movies(movies, "title"), "movie_id")
    return top_per_group(
        with_titles, ["dimension", "segment"], order_by_mean_desc("movie_id"), count
    ).select(
        "dimension",
        "segment",
        "rank_no",
        "movie_id",
        "title",
        "avg_rating",
        "rating_count",
    )


def movie_gender_gap(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    min_count: int = MIN_RATINGS,
) -> DataFrame:
    """Compute the F mean minus the M mean per movie, with Welch's standard error and t-statistic.

    ``t_value`` is null when both genders have zero variance, since the standard error is then zero.
    """
    aggs = {}
    for gender, prefix in GENDERS.items():
        rating = F.when(F.col("gender") == gender, F.col("rating"))
        aggs |= {
            f"{prefix}_count": F.count(rating),
            f"{prefix}_avg": F.avg(rating),
            f"{prefix}_variance": variance(rating),
        }
    raters = get_current_users(users, "gender")
    enriched = salted_lookup(
        filter_valid_ratings(ratings, "movie_id"), raters, "user_id"
    )
    return (
        aggregate(enriched, "movie_id", **aggs)
        .filter(F.least("f_count", "m_count") >= min_count)
        .join(get_current_movies(movies, "title"), "movie_id")
        .selectExpr(
            "movie_id",
            "title",
            "f_count",
            "m_count",
            "f_avg - m_avg AS gap",
            "sqrt(f_variance / f_count + m_variance / m_count) AS std_error",
        )
        .withColumn("t_value", F.try_divide("gap", "std_error"))
    )


@frees_scratch
def ratings_by_user_version(
    ratings: DataFrame, user_versions: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Compute mean and count per age band and occupation, as of the time of each rating."""
    versions = user_versions.select(
        "line_no", "user_id", "valid_from", "age", "occupation_id"
    )
    enriched = as_of_lookup(
        filter_valid_ratings(ratings).select("user_id", "ts", "rating"),
        versions,
        "user_id",
    )
    totals = totals_by(enriched, age_band("age").alias("age_band"), "occupation_id")
    occupation_totals = with_occupation(
        materialize(totals, "version-totals"), occupations
    ).fillna(UNKNOWN)
    return with_mean(roll_up(occupation_totals, "age_band", "occupation"))


def audience_cube(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Cube mean, rating and rater counts by gender, age band and occupation; null means all."""
    segment_totals = _totals_with_raters(ratings, get_user_segments(users, occupations))
    sums = (
        F.sum(name).alias(name)
        for name in ("rating_sum", "rating_count", "rater_count")
    )
    return with_mean(segment_totals.cube(*AUDIENCE_DIMENSIONS).agg(*sums))


def zip_area_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute mean, rating count and rater count per three-digit ZIP prefix."""
    zip_prefixes = get_current_users(users, "zip_code").select(
        "user_id", extract_zip_prefix("zip_code").alias("zip_area")
    )
    return with_mean(_totals_with_raters(ratings, zip_prefixes))


def audience_adjusted_means(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Reweight each movie id's mean to the gender and age distribution of all ratings.

    This post-stratification makes a movie rated mostly by one high-rating segment comparable with
    the others. Segments that did not rate a movie are excluded; ``audience_share`` is the combined
    weight of the remaining segments.
    """
    segment_cols = ["gender", "age_band"]
    raters = get_current_users(users, *segment_cols)
    enriched = lookup_or_default(
        filter_valid_ratings(ratings, "movie_id"), raters, "user_id"
    )
    segment_totals, metrics = materialize_with_metrics(
        totals_by(enriched, "movie_id", *segment_cols),
        "cells",
        count=F.sum("rating_count"),
    )
    shares = aggregate(
        segment_totals,
        *segment_cols,
        share=F.sum("rating_count") / F.lit(metrics["count"]),
    )
    adjusted = roll_up(
        lookup(segment_totals, shares, segment_cols),
        "movie_id",
        adjusted_rating=F.expr("sum(share * rating_sum / rating_count) / sum(share)"),
        audience_share=F.sum("share"),
    )
    return with_mean(adjusted)


def occupation_genre_affinity(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Compute mean, count and ``lift`` per occupation and genre.

    ``lift`` is the genre's share of the occupation's ratings divided by its overall share.
    """
    raters = get_user_occupations(users, occupations)
    enriched = lookup_or_default(
        filter_valid_ratings(ratings, "movie_id"), raters, "user_id"
    )
    by_genre = join_and_explode_genres(
        totals_by(enriched, "movie_id", "occupation"), get_movie_genres(movies)
    )
    stats, metrics = materialize_with_metrics(
        with_mean(roll_up(by_genre, "occupation", "genre")),
        "affinity",
        count=F.sum("rating_count"),
    )
    total = F.sum("rating_count")
    share_in_occupation = F.col("rating_count") / total.over(
        Window.partitionBy("occupation")
    )
    overall_share = total.over(Window.partitionBy("genre")) / F.lit(metrics["count"])
    return stats.withColumn("lift", share_in_occupation / overall_share)


@frees_scratch
def segment_favourites_unseen(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    count: int = 3,
    min_count: int = MIN_RATINGS,
) -> DataFrame:
    """Recommend to each known user the top movies of their gender and age band they have not rated.

    This requires no rating history, so it also covers cold-start users.
    """
    segment_cols = ["gender", "age_band"]
    user_segments = materialize(
        get_current_users(users, *segment_cols).fillna(UNKNOWN), "members"
    )
    enriched = salted_lookup(
        filter_valid_ratings(ratings, "movie_id"), user_segments, "user_id"
    )
    candidates = filter_by_min_count(
        means_by(enriched, "movie_id", *segment_cols), min_count
    ).join(get_current_movies(movies), "movie_id", "left_semi")
    top_unseen = find_first_unseen(
        user_segments,
        candidates,
        ratings,
        segment_cols,
        order_by_mean_desc("movie_id"),
        count,
    )
    return top_unseen.selectExpr(
        "user_id", "rank_no", "movie_id", "avg_rating AS segment_avg"
    )


def _totals_with_raters(ratings: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute totals and ``rater_count`` per combination of user labels.

    Each user has one combination, so counting per-user rows gives an exact, additive distinct count.
    """
    enriched = with_user_labels(
        totals_by(filter_valid_ratings(ratings), "user_id"), labels
    )
    return roll_up(
        enriched, *labels.drop("user_id").columns, rater_count=F.count("user_id")
    )
