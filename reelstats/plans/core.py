"""Core analyses for the six reports: means by movie, genre, gender, age, occupation and year.

All finite ratings are counted, including duplicates. Each analysis drops only the ratings that it
cannot assign to a group, so their totals differ; `reelstats.plans.quality.report_reconciliation`
reports the differences. Analyses that run together can reuse precomputed ``shared`` totals, so that
ratings and users are joined and aggregated only once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reelstats.functions.attributes import AGE_BANDS, GENDERS
from reelstats.functions.dates import utc_year
from reelstats.operators.dimensions import (
    get_current_users,
    explode_genres,
    get_movie_genres,
    join_catalogue_lines,
    get_user_occupations,
    with_occupation,
    with_user_labels,
)
from reelstats.operators.lookups import salted_lookup
from reelstats.operators.ordering import order_by_mean_desc, with_rank
from reelstats.operators.totals import (
    MIN_RATINGS,
    filter_valid_ratings,
    means_by,
    pivot_means,
    filter_by_min_count,
    roll_up,
    totals_by,
    with_mean,
)
from reelstats.plans.audience_totals import AudienceTotals

SharedTotals = AudienceTotals | None


def movie_totals(ratings: DataFrame, shared: SharedTotals = None) -> DataFrame:
    """Compute ``rating_sum`` and ``rating_count`` per movie id, even if not in the catalogue."""
    return (
        shared.by_movie()
        if shared
        else totals_by(filter_valid_ratings(ratings, "movie_id"), "movie_id")
    )


def movie_stats(
    ratings: DataFrame, movies: DataFrame, shared: SharedTotals = None
) -> DataFrame:
    """Compute mean and count for each catalogue line whose movie has ratings."""
    return join_catalogue_lines(with_mean(movie_totals(ratings, shared)), movies)


def top_movie(
    ratings: DataFrame, movies: DataFrame, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Return the top-rated catalogue movie with at least ``min_count`` ratings; empty if none."""
    return select_top_movie(movie_stats(ratings, movies), min_count)


def select_top_movie(stats: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    """Select the `top_movie` from precomputed `movie_stats`."""
    candidates = filter_by_min_count(stats, min_count)
    return (
        candidates.orderBy(*order_by_mean_desc("movie_id"), "line_no")
        .limit(1)
        .drop("line_no")
    )


def genre_means(
    ratings: DataFrame, movies: DataFrame, shared: SharedTotals = None
) -> DataFrame:
    """Compute mean and count per genre. A rating counts in full for each of its movie's genres."""
    return means_per_genre(movie_totals(ratings, shared), movies)


def means_per_genre(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `genre_means` from precomputed `movie_totals`.

    Both sides have one row per movie, so the join is not skewed.
    """
    with_genres = totals.join(get_movie_genres(movies), "movie_id")
    return with_mean(roll_up(explode_genres(with_genres), "genre"))


def genre_stats(
    ratings: DataFrame, movies: DataFrame, shared: SharedTotals = None
) -> DataFrame:
    """Return `genre_means` with ``rank_no``, ranked by descending mean."""
    return with_rank(
        genre_means(ratings, movies, shared),
        order_by_mean_desc("genre"),
        sql_type="int",
    )


def movie_gender_stats(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, shared: SharedTotals = None
) -> DataFrame:
    """Compute mean and count per rated catalogue line, pivoted by gender (F and M)."""
    return join_catalogue_lines(
        movie_cells(ratings, users, "gender", GENDERS, shared), movies
    )


def movie_age_stats(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, shared: SharedTotals = None
) -> DataFrame:
    """Compute mean and count per rated catalogue line, pivoted by the six age bands."""
    return join_catalogue_lines(
        movie_cells(ratings, users, "age_band", AGE_BANDS, shared), movies
    )


def movie_cells(
    ratings: DataFrame,
    users: DataFrame,
    attribute: str,
    prefixes: Mapping[str, str],
    shared: SharedTotals = None,
) -> DataFrame:
    """Pivot mean and count per rated movie id by the user ``attribute`` values in ``prefixes``."""
    if shared:
        return shared.movie_cells(prefixes)
    raters = get_current_users(users, attribute)
    enriched = salted_lookup(
        filter_valid_ratings(ratings, "movie_id"), raters, "user_id", "left"
    )
    return pivot_means(enriched, "movie_id", attribute, prefixes)


def occupation_means(
    ratings: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    shared: SharedTotals = None,
) -> DataFrame:
    """Compute mean and count per occupation name; unmatched users or occupations are ``Unknown``."""
    if shared:
        occupation_totals = with_occupation(shared.by_occupation(), occupations)
        return with_mean(roll_up(occupation_totals, "occupation"))
    per_user = totals_by(filter_valid_ratings(ratings), "user_id")
    enriched = with_user_labels(per_user, get_user_occupations(users, occupations))
    return with_mean(roll_up(enriched, "occupation"))


def occupation_stats(
    ratings: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    shared: SharedTotals = None,
) -> DataFrame:
    """Return `occupation_means` with ``rank_no``, ranked by descending mean."""
    means = occupation_means(ratings, users, occupations, shared)
    return with_rank(means, order_by_mean_desc("occupation"), sql_type="int")


def yearly_stats(ratings: DataFrame, shared: SharedTotals = None) -> DataFrame:
    """Compute mean and count per UTC year of the rating timestamp."""
    if shared:
        return shared.yearly_means()
    return means_by(
        filter_valid_ratings(ratings, dated=True), utc_year("ts").alias("rating_year")
    )
