"""Entry points that run each batch analysis on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans import (
    audience,
    backtests,
    catalogue,
    core,
    estimates,
    quality,
    rankings,
    raters,
    trends,
)
from reelstats.sources.delivery import FORMATS
from reelstats.sources.tables import read_table, read_tables


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and count for each rated movie."""
    return core.movie_stats(*read_tables(spark, data_dir, "ratings", "movies"))


def top_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movie among those with at least five ratings."""
    return core.top_movie(*read_tables(spark, data_dir, "ratings", "movies"))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and count per genre, ranked."""
    return core.genre_stats(*read_tables(spark, data_dir, "ratings", "movies"))


def movie_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating and count for the genders F and M."""
    return core.movie_gender_stats(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )


def movie_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating and count in six age bands."""
    return core.movie_age_stats(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )


def occupation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and count per occupation, ranked."""
    return core.occupation_stats(
        *read_tables(spark, data_dir, "ratings", "users", "occupations")
    )


def yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and count per UTC year."""
    return core.yearly_stats(read_table(spark, data_dir, "ratings"))


def top_movies_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies for each gender, age band and occupation."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "users", "occupations")
    return audience.top_movies_per_segment(*tables)


def movie_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and significance of the gap between F and M ratings for each movie."""
    return audience.movie_gender_gap(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )


def ratings_by_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and count per age band and occupation, using point-in-time user profiles."""
    tables = read_tables(spark, data_dir, "ratings", "user_versions", "occupations")
    return audience.ratings_by_user_version(*tables)


def rating_variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of rating variance explained by each report grouping."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "users", "occupations")
    return backtests.rating_variance_explained(*tables)


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the top movies for each minimum count against the following year's ratings."""
    return backtests.threshold_backtest(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and raters by gender, age band and occupation, with all subtotals."""
    return audience.audience_cube(
        *read_tables(spark, data_dir, "ratings", "users", "occupations")
    )


def zip_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and raters by postal area."""
    return audience.zip_area_stats(*read_tables(spark, data_dir, "ratings", "users"))


def audience_adjusted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean, reweighted to the gender and age distribution of all ratings."""
    return audience.audience_adjusted_means(
        *read_tables(spark, data_dir, "ratings", "users")
    )


def occupation_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each occupation rates each genre with the overall rate."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "users", "occupations")
    return audience.occupation_genre_affinity(*tables)


def segment_favourites_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user the top three movies they haven't rated, by gender and age band."""
    tables = read_tables(spark, data_dir, "ratings", "users", "movies")
    return audience.segment_favourites_unseen(*tables)


def movie_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bridge table with one row per movie and listed genre."""
    return catalogue.movie_genre_bridge(read_table(spark, data_dir, "movies"))


def genre_catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each genre is unrated or has too few ratings to be ranked."""
    return catalogue.genre_catalogue_coverage(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def genre_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and count for each pair of co-occurring genres."""
    return catalogue.genre_pair_stats(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def release_decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and count per release decade."""
    return catalogue.release_decade_stats(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies whose ratings are split across several ids with the same title."""
    return catalogue.shared_titles(*read_tables(spark, data_dir, "ratings", "movies"))


def top_movie_contenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that could rank first, given the confidence intervals of their means."""
    return rankings.top_movie_contenders(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies in each genre."""
    return rankings.top_movies_per_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def best_movie_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movie per genre and year."""
    return rankings.best_movie_by_genre_year(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rated movies by Bayesian average, shrinking small samples toward the overall mean."""
    return rankings.weighted_movie_ranking(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def popularity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by rating count, with the cumulative share of all ratings."""
    return rankings.popularity_long_tail(read_table(spark, data_dir, "ratings"))


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles and standard deviation of each movie's ratings."""
    return rankings.movie_rating_distribution(read_table(spark, data_dir, "ratings"))


def genre_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's mean rating and share of ratings per year."""
    return trends.genre_yearly_trend(*read_tables(spark, data_dir, "ratings", "movies"))


def movie_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's monthly, running and trailing twelve-month mean."""
    return trends.movie_monthly_history(read_table(spark, data_dir, "ratings"))


def rating_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a movie's rating volume spiked far above its baseline."""
    return trends.rating_burst_days(read_table(spark, data_dir, "ratings"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most recent rating of each movie."""
    return raters.latest_ratings(read_table(spark, data_dir, "ratings"))


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rater's activity, actual and expected mean rating, and most rated genre."""
    return raters.user_rating_profiles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly retention for each annual cohort of new raters."""
    return raters.rater_cohort_retention(read_table(spark, data_dir, "ratings"))


def rerating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between rating values when users rate a movie again."""
    return raters.rerating_transitions(read_table(spark, data_dir, "ratings"))


def shard_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid values and duplicates per ratings shard."""
    return quality.shard_quality_profile(read_table(spark, data_dir, "ratings"))


def duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings that are stored more than once."""
    return quality.duplicate_ratings(read_table(spark, data_dir, "ratings"))


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys that are missing from their dimension tables."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "users", "occupations")
    return quality.unmatched_keys(*tables)


def repeated_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the movie, user and occupation dimensions."""
    tables = read_tables(spark, data_dir, "movies", "users", "occupations")
    return quality.repeated_dimension_keys(*tables)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that each analysis shows, hides or drops."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "users")
    return quality.report_reconciliation(*tables)


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving ratings in each delivered shard."""
    return quality.arrival_lateness_profile(read_table(spark, data_dir, "rating_lines"))


def delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how a delivery would change each movie's mean, with a z-score to spot anomalies."""
    return quality.delivery_impact(
        *read_tables(spark, data_dir, "ratings", "rating_lines")
    )


def malformed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed line in the delivery with its rejection reason."""
    delivery = {
        line_format: read_table(spark, data_dir, line_format.source)
        for line_format in FORMATS
    }
    return quality.malformed_line_audit(delivery).drop("shard", "line")


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per genre and year."""
    return estimates.approx_genre_reach(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def approx_active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active raters."""
    return estimates.approx_active_raters(read_table(spark, data_dir, "ratings"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rater activity and mean rating per age band."""
    return estimates.approx_activity_quantiles(
        *read_tables(spark, data_dir, "ratings", "users")
    )


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fifty most rated movies, with a bounded error on their counts."""
    return estimates.approx_most_rated_movies(read_table(spark, data_dir, "ratings"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of raters shared by each pair of genres."""
    return estimates.approx_audience_overlap(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def sampled_occupation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate occupation means with standard errors from a deterministic 10% sample."""
    tables = read_tables(spark, data_dir, "ratings", "users", "occupations")
    return estimates.sampled_occupation_stats(*tables)
