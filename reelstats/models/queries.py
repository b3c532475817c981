"""Entry points that train and apply each model on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.models import (
    anomalies,
    cold_start,
    forecast,
    genres,
    prediction,
    recommendations,
)
from reelstats.sources.tables import read_table, read_tables


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual ratings for each eligible user's latest movie."""
    return prediction.predict_ratings(read_table(spark, data_dir, "ratings"))


def learned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten personalized recommendations for each eligible user."""
    return recommendations.learned_recommendations(
        read_table(spark, data_dir, "ratings")
    )


def movie_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by embedding similarity."""
    tables = read_tables(spark, data_dir, "ratings", "movies")
    return recommendations.movie_embedding_neighbours(*tables)


def cold_start_like_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict like probability for ratings from 2024 on, using only user attributes and genres."""
    tables = read_tables(spark, data_dir, "ratings", "users", "movies")
    return cold_start.cold_start_like_model(*tables)


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into eight clusters by the distribution of genres they rate."""
    return genres.taste_clusters(*read_tables(spark, data_dir, "ratings", "movies"))


def infer_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each movie's genre from the users who rated it."""
    return genres.infer_movie_genres(*read_tables(spark, data_dir, "ratings", "movies"))


def forecast_genre_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual rating counts per genre for each month of 2024."""
    return forecast.forecast_genre_volume(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def suspicious_rater_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for anomalies in rating timing, rating values and movie selection."""
    return anomalies.suspicious_rater_scores(
        *read_tables(spark, data_dir, "ratings", "users")
    )
