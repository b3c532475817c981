"""Personalized and item-to-item movie recommendations from latent factors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.vectors import project_vector, l2_normalize
from reelstats.graph.links import links
from reelstats.models.factors import Factorizer, Factors
from reelstats.models.holdout import hold_out_latest
from reelstats.operators.dimensions import get_current_movies
from reelstats.operators.lookups import lookup
from reelstats.operators.matches import find_top_unseen_movies
from reelstats.operators.nearest import find_nearest_neighbours
from reelstats.operators.totals import USER_MOVIE_KEY
from reelstats.runtime.scratch import frees_scratch, materialize

PREFERENCE_FACTORIZER = Factorizer(implicit=True, regularization=0.05)
# Extra implicit-feedback confidence given to a rated movie over an unrated one.
CONFIDENCE = 3.0


def fit_preference_factors(interactions: DataFrame, seed: int = 0) -> Factors:
    """Fit implicit ALS factors whose dot product scores how likely a user is to rate a movie."""
    return PREFERENCE_FACTORIZER.fit(
        interactions.select(*USER_MOVIE_KEY, F.lit(CONFIDENCE).alias("value")), seed
    )


def recommend(
    interactions: DataFrame, users: DataFrame, count: int = 10, seed: int = 0
) -> DataFrame:
    """Return the top unrated movies for each of ``users`` as ``user_id, rank_no, movie_id``.

    All movies in the training data are ranked by predicted score, with no minimum rater count.
    """
    factors = fit_preference_factors(interactions, seed)
    user_factors = materialize(
        factors.users.join(users, "user_id", "left_semi"), "tastes"
    )
    top_movies = find_top_unseen_movies(
        user_factors,
        factors.movies,
        interactions.select(*USER_MOVIE_KEY),
        PREFERENCE_FACTORIZER.dimensions,
        count,
    )
    return top_movies.select("user_id", "rank_no", "movie_id")


@frees_scratch
def learned_recommendations(
    ratings: DataFrame, count: int = 10, seed: int = 0
) -> DataFrame:
    """Recommend movies for each eligible user, with their latest movie held out from training."""
    training, held_out = hold_out_latest(ratings)
    return recommend(training, held_out.select("user_id"), count, seed)


def movie_embeddings(ratings: DataFrame, seed: int = 0) -> DataFrame:
    """Return unit-length embeddings as ``movie_id, vector``; similar audiences give close vectors.

    The ALS basis is arbitrary, so vectors are projected onto the principal axes of the user factors
    and scaled by the users' spread along each. The cosine similarity of two movies then equals that
    of their predicted audiences.
    """
    factors = fit_preference_factors(links(ratings), seed)
    eigenvalues, eigenvectors = np.linalg.eigh(
        PREFERENCE_FACTORIZER.gram(factors.users)
    )
    projection = (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))).T
    return factors.movies.withColumn(
        "vector", project_vector("vector", projection)
    ).withColumn("vector", l2_normalize("vector", PREFERENCE_FACTORIZER.dimensions))


@frees_scratch
def movie_embedding_neighbours(
    ratings: DataFrame, movies: DataFrame, count: int = 10, seed: int = 0
) -> DataFrame:
    """Find each rated catalogue movie's nearest neighbours by embedding, even with no shared raters."""
    embeddings = movie_embeddings(ratings, seed).join(
        get_current_movies(movies, "title"), "movie_id"
    )
    embeddings = materialize(embeddings, "embeddings")
    neighbours = find_nearest_neighbours(
        embeddings.selectExpr("movie_id AS id", "vector"), count
    )
    neighbours = neighbours.withColumnsRenamed(
        {"id": "movie_id", "neighbour": "neighbour_id"}
    )
    titles = embeddings.select("movie_id", "title")
    neighbours_with_titles = lookup(
        neighbours.join(titles, "movie_id"),
        titles.toDF("neighbour_id", "neighbour_title"),
        "neighbour_id",
    )
    return neighbours_with_titles.select(
        "movie_id", "title", "rank_no", "neighbour_id", "neighbour_title", "cosine"
    )
