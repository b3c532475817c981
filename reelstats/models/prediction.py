"""Predict the rating that a user will give a movie."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.stars import HIGHEST_RATING, LOWEST_RATING, clamp_to_scale
from reelstats.functions.vectors import dot
from reelstats.models.factors import Factorizer, Factors
from reelstats.models.holdout import hold_out_latest
from reelstats.operators.lookups import lookup
from reelstats.operators.totals import USER_MOVIE_KEY, aggregate
from reelstats.runtime.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

# Pseudo-count of ratings that shrinks each movie and user bias towards zero.
OFFSET_PRIOR = 5
RESIDUAL_FACTORIZER = Factorizer(implicit=False, regularization=0.17)


@dataclass(frozen=True)
class RatingModel:
    """Biased matrix factorization: global mean + movie bias + user bias + factor dot product."""

    mean: float
    movie_offsets: DataFrame
    user_offsets: DataFrame
    factors: Factors

    @classmethod
    def fit(cls, ratings: DataFrame, seed: int = 0) -> "RatingModel":
        """Train on ``user_id, movie_id, vote``, fitting each term to the residuals of earlier ones.

        Out-of-range ratings are clamped to the rating scale so that outliers cannot skew the model.
        """
        ratings, metrics = materialize_with_metrics(
            ratings.withColumn("vote", clamp_to_scale("vote")),
            "votes",
            mean=F.avg("vote"),
        )
        mean = metrics["mean"] or (LOWEST_RATING + HIGHEST_RATING) / 2
        residuals = ratings.select(
            *USER_MOVIE_KEY, (F.col("vote") - mean).alias("value")
        )
        biases = []
        for key in ("movie_id", "user_id"):
            shrunk_mean = F.sum("value") / (F.count("*") + OFFSET_PRIOR)
            biases.append(
                materialize(aggregate(residuals, key, offset=shrunk_mean), "offsets")
            )
            residuals = lookup(residuals, biases[-1], key).selectExpr(
                *USER_MOVIE_KEY, "value - offset AS value"
            )
        return cls(mean, *biases, RESIDUAL_FACTORIZER.fit(residuals, seed))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``. Terms involving an unknown user or movie default to zero."""
        movies = self.movie_offsets.join(self.factors.movies, "movie_id")
        users = self.user_offsets.join(self.factors.users, "user_id")
        joined = lookup(
            pairs, movies.toDF("movie_id", "appeal", "traits"), "movie_id", "left"
        )
        joined = lookup(
            joined, users.toDF("user_id", "leniency", "taste"), "user_id", "left"
        )
        interaction = dot("taste", "traits", RESIDUAL_FACTORIZER.dimensions)
        terms = (F.zeroifnull(term) for term in ("appeal", "leniency", interaction))
        prediction = clamp_to_scale(sum(terms, F.lit(self.mean)))
        return joined.select(*pairs.columns, prediction.alias("predicted_rating"))


@frees_scratch
def predict_ratings(ratings: DataFrame, seed: int = 0) -> DataFrame:
    """Hold out each eligible user's latest movie and return its actual and predicted ratings."""
    training, held_out = hold_out_latest(ratings)
    model = RatingModel.fit(training, seed)
    return model.predict(held_out.withColumnRenamed("vote", "actual_rating"))
