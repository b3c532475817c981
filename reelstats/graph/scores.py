"""Movie scores that account for user bias, user reliability and graph centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.graph.links import LinkBlocks, build_like_links, build_mean_rating_links
from reelstats.graph.solver import solve_for_movies, pack_solver_links
from reelstats.operators.lookups import lookup
from reelstats.operators.spread import spread
from reelstats.operators.totals import (
    USER_MOVIE_KEY,
    aggregate,
    filter_valid_ratings,
    roll_up,
    totals_by,
)
from reelstats.runtime.scratch import (
    IterationState,
    frees_scratch,
    materialize,
    materialize_with_metrics,
)


@frees_scratch
def leniency_adjusted_means(
    ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-6
) -> DataFrame:
    """Compute mean movie ratings adjusted for user bias, within ``tolerance`` of the optimum.

    A rating is modelled as the global mean plus a user bias plus a movie bias, fitted by least
    squares with L2 regularization of strength ``penalty``. A user's optimal bias follows from the
    biases of their movies, so only the movie biases are solved for.
    """
    pair_totals, metrics = materialize_with_metrics(
        totals_by(filter_valid_ratings(ratings, *USER_MOVIE_KEY), *USER_MOVIE_KEY),
        "rated",
        mean=F.sum("rating_sum") / F.sum("rating_count"),
    )
    global_mean = metrics["mean"] or 0.0
    count = F.col("rating_count")
    deviation_sum = F.col("rating_sum") - count * global_mean
    user_biases = roll_up(pair_totals, "user_id").withColumn(
        "leniency", deviation_sum / (count + penalty)
    )
    equations = aggregate(
        lookup(pair_totals, user_biases.select("user_id", "leniency"), "user_id"),
        "movie_id",
        diagonal=F.sum(count) + penalty,
        target=F.sum(deviation_sum - count * F.col("leniency")),
        rating_count=F.sum(count),
    )
    # The error in each bias is bounded by the largest residual divided by the penalty.
    with pack_solver_links(
        pair_totals.select(*USER_MOVIE_KEY, count.alias("value"))
    ) as packed_links:
        movie_biases = solve_for_movies(
            packed_links,
            equations,
            coupling=1.0,
            user_prior=penalty,
            tolerance=tolerance * penalty,
        )
    return movie_biases.select(
        "movie_id", count, (F.col("solution") + global_mean).alias("adjusted_rating")
    )


@frees_scratch
def movie_walk_rank(
    ratings: DataFrame, jump: float = 0.15, tolerance: float = 1e-6
) -> DataFrame:
    """Compute PageRank for a movie-user-movie random walk over likes, normalized to a mean of 1.

    The system is expressed in score per liker, which makes it symmetric. The relative error of
    each score is at most ``tolerance``.
    """
    likes = materialize(build_like_links(spread(ratings, *USER_MOVIE_KEY)), "likes")
    equations = aggregate(likes, "movie_id", diagonal=F.count("*"), target=F.lit(jump))
    with pack_solver_links(likes) as packed_links:
        scores_per_liker = solve_for_movies(
            packed_links,
            equations,
            coupling=1 - jump,
            user_prior=0.0,
            tolerance=tolerance * jump,
        )
    return scores_per_liker.selectExpr(
        "movie_id", "diagonal AS liker_count", "solution * diagonal AS score"
    )


@frees_scratch
def trust_weighted_movie_scores(ratings: DataFrame, passes: int = 5) -> DataFrame:
    """Score movies iteratively, downweighting users by their mean squared error from the scores."""
    votes = materialize(build_mean_rating_links(ratings), "votes")
    vote, weight = F.col("vote"), F.col("weight")

    def compute_scores(weighted_votes: DataFrame) -> DataFrame:
        return aggregate(
            weighted_votes,
            "movie_id",
            voter_count=F.count("*"),
            plain_score=F.avg(vote),
            trusted_score=F.try_divide(F.sum(weight * vote), F.sum(weight)),
        )

    loop = IterationState(ratings.sparkSession, "trust")
    scores, _ = loop.save(compute_scores(votes.withColumn("weight", F.lit(1.0))))
    user_mse = F.avg((vote - F.col("trusted_score")) ** 2)
    with LinkBlocks(votes, "user_id") as user_blocks:
        for _ in range(passes):
            consensus = scores.select("movie_id", "trusted_score")
            votes_with_mse = user_blocks.with_totals(consensus, straying=user_mse)
            scores, _ = loop.save(
                compute_scores(
                    votes_with_mse.withColumn("weight", 1 / (1 + F.col("straying")))
                )
            )
    return scores
