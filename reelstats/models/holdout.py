"""Leave-last-out split: hold out each eligible user's latest movie for model evaluation."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.totals import USER_MOVIE_KEY, aggregate, filter_valid_ratings
from reelstats.runtime.scratch import materialize


class HoldoutSplit(NamedTuple):
    """Two disjoint tables of ``user_id, movie_id, vote``; ``held_out`` has one row per user."""

    training: DataFrame
    held_out: DataFrame


def hold_out_latest(ratings: DataFrame, min_movies: int = 5) -> HoldoutSplit:
    """Hold out the latest movie, by first rating time, of each user with at least ``min_movies``.

    All ratings of a held-out pair are excluded from training to prevent leakage through repeats.
    """
    pairs = aggregate(
        filter_valid_ratings(ratings, *USER_MOVIE_KEY),
        *USER_MOVIE_KEY,
        vote=F.avg("rating"),
        first_ts=F.min("ts")
    )
    pairs = materialize(pairs, "pairs")
    eligible_users = aggregate(
        pairs,
        "user_id",
        movie_count=F.count("*"),
        newest=F.max(F.struct("first_ts", "movie_id", "vote")),
    ).filter(F.col("movie_count") >= min_movies)
    held_out = materialize(
        eligible_users.select("user_id", "newest.movie_id", "newest.vote"), "held-out"
    )
    return HoldoutSplit(
        pairs.join(held_out, list(USER_MOVIE_KEY), "left_anti").drop("first_ts"),
        held_out,
    )
