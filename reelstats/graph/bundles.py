"""Frequent itemset mining over the movies that users like."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.graph.links import build_like_links
from reelstats.operators.lookups import lookup
from reelstats.operators.overlaps import overlaps
from reelstats.operators.totals import USER_MOVIE_KEY, aggregate
from reelstats.runtime.scratch import (
    IterationState,
    frees_scratch,
    materialize,
    materialize_with_metrics,
)


@frees_scratch
def frequent_liked_sets(
    ratings: DataFrame, min_likers: int = 20, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return all frequent itemsets of liked movies, of any size.

    An itemset must be liked by at least ``min_likers`` users and by at least ``min_support`` of the
    users who like any movie. Itemsets grow one movie at a time through joins and counts. MLlib's
    FP-growth would instead hold the likes of every user who likes a movie in one task's memory.
    """
    likes, metrics = materialize_with_metrics(
        build_like_links(ratings), "likes", likers=F.count_distinct("user_id")
    )
    min_count = max(min_likers, math.ceil(metrics["likers"] * min_support))

    singletons = aggregate(likes, "movie_id", liker_count=F.count("*")).selectExpr(
        "array(movie_id) AS movies", "liker_count"
    )
    memberships = likes.selectExpr(
        "user_id AS group", "movie_id AS member", "1D AS weight"
    )
    pairs = overlaps(memberships, min_count).selectExpr(
        "member_a AS movie_id", "member_b AS next_id", "shared AS liker_count"
    )
    pairs = materialize(pairs, "frequent-pairs")
    itemsets_by_size = [
        singletons.filter(F.col("liker_count") >= min_count),
        pairs.selectExpr("array(movie_id, next_id) AS movies", "liker_count"),
        *_mine_larger_itemsets(likes, pairs.drop("liker_count"), min_count),
    ]
    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        F.array_join(F.sort_array("movies").cast("array<string>"), "|").alias(
            "movie_ids"
        ),
        F.size("movies").alias("set_size"),
        "liker_count",
        (F.col("liker_count") / metrics["likers"]).alias("support"),
    )


def _mine_larger_itemsets(
    likes: DataFrame, pairs: DataFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame of frequent itemsets per size, starting at three movies.

    ``pairs`` are directed edges from a movie to a more popular one, and every frequent itemset is a
    path along them. A user's itemset can therefore only be extended by a frequent pair that the
    same user likes.
    """
    candidate_pairs = lookup(likes, pairs, "movie_id")
    user_pairs = lookup(
        candidate_pairs,
        likes.toDF("user_id", "next_id"),
        ["user_id", "next_id"],
        "left_semi",
    )
    user_pairs = materialize(user_pairs, "held-pairs")
    state = IterationState(likes.sparkSession, "held-sets")
    user_itemsets = user_pairs.selectExpr(
        "user_id", "array(movie_id, next_id) AS movies", "next_id AS movie_id"
    )
    while True:
        candidates, _ = state.save(
            lookup(user_itemsets, user_pairs, USER_MOVIE_KEY).selectExpr(
                "user_id",
                "array_append(movies, next_id) AS movies",
                "next_id AS movie_id",
            )
        )
        counts = aggregate(candidates, "movie_id", "movies", liker_count=F.count("*"))
        frequent_itemsets, metrics = materialize_with_metrics(
            counts.filter(F.col("liker_count") >= min_count),
            "frequent-sets",
            sets=F.count("*"),
        )
        if not metrics["sets"]:
            return
        yield frequent_itemsets.drop("movie_id")
        user_itemsets = lookup(
            candidates, frequent_itemsets, ["movie_id", "movies"], "left_semi"
        )
