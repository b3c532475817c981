"""Movie similarity, user similarity and item-based recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.graph.links import build_like_links, links, build_mean_rating_links
from reelstats.operators.lookups import lookup
from reelstats.operators.ordering import top_per_group
from reelstats.operators.overlaps import overlaps
from reelstats.operators.spread import spread
from reelstats.operators.totals import (
    MIN_RATINGS,
    USER_MOVIE_KEY,
    aggregate,
    filter_valid_ratings,
)
from reelstats.runtime.scratch import frees_scratch, materialize

# Two users are a candidate pair if their MinHash signatures match on enough LSH bands. The
# probability is 0.999 at a Jaccard similarity of 0.8, 0.09 at 0.5 and 0.000002 at 0.2.
BANDS = 32
HASHES_PER_BAND = 6
MIN_EQUAL_BANDS = 2


@frees_scratch
def movie_pair_similarity(
    ratings: DataFrame, min_common: int = MIN_RATINGS
) -> DataFrame:
    """Compute the cosine similarity of movie pairs with at least ``min_common`` common raters."""
    votes = build_mean_rating_links(
        spread(filter_valid_ratings(ratings, *USER_MOVIE_KEY), *USER_MOVIE_KEY)
    )
    memberships = votes.selectExpr(
        "user_id AS group", "movie_id AS member", "vote AS weight"
    )
    return overlaps(materialize(memberships, "votes"), min_common).selectExpr(
        "least(member_a, member_b) AS movie_a",
        "greatest(member_a, member_b) AS movie_b",
        "shared AS common_raters",
        "try_divide(product, norm_a * norm_b) AS cosine",
    )


@frees_scratch
def also_liked_recommendations(
    ratings: DataFrame, count: int = 5, neighbours: int = 10, min_common: int = 2
) -> DataFrame:
    """Recommend the unseen movies that appear most often as neighbours of a user's liked movies.

    A movie's nearest neighbours are ranked by the Jaccard similarity of the users who like them.
    """
    likes = materialize(build_like_links(ratings), "likes")
    memberships = likes.selectExpr(
        "user_id AS group", "movie_id AS member", "1D AS weight"
    )
    directed_pairs = overlaps(memberships, min_common, closest=neighbours).select(
        F.expr(
            "stack(2, member_a, member_b, member_b, member_a) AS (movie_id, neighbour)"
        ),
        _jaccard("shared").alias("overlap"),
    )
    top_neighbours = top_per_group(
        directed_pairs, ["movie_id"], [F.desc("overlap"), "neighbour"], neighbours
    )
    neighbour_lists = materialize(
        aggregate(top_neighbours, "movie_id", ids=F.collect_list("neighbour")),
        "closest",
    )
    candidates = lookup(likes, neighbour_lists, "movie_id").selectExpr(
        "user_id", "ids", "false AS is_seen"
    )
    # Aggregate the seen movies together with the votes to avoid an anti join.
    seen = ratings.dropna(subset=list(USER_MOVIE_KEY)).selectExpr(
        "user_id", "array(movie_id)", "true"
    )
    # Shuffle one neighbour array per like, then explode, count and rank within each partition.
    exploded = spread(candidates.union(seen), "user_id", fan_out=2).selectExpr(
        "user_id", "explode(ids) AS movie_id", "is_seen"
    )
    vote_counts = aggregate(
        exploded, *USER_MOVIE_KEY, votes=F.count("*"), is_seen=F.bool_or("is_seen")
    )
    unseen = vote_counts.filter("NOT is_seen")
    recommendations = top_per_group(
        unseen, ["user_id"], [F.desc("votes"), "movie_id"], count
    )
    return recommendations.select("user_id", "rank_no", "movie_id", "votes")


@frees_scratch
def lookalike_raters(
    ratings: DataFrame, min_movies: int = 10, min_jaccard: float = 0.8
) -> DataFrame:
    """Find pairs of users who rated nearly the same movies.

    MinHash LSH generates candidate pairs, whose Jaccard similarity is then computed exactly. There
    are no false positives, and the false negative rate is about 0.1% at a similarity of exactly
    0.8. The bands are not tuned for a lower ``min_jaccard``.
    """
    links_df = materialize(
        links(spread(filter_valid_ratings(ratings, *USER_MOVIE_KEY), *USER_MOVIE_KEY)),
        "links",
    )
    degrees = aggregate(spread(links_df, "user_id"), "user_id", size=F.count("*"))
    active_users = materialize(
        degrees.filter(F.col("size") >= min_movies), "active-raters"
    )
    buckets = materialize(
        _assign_lsh_buckets(lookup(links_df, active_users, "user_id", "left_semi")),
        "buckets",
    )
    candidates = overlaps(buckets, MIN_EQUAL_BANDS).selectExpr(
        "least(member_a, member_b) AS user_a", "greatest(member_a, member_b) AS user_b"
    )

    links_a = links_df.selectExpr("user_id AS user_a", "movie_id")
    candidate_links = lookup(links_a, materialize(candidates, "candidates"), "user_a")
    links_b = links_df.selectExpr("user_id AS user_b", "movie_id")
    common_movies = lookup(candidate_links, links_b, ["user_b", "movie_id"])
    pairs = aggregate(common_movies, "user_a", "user_b", common_movies=F.count("*"))
    for side in "ab":
        pairs = lookup(
            pairs, active_users.toDF(f"user_{side}", f"size_{side}"), f"user_{side}"
        )
    return pairs.select(
        "user_a", "user_b", "common_movies", _jaccard("common_movies").alias("jaccard")
    ).filter(F.col("jaccard") >= min_jaccard)


def _assign_lsh_buckets(links_df: DataFrame) -> DataFrame:
    """Assign each user to one LSH bucket per band.

    Repartitioning by user first lets each task compute the complete MinHash values for a bounded
    number of users.
    """
    minhashes = (
        F.min(F.xxhash64("movie_id", "band", F.lit(seed)))
        for seed in range(HASHES_PER_BAND)
    )
    bands = F.explode(F.sequence(F.lit(1), F.lit(BANDS)))
    banded_links = spread(links_df, "user_id", fan_out=2).withColumn("band", bands)
    buckets = aggregate(banded_links, "user_id", "band", bucket=F.xxhash64(*minhashes))
    return buckets.selectExpr("bucket AS group", "user_id AS member", "1D AS weight")


def _jaccard(intersection_col: str) -> Column:
    return F.col(intersection_col) / (
        F.col("size_a") + F.col("size_b") - F.col(intersection_col)
    )
