"""Exact maximum inner product search for each user's top unseen movies, pruning most candidates.

Movies are sorted by vector norm and then by direction, and split into blocks. The first block holds
the largest norms, which score high for many users. It gives each user a threshold (``floor``): a
lower bound on their k-th best score. A user probes any other block only if the upper bounds from
its maximum norm and its bounding box both meet that threshold.

Consecutive blocks form a band. A user's vector is shuffled once per band, however many of its blocks
they probe, and only their top movies across the whole band are returned.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.vectors import dot
from reelstats.operators.kernels import find_top_movies_in_band, find_candidate_blocks
from reelstats.operators.lookups import lookup
from reelstats.operators.ordering import top_per_group, with_rank
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import materialize

# A task scores one band for about this many users.
_USERS_PER_BUCKET = 8192


def find_top_unseen_movies(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame,
    dimensions: int,
    k: int,
    min_block_size: int = 256,
) -> DataFrame:
    """Return ``user_id, movie_id, score, rank_no`` for up to ``k`` movies per user. Ties go to the lower id.

    Block size and block count grow with the square root of the catalogue size, as does the bounds
    table sent to every task: 14 MB for ten billion movies in 8 dimensions.

    Args:
        users: A materialized table of ``user_id, vector``.
        movies: A materialized table of ``movie_id, vector``.
        seen: The ``user_id, movie_id`` pairs to exclude.
    """
    movie_count = movies.count()
    block_size = max(min_block_size, math.isqrt(movie_count))
    band_size = math.isqrt(movie_count // block_size) + 1
    movies = movies.withColumn("length", F.sqrt(dot("vector", "vector", dimensions)))
    order = [
        F.desc(F.floor(2 * F.log2("length"))),
        _direction_code(dimensions),
        "movie_id",
    ]
    movies = with_rank(movies, order).withColumn(
        "block", F.expr(f"(rank_no - 1) DIV {block_size}")
    )
    movies = movies.withColumn("band", _band_index(F.col("block"), band_size))
    seen_with_band = lookup(seen, movies.select("movie_id", "band"), "movie_id")
    seen = aggregate(seen_with_band, "user_id", "band", seen=F.collect_set("movie_id"))
    seen = materialize(seen, "seen")

    def search_blocks(queries: DataFrame) -> DataFrame:
        bands = F.array_distinct(
            F.transform("blocks", lambda block: _band_index(block, band_size))
        )
        blocks_in_band = F.filter(
            "blocks", lambda block: _band_index(block, band_size) == F.col("band")
        )
        probes = queries.withColumn("band", F.explode(bands)).withColumn(
            "blocks", blocks_in_band
        )
        bucket_counts = aggregate(
            probes, "band", lanes=F.ceil(F.count("*") / _USERS_PER_BUCKET)
        )
        bucket_counts = F.broadcast(materialize(bucket_counts, "lanes"))
        bucketed_users = lookup(
            probes.join(seen, ["user_id", "band"], "left"), bucket_counts, "band"
        )
        bucketed_users = bucketed_users.withColumn(
            "lane", F.pmod(F.xxhash64("user_id"), "lanes")
        )
        replicated_movies = lookup(movies, bucket_counts, "band").selectExpr(
            "movie_id",
            "vector",
            "block",
            "band",
            "explode(sequence(0, lanes - 1)) AS lane",
        )
        return (
            bucketed_users.groupBy("band", "lane")
            .cogroup(replicated_movies.groupBy("band", "lane"))
            .applyInArrow(
                lambda band_users, band_movies: find_top_movies_in_band(
                    band_users, band_movies, k
                ),
                "user_id long, movie_id long, score double",
            )
        )

    no_threshold = F.lit(-math.inf)
    initial_candidates = search_blocks(
        users.withColumns({"floor": no_threshold, "blocks": F.expr("array(0L)")})
    )
    initial_candidates = materialize(initial_candidates, "first-picks")
    thresholds = aggregate(
        initial_candidates, "user_id", floor=F.when(F.count("*") == k, F.min("score"))
    )

    components = [F.col("vector")[n] for n in range(dimensions)]
    bounds = aggregate(
        movies.filter("block > 0"),
        "block",
        length=F.max("length"),
        low=F.array(*map(F.min, components)),
        high=F.array(*map(F.max, components)),
    ).toArrow()
    candidate_blocks_udf = F.arrow_udf(
        lambda *columns: find_candidate_blocks(*columns, bounds), "array<long>"
    )
    queries = (
        users.join(thresholds, "user_id", "left")
        .withColumn("floor", F.coalesce("floor", no_threshold))
        .withColumn("blocks", candidate_blocks_udf("vector", "floor"))
    )
    candidates = initial_candidates.union(search_blocks(materialize(queries, "visits")))
    return top_per_group(candidates, ["user_id"], [F.desc("score"), "movie_id"], k)


def _band_index(block: Column, band_size: int) -> Column:
    """Return the block's band index. The first block has its own band."""
    return F.ceil(block / band_size)


def _direction_code(dimensions: int) -> Column:
    """Encode a vector's direction as its component signs, then flags for magnitudes above the RMS."""
    signs = (f"vector[{n}] > 0" for n in range(dimensions))
    magnitude_flags = (
        f"abs(vector[{n}]) > length / sqrt({dimensions})" for n in range(dimensions)
    )
    return F.expr(f"array({', '.join([*signs, *magnitude_flags])})")
