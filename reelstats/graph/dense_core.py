"""K-core decomposition of the bipartite user-movie graph."""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.graph.core_kernels import (
    count_removed_shared_links,
    get_remaining_links,
    get_remaining_users,
)
from reelstats.graph.links import links
from reelstats.graph.packed import PackedLinks
from reelstats.operators.lookups import lookup
from reelstats.operators.totals import MIN_RATINGS, aggregate
from reelstats.runtime.scratch import IterationState, frees_scratch, materialize

BLOCK_LINKS = 500_000

_MEMBER_KEYS = ["member_id", "kind"]
_BUCKETS_PER_BLOCK = 8
# Each bucket is a partition directory, so cap the count and let the buckets grow instead.
_MAX_BUCKETS = 16_384

log = logging.getLogger(__name__)


@frees_scratch
def dense_rating_core(
    ratings: DataFrame,
    min_links: int = MIN_RATINGS,
    block_links: int = BLOCK_LINKS,
    patience: int = 12,
) -> DataFrame:
    """Return the users and movies in the k-core of the rating graph, with k = ``min_links``.

    The k-core is the largest subgraph in which every member (user or movie) has at least k links.

    Links are partitioned once into blocks of ``block_links``. In each iteration, every block prunes
    locally until it converges and reports removed links only for members that may span blocks. If
    a few removals are still cascading after ``patience`` iterations, pruning continues on a
    bucketed table, where each step reads only the buckets of the newly removed members.
    """
    links_df = materialize(links(ratings), "links")
    initial_degrees = materialize(
        _compute_degrees(links_df).withColumnRenamed("core_links", "all_links"),
        "members",
    )
    loop = IterationState(ratings.sparkSession, "core")
    needs_pruning = F.col("core_links").between(1, min_links - 1)
    with PackedLinks(
        links_df, block_links, block_links // _BUCKETS_PER_BLOCK
    ) as packed_links:
        num_buckets = min(_BUCKETS_PER_BLOCK * packed_links.blocks, _MAX_BUCKETS)
        shared_members = initial_degrees.filter(
            f"kind = 'movie' OR all_links > {block_links // _BUCKETS_PER_BLOCK}"
        ).withColumn("core_links", F.col("all_links"))
        for iteration in count(1):
            shared_degrees = _get_shared_degrees(
                packed_links, shared_members, min_links
            )
            removed_counts = packed_links.apply(
                lambda block: count_removed_shared_links(block, min_links),
                "member_id long, kind string, lost long",
                *shared_degrees,
            )
            joined = shared_members.join(
                aggregate(removed_counts, *_MEMBER_KEYS, lost=F.sum("lost")),
                _MEMBER_KEYS,
                "left",
            )
            shared_members, metrics = loop.save(
                joined.selectExpr(
                    *_MEMBER_KEYS, "all_links", "all_links - nvl(lost, 0) AS core_links"
                ),
                short=F.count_if(needs_pruning),
            )
            log.info("%d members still fall short", metrics["short"])
            if (
                not metrics["short"]
                or iteration >= patience
                and metrics["short"] < num_buckets
            ):
                break
        users = packed_links.apply(
            lambda block: get_remaining_users(block, min_links),
            "member_id long, core_links long",
            *shared_degrees,
        )
        members = shared_members.filter("core_links > 0").drop("all_links")
        members = materialize(
            members.unionByName(users.withColumn("kind", F.lit("user"))), "core"
        )
        if metrics["short"]:
            remaining_links = packed_links.apply(
                lambda block: get_remaining_links(block, min_links),
                "user_id long, movie_id long",
                *shared_degrees,
            )
            members = _prune_members(remaining_links, members, min_links, num_buckets)
    return members.join(initial_degrees, _MEMBER_KEYS).select(
        "kind", "member_id", "core_links", "all_links"
    )


def _get_shared_degrees(
    packed_links: PackedLinks, shared_members: DataFrame, min_links: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the degrees of movies and high-degree users to send to the blocks.

    ``links`` holds the member's initial degree, or 0 if the member has been pruned.
    """

    def select_degrees(kind: str) -> DataFrame:
        return shared_members.filter(F.col("kind") == kind).selectExpr(
            f"member_id AS {kind}_id",
            f"if(core_links < {min_links}, 0, all_links) AS links",
        )

    return select_degrees("movie"), (
        packed_links.user_parcels(select_degrees("user"))
        if packed_links.has_busy
        else None
    )


def _compute_degrees(links_df: DataFrame) -> DataFrame:
    endpoints = links_df.selectExpr(
        "stack(2, user_id, 'user', movie_id, 'movie') AS (member_id, kind)"
    )
    return aggregate(endpoints, *_MEMBER_KEYS, core_links=F.count("*"))


def _with_degrees(links_df: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``user_links`` and ``movie_links``, the degrees of each link's endpoints."""
    for kind in ("user", "movie"):
        degrees = members.filter(F.col("kind") == kind).select(
            "member_id", "core_links"
        )
        links_df = lookup(
            links_df, degrees.toDF(f"{kind}_id", f"{kind}_links"), f"{kind}_id"
        )
    return links_df


def _prune_members(
    links_df: DataFrame, members: DataFrame, min_links: int, num_buckets: int
) -> DataFrame:
    """Iteratively remove members with a degree below ``min_links`` and return the rest."""
    bucket = F.pmod(F.xxhash64(*_MEMBER_KEYS), num_buckets)
    adjacency = _with_degrees(links_df, members).selectExpr("""stack(2,
            user_id, 'user', movie_id, 'movie', movie_links,
            movie_id, 'movie', user_id, 'user', user_links
        ) AS (member_id, kind, partner_id, partner_kind, partner_links)""")
    adjacency = materialize(
        adjacency.withColumn("bucket", bucket), "ends", partition_by="bucket"
    )

    # One row per member affected by pruning so far; ``falls`` flags the newly removed ones.
    affected = members.filter(F.col("core_links") < min_links)
    affected = affected.selectExpr("*", "0L AS lost", "true AS falls")
    loop = IterationState(links_df.sparkSession, "cascade")
    is_below_min = F.col("core_links") - F.col("lost") < min_links
    while True:
        affected, metrics = loop.save(
            affected, buckets=F.collect_set(F.when(F.col("falls"), bucket))
        )
        if not metrics["buckets"]:
            break
        candidate_links = adjacency.filter(F.col("bucket").isin(metrics["buckets"]))
        decrements = lookup(
            candidate_links, affected.filter("falls"), _MEMBER_KEYS, "left_semi"
        ).selectExpr("partner_id", "partner_kind", "partner_links", "1L", "false")
        affected = aggregate(
            affected.drop("falls")
            .withColumn("was_short", is_below_min)
            .union(decrements),
            *members.columns,
            lost=F.sum("lost"),
            was_short=F.bool_or("was_short"),
        ).select(
            *members.columns,
            "lost",
            (is_below_min & ~F.col("was_short")).alias("falls"),
        )
    joined = members.join(
        affected.select(*_MEMBER_KEYS, "lost"), _MEMBER_KEYS, "left"
    ).fillna(0)
    return joined.filter(~is_below_min).selectExpr(
        *_MEMBER_KEYS, "core_links - lost AS core_links"
    )
