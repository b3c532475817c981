"""Community detection on the bipartite user-movie graph."""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.graph.community_kernels import (
    added_tallies,
    count_block_subcommunity_links,
    user_parts,
)
from reelstats.graph.links import HIGH_DEGREE_THRESHOLD, links
from reelstats.graph.packed import PackedLinks
from reelstats.operators.lookups import lookup
from reelstats.operators.spread import spread
from reelstats.operators.totals import USER_MOVIE_KEY, aggregate
from reelstats.runtime.scratch import (
    IterationState,
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

# Modularity below this threshold indicates weak community structure.
WEAK_MODULARITY = 0.15

# Maximum subcommunities per community in a coarse attempt. Later attempts split them further.
_COARSE_SUBCOMMUNITIES = 16
# After random initialization, modularity rises slowly for a few passes before structure emerges.
_COARSE_PASSES = 5
# Tolerance: smaller than any real change in a community's surplus, but above rounding error.
_EPSILON = 1e-6

log = logging.getLogger(__name__)


@frees_scratch
def audience_communities(
    ratings: DataFrame,
    min_gain: float = 0.005,
    seed: int = 0,
    max_links: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """Split linked users and movies into communities for as long as bipartite modularity improves.

    All nodes start in one community. Each attempt tries to split every community at once and
    accepts the splits that increase modularity. Coarse attempts start from a few random
    subcommunities and find broad clusters; fine attempts start from one per movie and find small
    ones. They alternate until two consecutive attempts each gain less than ``min_gain``, which is
    guaranteed to happen because modularity cannot exceed 1.

    Links stay in their blocks throughout. Only those of high-degree users (more than ``max_links``
    links) are joined in each pass, which does not change the result.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    rating_links, metrics = materialize_with_metrics(
        links(ratings), "links", links=F.count("*")
    )
    users, movies = (
        materialize(
            aggregate(
                rating_links, key, link_count=F.count("*"), community_id=F.expr("0L")
            ),
            key,
        )
        for key in USER_MOVIE_KEY
    )
    gains = []
    with PackedLinks(rating_links, max_links=max_links) as blocks:
        high_degree_links = None
        if blocks.has_busy:
            high_degree_links = materialize(
                lookup(rating_links, blocks.busy, "user_id", "left_semi"), "busy-links"
            )
        while metrics["links"] and (len(gains) < 2 or max(gains[-2:]) >= min_gain):
            movie_hash = F.xxhash64("movie_id", F.lit(seed), F.lit(len(gains)))
            init_args = (
                (movie_hash, 1)
                if len(gains) % 2
                else (F.pmod(movie_hash, _COARSE_SUBCOMMUNITIES), _COARSE_PASSES)
            )
            users, movies, gain = _split_communities(
                blocks,
                high_degree_links,
                users,
                movies,
                metrics["links"],
                min_gain,
                *init_args,
            )
            gains.append(gain)
            log.info("attempt %d: modularity %.4f", len(gains), sum(gains))
    if gains and sum(gains) < WEAK_MODULARITY:
        log.warning(
            "the audience has no clear communities: modularity %.3f", sum(gains)
        )
    return _to_member_rows("user", users).unionByName(_to_member_rows("movie", movies))


@frees_scratch
def _split_communities(
    blocks: PackedLinks,
    of_busy: DataFrame | None,
    users: DataFrame,
    movies: DataFrame,
    all_links: int,
    min_gain: float,
    first_part: Column,
    min_passes: int,
) -> tuple[DataFrame, DataFrame, float]:
    """Run one split attempt and return the reassigned users and movies and the modularity gain.

    Each pass assigns all users, then all movies, to the best subcommunity of their community with
    the other side held fixed (Barber 2007), until a pass gains less than ``min_gain``.
    ``of_busy`` holds the links of high-degree users, if there are any.
    """
    user_communities = materialize(
        blocks.user_parcels(users.drop("link_count")), "homes"
    )
    assignment_state, count_state = (
        IterationState(users.sparkSession, label) for label in ("parts", "tallies")
    )
    movie_assignments = movies.withColumn(
        "part", F.xxhash64("community_id", first_part)
    )
    modularity = float("-inf")
    for iteration in count(1):
        shares = aggregate(
            movie_assignments, "part", share=_sum_link_counts() / all_links
        )
        movie_subcommunities = lookup(
            movie_assignments.select("movie_id", "community_id", "part"), shares, "part"
        )
        link_counts = _count_subcommunity_links(
            blocks, movie_subcommunities, user_communities
        )
        if of_busy is not None:
            high_degree_assignments, high_degree_counts = _assign_high_degree_users(
                of_busy, users, movie_subcommunities
            )
            link_counts = link_counts.unionByName(high_degree_counts)
        link_counts, _ = count_state.save(link_counts)
        movie_assignments, metrics = assignment_state.save(
            _assign_best_subcommunity(
                movies, _get_movie_candidates(movies, link_counts, all_links)
            ),
            surplus=F.sum("surplus"),
        )
        prev_modularity = modularity
        modularity = metrics["surplus"] / all_links
        if modularity - prev_modularity < (
            min_gain if iteration >= min_passes else _EPSILON / all_links
        ):
            break

    schema = "user_id long, link_count long, community_id long, part long"
    user_assignments = blocks.apply(
        user_parts, schema, movie_subcommunities, user_communities
    )
    user_assignments = user_assignments.withColumn(
        "part", _subcommunity_or_singleton("user_id")
    )
    if of_busy is not None:
        user_assignments = user_assignments.unionByName(high_degree_assignments)
    internal_counts = aggregate(link_counts, "movie_id", links=F.sum("links")).join(
        movies, "movie_id"
    )
    gain = F.expr(
        f"surplus - nvl(inner_links, 0) + user_links / {all_links} * movie_links"
    )
    splits = (
        aggregate(
            movie_assignments,
            "community_id",
            surplus=F.sum("surplus"),
            movie_links=_sum_link_counts(),
        )
        .join(
            aggregate(users, "community_id", user_links=_sum_link_counts()),
            "community_id",
        )
        .join(
            aggregate(internal_counts, "community_id", inner_links=F.sum("links")),
            "community_id",
            "left",
        )
        .select("community_id", gain.alias("gain"))
    )
    accepted_splits, metrics = materialize_with_metrics(
        splits.filter(F.col("gain") > _EPSILON), "splits", gain=F.sum("gain")
    )

    def apply_splits(key: str, assignments: DataFrame) -> DataFrame:
        community_expr = "if(gain IS NULL, community_id, part) AS community_id"
        members = lookup(
            assignments, accepted_splits, "community_id", "left"
        ).selectExpr(key, "link_count", community_expr)
        return materialize(members, "members")

    return (
        *map(apply_splits, USER_MOVIE_KEY, (user_assignments, movie_assignments)),
        (metrics["gain"] or 0) / all_links,
    )


def _count_subcommunity_links(
    blocks: PackedLinks, movie_subcommunities: DataFrame, user_communities: DataFrame
) -> DataFrame:
    """Assign users to one of their movies' subcommunities, then sum links with `added_tallies`."""
    num_shards = blocks.blocks
    partial_counts = blocks.apply(
        lambda block: count_block_subcommunity_links(block, num_shards),
        "shelf int, tallies binary",
        movie_subcommunities,
        user_communities,
    )
    by_shard = partial_counts.repartitionById(num_shards, F.col("shelf")).groupBy(
        "shelf"
    )
    return by_shard.applyInArrow(added_tallies, "movie_id long, part long, links long")


def _assign_high_degree_users(
    of_busy: DataFrame, users: DataFrame, movie_subcommunities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return subcommunity assignments and link counts for users whose links may span blocks.

    This is the join-based equivalent of `user_parts` and `_count_subcommunity_links`.
    """
    internal_links = lookup(
        lookup(of_busy, users, "user_id"),
        movie_subcommunities,
        ["movie_id", "community_id"],
    )
    candidates = aggregate(
        internal_links, "user_id", "part", "share", links=F.count("*")
    )
    high_degree_users = users.join(of_busy.select("user_id").distinct(), "user_id")
    assignments = materialize(
        _assign_best_subcommunity(high_degree_users, candidates).drop("surplus"),
        "busy-parts",
    )
    labelled_links = lookup(
        internal_links.select(*USER_MOVIE_KEY), assignments, "user_id"
    )
    link_counts = aggregate(labelled_links, "movie_id", "part", links=F.count("*"))
    total_degrees = aggregate(assignments, "part", links=_sum_link_counts())
    return assignments, link_counts.unionByName(total_degrees, allowMissingColumns=True)


def _get_movie_candidates(
    movies: DataFrame, link_counts: DataFrame, all_links: int
) -> DataFrame:
    """Return ``movie_id, part, links, share`` for each movie's candidate subcommunities.

    A candidate is pruned before the join with the shares if it trails the movie's most linked
    subcommunity by more than the largest share could offset.
    """
    shares, metrics = materialize_with_metrics(
        aggregate(
            link_counts.filter("movie_id IS NULL"),
            "part",
            share=F.sum("links") / all_links,
        ),
        "shares",
        largest=F.zeroifnull(F.max("share")),
    )
    by_movie = spread(link_counts.filter("movie_id IS NOT NULL"), "movie_id", fan_out=2)
    candidates = aggregate(by_movie, "movie_id", "part", links=F.sum("links"))
    gap_to_max = F.max("links").over(Window.partitionBy("movie_id")) - F.col("links")
    viable_candidates = (
        candidates.withColumn("lead", gap_to_max)
        .join(movies, "movie_id")
        .filter(F.col("lead") <= F.col("link_count") * metrics["largest"] + _EPSILON)
    )
    return lookup(viable_candidates.select(candidates.columns), shares, "part")


def _assign_best_subcommunity(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each member the ``part`` with the highest ``surplus`` (actual - expected links)."""
    key = members.columns[0]
    scored_candidate = F.struct(
        F.expr("nvl(links - link_count * share, 0) AS surplus"),
        _subcommunity_or_singleton(key).alias("part"),
    )
    member_candidates = members.join(candidates, key, "left")
    best = aggregate(member_candidates, *members.columns, best=F.max(scored_candidate))
    return best.select(*members.columns, "best.*")


def _subcommunity_or_singleton(key: str) -> Column:
    """Return ``part``, or a singleton subcommunity id if a member has no intra-community links."""
    return F.expr(f"nvl(part, xxhash64('{key}', {key}))")


def _sum_link_counts() -> Column:
    return F.sum("link_count")


def _to_member_rows(kind: str, members: DataFrame) -> DataFrame:
    return members.selectExpr(
        f"'{kind}' AS kind", f"{kind}_id AS member_id", "link_count", "community_id"
    )
