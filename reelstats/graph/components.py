"""Connected components of the rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.graph.links import links
from reelstats.operators.lookups import lookup
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import IterationState, frees_scratch, materialize


@frees_scratch
def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """Return each linked movie's component, identified by its minimum movie id, and its size.

    Users only serve to connect movies, so each is first replaced by edges from their movies to
    their lowest movie id. This leaves a much smaller movie-only graph.
    """
    rating_links = materialize(links(ratings), "links")
    min_movie_by_user = materialize(
        aggregate(rating_links, "user_id", low=F.min("movie_id")), "anchors"
    )
    edges = lookup(rating_links, min_movie_by_user, "user_id").selectExpr(
        "movie_id AS high", "low"
    )
    star_edges = _contract_to_stars(edges.filter("high > low").distinct())

    movies = aggregate(
        edges, "high", anchored_users=F.count_if(F.col("high") == F.col("low"))
    )
    components = movies.join(star_edges, "high", "left").selectExpr(
        "high AS movie_id", "coalesce(low, high) AS component_id", "anchored_users"
    )
    components = materialize(components, "components")
    sizes = aggregate(
        components,
        "component_id",
        movie_count=F.count("*"),
        user_count=F.sum("anchored_users"),
    )
    return lookup(components, sizes, "component_id").drop("anchored_users")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``high > low`` edges until each points directly to its component's minimum node.

    The large-star and small-star steps (Kiveris et al. 2014) roughly halve path lengths in each
    iteration, whereas label propagation would advance only one hop at a time.
    """
    state = IterationState(edges.sparkSession, "stars")
    edges, _ = state.save(edges)
    while True:
        edges, _ = state.save(_large_star(edges))
        edges, _ = state.save(_small_star(edges))
        if _is_star_forest(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is lower."""
    with_min_neighbour = lookup(
        edges, _get_min_neighbours(edges).toDF("low", "lowest"), "low", "left"
    )
    return with_min_neighbour.selectExpr(
        "high", "coalesce(lowest, low) AS low"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    with_min_neighbour = lookup(edges, _get_min_neighbours(edges), "high")
    return with_min_neighbour.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, "high", lowest=F.min("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that appears as a ``high`` endpoint has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = aggregate(
        endpoints, "node", edge_count=F.count("*"), is_high=F.bool_or("is_high")
    )
    return nodes.filter("is_high AND edge_count > 1").isEmpty()
