"""Test the iterative graph algorithms against dense linear algebra and brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.graph import queries
from reelstats.graph.bundles import frequent_liked_sets
from reelstats.graph.communities import audience_communities
from reelstats.graph.components import rating_graph_components
from reelstats.graph.dense_core import dense_rating_core
from reelstats.graph.links import LinkBlocks
from reelstats.graph.similarity import lookalike_raters
from reelstats.registry import discover_queries
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_executed_plan,
    make_df,
    make_ratings_df,
    records_moved,
    settings,
    get_shuffle_partitionings,
    fetch_sql_rows,
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the small and edge-case data directories."""
    return request.getfixturevalue(request.param)


def one_hot_encode(ids):
    """Return the distinct IDs and a one-hot matrix with one row per input ID."""
    unique_ids, indices = np.unique(ids, return_inverse=True)
    return unique_ids.tolist(), np.eye(len(unique_ids))[indices]


def build_movie_score_rows(movies, movie_one_hot, *scores):
    """Build ``(movie_id, input_row_count, *scores)`` rows."""
    counts = movie_one_hot.sum(axis=0).astype(int)
    return zip(
        movies, counts.tolist(), *(score.tolist() for score in scores), strict=True
    )


def compute_expected_k_core(links, min_degree):
    """Compute the k-core by brute force, in the query's output format."""
    edges = [(("user", user), ("movie", movie)) for user, movie in set(links)]
    initial_degrees = degrees = Counter(node for edge in edges for node in edge)
    while any(degree < min_degree for degree in degrees.values()):
        edges = [
            edge for edge in edges if all(degrees[node] >= min_degree for node in edge)
        ]
        degrees = Counter(node for edge in edges for node in edge)
    return [(*node, degree, initial_degrees[node]) for node, degree in degrees.items()]


def test_adjusted_means_match_least_squares_solution(spark, data_dir):
    sql = """
        SELECT user_id, movie_id, rating FROM counted
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"""
    user_ids, movie_ids, ratings = zip(*fetch_sql_rows(data_dir, sql), strict=True)
    movies, movie_one_hot = one_hot_encode(movie_ids)
    design = np.hstack([movie_one_hot, one_hot_encode(user_ids)[1]])
    mean = np.mean(ratings)
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    biases = np.linalg.solve(normal_matrix, design.T @ (ratings - mean))[: len(movies)]

    result = queries.leniency_adjusted_means(spark, data_dir)
    assert_same_rows(
        result,
        build_movie_score_rows(movies, movie_one_hot, mean + biases),
        tolerance=1e-6,
    )


def test_walk_rank_matches_stationary_distribution(spark, data_dir):
    liked_edges = fetch_sql_rows(
        data_dir, "SELECT user_id, movie_id FROM links WHERE liked"
    )
    user_ids, movie_ids = zip(*liked_edges, strict=True)
    movies, movie_one_hot = one_hot_encode(movie_ids)
    likes = movie_one_hot.T @ one_hot_encode(user_ids)[1]
    transition = (likes / likes.sum(axis=1, keepdims=True)) @ (
        likes / likes.sum(axis=0)
    ).T
    scores = np.linalg.solve(
        np.eye(len(movies)) - 0.85 * transition.T, np.full(len(movies), 0.15)
    )

    result = queries.movie_walk_rank(spark, data_dir)
    assert_same_rows(
        result, build_movie_score_rows(movies, movie_one_hot, scores), tolerance=1e-6
    )


def test_trust_weighted_scores_match_five_reweighting_iterations(spark, data_dir):
    vote_rows = fetch_sql_rows(data_dir, "SELECT user_id, movie_id, vote FROM links")
    user_ids, movie_ids, votes = zip(*vote_rows, strict=True)
    (movies, movie_one_hot), (_, user_one_hot) = one_hot_encode(
        movie_ids
    ), one_hot_encode(user_ids)
    unweighted = weighted = votes @ movie_one_hot / movie_one_hot.sum(axis=0)
    for _ in range(5):
        user_mse = (
            (votes - movie_one_hot @ weighted) ** 2
            @ user_one_hot
            / user_one_hot.sum(axis=0)
        )
        weights = user_one_hot @ (1 / (1 + user_mse))
        weighted = (weights * votes) @ movie_one_hot / (weights @ movie_one_hot)

    result = queries.trust_weighted_movie_scores(spark, data_dir)
    assert_same_rows(
        result, build_movie_score_rows(movies, movie_one_hot, unweighted, weighted)
    )


def test_link_totals_are_correct_for_high_and_low_degree_users(spark):
    edges = [(user, movie) for user in range(1, 7) for movie in range(user)]
    values = make_df(
        spark, [(movie, 2**movie) for movie in range(6)], "movie_id bigint, n bigint"
    )
    edges_df = make_df(spark, edges, "user_id bigint, movie_id bigint")
    with LinkBlocks(edges_df, "user_id", max_links=3) as blocks:
        result = blocks.with_totals(values, total=F.sum("n"))
        assert_same_rows(
            result, [(user, movie, 2**movie, 2**user - 1) for user, movie in edges]
        )


def test_link_totals_do_not_shuffle_cached_edges(spark):
    edges_df = spark.range(1000).selectExpr(
        "id DIV 10 AS user_id", "id % 17 AS movie_id"
    )
    values = spark.range(17).selectExpr("id AS movie_id", "id AS n")
    with settings(spark, NO_BROADCAST_CONF), LinkBlocks(edges_df, "user_id") as blocks:
        result = blocks.with_totals(values, total=F.sum("n"))
        plan_above_scan, _ = get_executed_plan(result).split("InMemoryTableScan")
        assert "Exchange" not in plan_above_scan and "Sort" not in plan_above_scan
        assert not any(
            "user_id" in partitioning
            for partitioning in get_shuffle_partitionings(result)
        )


def test_frequent_itemsets_include_all_subsets_and_exclude_infrequent_supersets(spark):
    itemset = (-2, 9, 10, 100, 2**40)
    triangle = (1, 2, 3)
    baskets = [itemset] * 3 + 3 * list(combinations(triangle, 2)) + [triangle] * 2
    ratings = [(user, movie) for user, basket in enumerate(baskets) for movie in basket]
    counts = Counter(
        subset
        for basket in baskets
        for n in range(1, 6)
        for subset in combinations(basket, n)
    )
    expected = [
        ("|".join(map(str, subset)), len(subset), count, count / len(baskets))
        for subset, count in counts.items()
        if count >= 3
    ]
    assert_same_rows(
        frequent_liked_sets(make_ratings_df(spark, ratings), min_likers=3), expected
    )


def test_long_chain_is_one_connected_component(spark):
    movies = random.Random(1).sample(range(100, 400), 300)
    chain = [
        (user, movie) for user, pair in enumerate(pairwise(movies)) for movie in pair
    ]
    # Movie 5 only shares its ID with a user in the chain, and a null rating creates no edge.
    disconnected = [(1000, 5), (1000, 100, None)]
    expected = [(movie, 100, 300, 299) for movie in movies] + [(5, 5, 1, 1)]
    assert_same_rows(
        rating_graph_components(make_ratings_df(spark, chain + disconnected)), expected
    )


def test_k_core_matches_brute_force(spark, data_dir):
    edges = fetch_sql_rows(data_dir, "SELECT user_id, movie_id FROM links")
    assert_same_rows(
        queries.dense_rating_core(spark, data_dir), compute_expected_k_core(edges, 5)
    )


def test_k_core_pruning_cascades_along_chain(spark):
    square = list(product([0, 1], repeat=2))
    chain = [(user, movie) for user in range(2, 6) for movie in (user - 1, user)]
    core = dense_rating_core(
        make_ratings_df(spark, square + chain + chain), min_links=2
    )
    assert_same_rows(core, compute_expected_k_core(square + chain, 2))
    assert core.count() == 4


@pytest.mark.parametrize(("steps", "block_links"), [(400, 10**6), (40, 400)])
def test_deep_k_core_pruning_does_not_rescan_all_edges_each_iteration(
    spark, steps, block_links
):
    squares = [
        (-user, -(user // 2 * 2 + side)) for user in range(1000) for side in (0, 1)
    ]
    edges = squares + [
        (user, user - offset) for user in range(1, steps // 2 + 1) for offset in (0, 1)
    ]
    with records_moved(spark) as metrics:
        core = dense_rating_core(make_ratings_df(spark, edges), 2, block_links)
        assert_same_rows(core, compute_expected_k_core(edges, 2))
    assert metrics["read"] < 20 * len(edges)


def test_community_detection_separates_all_planted_groups(spark):
    groups = range(40)
    biclique = list(product(range(6), range(4)))
    edges = [
        (10 * n + user, 10 * n + movie) for n in groups for user, movie in biclique
    ]
    bridges = [(10 * n, 10 * (n - 1)) for n in groups[1:]]
    members = audience_communities(make_ratings_df(spark, edges + bridges)).collect()
    assignments = {(row.member_id // 10, row.community_id) for row in members}
    assert (
        len(assignments)
        == len({community for _, community in assignments})
        == len(groups)
    )


def test_communities_have_high_modularity(spark, small_dir):
    edges = fetch_sql_rows(small_dir, "SELECT user_id, movie_id FROM links")
    members = queries.audience_communities(spark, small_dir).collect()
    assert_same_rows(
        [row[:3] for row in members],
        [row[:3] for row in compute_expected_k_core(edges, 1)],
    )

    labels = {(row.kind, row.member_id): row.community_id for row in members}
    edge_labels = [
        (labels["user", user], labels["movie", movie]) for user, movie in edges
    ]
    user_degrees, movie_degrees = (
        Counter(side) for side in zip(*edge_labels, strict=True)
    )
    null_model = sum(
        user_degrees[community] * movie_degrees[community] for community in user_degrees
    )
    assert (
        sum(a == b for a, b in edge_labels) / len(edges) - null_model / len(edges) ** 2
        >= 0.25
    )


def test_lookalike_raters_have_high_recall_and_exact_jaccard_similarity(spark):
    rng = random.Random(2)
    rated = {
        user: {0, *rng.sample(range(1, 200), rng.randint(5, 30))} for user in range(150)
    }
    for group in range(1, 5):
        shared_movies = rng.sample(range(200), 20)
        for account in range(12):
            rated[group * 1000 + account] = set(
                rng.sample(shared_movies, rng.randint(16, 20))
            )
    rated |= {
        -1: set(range(9)),
        -2: set(range(9)),
        -3: set(range(10)),
        -4: set(range(10)),
    }
    expected = {
        (
            a,
            b,
            len(rated[a] & rated[b]),
            len(rated[a] & rated[b]) / len(rated[a] | rated[b]),
        )
        for a, b in combinations(
            sorted(user for user in rated if len(rated[user]) >= 10), 2
        )
        if len(rated[a] & rated[b]) / len(rated[a] | rated[b]) >= 0.8
    }
    rows = [(user, movie) for user, movies in rated.items() for movie in movies]
    dirty_rows = [
        (-1, None),
        (-2, None),
        (None, 1),
        (-3, 77, float("nan")),
        *rows[-40:],
    ]

    actual = [
        tuple(row)
        for row in lookalike_raters(make_ratings_df(spark, rows + dirty_rows)).collect()
    ]
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.98 * len(expected) > 100


def test_queries_return_no_rows_for_empty_input(spark, empty_dir):
    for name, query in discover_queries(queries).items():
        assert query(spark, empty_dir).collect() == [], name
