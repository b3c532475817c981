"""Tests for nearest neighbour search against a brute-force scan."""

import math
from collections import defaultdict

import numpy as np
import pytest

from reelstats.llm.kdtree import KdTree
from reelstats.llm.neighbours import (
    BlockIndex,
    Projection,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tests.llm.corpora import make_embeddings_df, with_clashing_columns
from tests.support import assert_same_rows


def clustered(random, rows, dimension=32):
    centres = random.standard_normal((40, dimension))[random.integers(40, size=rows)]
    vectors = centres + 0.1 * random.standard_normal((rows, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def with_hot_vector(random, rows):
    vectors = random.standard_normal((rows, 16))
    vectors[::3] = vectors[0]
    return vectors


def with_uneven_norms(random, rows):
    return random.standard_normal((rows, 32)) * random.gamma(2, size=(rows, 1))


@pytest.mark.parametrize("shape", [clustered, with_hot_vector, with_uneven_norms])
def test_search_has_high_recall_and_exact_scores(at_scale, shape):
    vectors = shape(np.random.default_rng(1), 3000)
    df = make_embeddings_df(at_scale, enumerate(vectors.tolist()))
    queries_df = df.filter("vec_id % 20 = 0")
    neighbours_by_query = defaultdict(list)
    for row in find_nearest_neighbours(df, queries_df, 10, block_rows=300).collect():
        neighbours_by_query[row.query_id].append(row[1:])
    assert neighbours_by_query.keys() == set(range(0, 3000, 20))

    hits = 0
    for query_id, rows in neighbours_by_query.items():
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        ranks, ids, scores = map(list, zip(*sorted(rows)))
        assert ranks == list(range(1, 11)) and len(set(ids)) == 10
        assert np.allclose(scores, exact_scores[ids], rtol=1e-12)
        assert ids == sorted(ids, key=lambda vec_id: (-exact_scores[vec_id], vec_id))
        hits += len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:10]))
    assert hits / (10 * len(neighbours_by_query)) >= 0.95


def test_early_stopping_skips_most_of_clustered_block():
    rng = np.random.default_rng(2)
    vectors = clustered(rng, 8000)
    projection = Projection(
        rng.standard_normal((33, 8)), 1.0, chi_square_quantile(0.97, 8)
    )
    index = BlockIndex(np.arange(8000), vectors, projection)
    for query_id in range(50):
        assert len(index.search(query_id, vectors[query_id], 10)[0]) == 10
    assert index.verified < 0.1 * 50 * 8000


@pytest.mark.parametrize(("rows", "depth"), [(0, 0), (3, 4), (5000, 5)])
def test_kdtree_yields_all_points_in_distance_order(rows, depth):
    points = np.random.default_rng(3).integers(20, size=(rows, 3)).astype(float)
    batches = list(KdTree(points, depth).nearest_first(np.full(3, 7.5)))
    order = [row for batch, _ in batches for row in batch]
    assert sorted(order) == list(range(rows))
    assert (np.diff(((points[order] - 7.5) ** 2).sum(axis=1)) >= 0).all()


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 8) == pytest.approx(20.090, abs=1e-3)


def test_handles_edge_cases(spark):
    rows = [(1, [1, 0]), (2, [0, 2]), (3, [-1, 0]), (3, [-1, 0]), (None, [1, 1])]
    rows += [(4, None), (5, [])]
    rows += [
        (6, [0, 0]),
        (7, [1, None]),
        (8, [math.nan, 1]),
        (9, [1, -math.inf]),
        (10, [1, 1, 1]),
    ]
    df = with_clashing_columns(make_embeddings_df(spark, rows))
    expected = [
        (1, 1, 2, 0.0),
        (1, 2, 3, -1.0),
        (1, 3, 3, -1.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
        (2, 3, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -1.0),
    ]
    assert_same_rows(find_nearest_neighbours(df, df), expected)
    assert (
        find_nearest_neighbours(
            make_embeddings_df(spark, []), make_embeddings_df(spark, [(1, [1])])
        ).collect()
        == []
    )
