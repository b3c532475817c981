"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from reelstats.llm.binary_codes import fit_quantiser
from reelstats.llm.embedding_dedup import near_duplicate_vectors
from reelstats.llm.support.vectors import normalise_rows
from tests.llm.corpora import (
    find_connected_components,
    make_embeddings_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records_moved

# (vector count, cosine similarity to the centre) pairs that define one oversized cluster.
SKEWED_GROUP = [(300, 0.995), (1, 0.972)]


def generate_vectors_with_similarity(rng, vectors, cosine):
    unit_vectors = normalise_rows(vectors)
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_expected_groups(vectors):
    adjacency = normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.9
    groups = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, degrees[vec_id], min(group), vec_id == min(group))
        for vec_id, group in groups.items()
    ]


@pytest.mark.parametrize("part_rows", [1024, 40])
def test_skewed_group_chain_and_duplicates_match_brute_force(at_scale, part_rows):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((600, 64))
    # The border vector lies outside the clique but is a near-duplicate of every member.
    clique, border = (
        generate_vectors_with_similarity(rng, np.tile(base_vectors[0], (n, 1)), c)
        for n, c in SKEWED_GROUP
    )
    angles = 0.25 * np.arange(8)[:, None]
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    duplicates = [clique[:20], 3 * base_vectors[:50], chain[:2]]
    vectors = rng.permutation(
        np.vstack([base_vectors, clique, border, chain, *duplicates])
    )
    df = make_embeddings_df(at_scale, enumerate(vectors.tolist()))
    assert_same_rows(
        near_duplicate_vectors(df, part_rows=part_rows),
        compute_expected_groups(vectors),
    )


def test_large_near_duplicate_cluster_does_not_inflate_shuffle(spark):
    rng = np.random.default_rng(4)
    cluster = generate_vectors_with_similarity(
        rng, np.tile(rng.standard_normal(64), (3000, 1)), 0.995
    )
    df = make_embeddings_df(
        spark, enumerate(cluster.tolist() + rng.normal(size=(6000, 64)).tolist())
    )
    with records_moved(spark) as metrics:
        actual = (
            near_duplicate_vectors(df, part_rows=50)
            .select("vec_id", "n_links")
            .collect()
        )
    assert dict(actual) == {vec_id: 2999 * (vec_id < 3000) for vec_id in range(9000)}
    assert metrics["shuffled"] < 50 * 9000


@pytest.mark.parametrize(("dimension", "offset"), [(64, 0), (64, 1.2), (300, 0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension, offset):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((800, dimension)) + offset
    above = generate_vectors_with_similarity(rng, base_vectors[:400], 0.9001)
    below = generate_vectors_with_similarity(rng, base_vectors[400:], 0.8999)
    vectors = np.vstack([base_vectors, above, below])
    actual = sorted(
        near_duplicate_vectors(
            make_embeddings_df(spark, enumerate(vectors.tolist()))
        ).collect()
    )
    degrees, expected_degrees = (
        [row[1] for row in rows]
        for rows in (actual, sorted(compute_expected_groups(vectors)))
    )
    assert np.less_equal(degrees, expected_degrees).all()
    assert sum(degrees) >= 0.95 * sum(expected_degrees)


def test_quantiser_has_balanced_bits_and_lower_loss_than_random_rotations():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((4000, 32)) * np.geomspace(1, 0.2, 32) + 0.5
    quantiser = fit_quantiser(vectors, rng)
    assert np.abs(quantiser.bits(vectors).mean(axis=0) - 0.5).max() < 0.1
    centred = normalise_rows(vectors) - quantiser.centre
    rotations = [np.linalg.qr(rng.standard_normal((32, 32))).Q for _ in range(10)]
    margins = [np.abs(centred @ rotation).mean() for rotation in rotations]
    assert np.abs(centred @ quantiser.planes).mean() > max(margins)


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 0, 0],
    ]
    rows = [
        (1, [1e-200, 0]),
        (2, [1e200, 1e199]),
        (None, [1, 0.1]),
        (3, [0, 1]),
        (3, [0, 1]),
    ]
    rows += [(None, [-1, 0]), *enumerate(invalid_vectors, 10)]
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 2, 1, False),
        (None, 0, None, False),
    ]
    expected += [(3, 1, 3, True)] * 2 + [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 18)
    ]
    df = with_clashing_columns(make_embeddings_df(spark, rows))
    assert_same_rows(near_duplicate_vectors(df), expected)
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
