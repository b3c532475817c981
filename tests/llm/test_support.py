"""Tests for the helpers shared by the corpus operators."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelstats.llm.support.arrays import (
    slice_by_bytes,
    to_byte_buffer,
    rebatch_by_group,
)
from reelstats.llm.support.components import with_roots
from reelstats.llm.support.tiles import NO_CLIQUE, with_tiles
from reelstats.llm.support.training import sample_labelled_docs, minimise_lbfgs
from reelstats.llm.support.words import classify_bytes, find_words, hash_words
from tests.llm.corpora import find_connected_components, make_documents_df
from tests.support import make_df, collect_rows


@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
def test_no_group_is_split_between_batches(keys, batch_rows):
    table = pa.table({"key": sorted(keys)})
    actual = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(table.to_batches(batch_rows), "key")
    ]
    assert sum(actual, []) == sorted(keys)
    assert all(a[-1] < b[0] for a, b in pairwise(actual))


def test_slice_by_bytes_does_not_split_oversized_text():
    texts = pa.array(["ab", "", "cd", "efghijk", "l"])
    actual = [texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, 4)]
    assert actual == [["ab", "", "cd"], ["efghijk"], ["l"]]


@given(st.lists(st.text("abé語 .", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    starts, ends, rows = find_words(classify_bytes(data, str.isalpha), offsets)
    words = [data[start:end].tobytes().decode() for start, end in zip(starts, ends)]
    tokenized = (text.replace(".", " ").split() for text in texts)
    assert list(zip(rows, words)) == [
        (row, w) for row, tokens in enumerate(tokenized) for w in tokens
    ]
    hashes = hash_words(data, starts, ends).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_finds_connected_components_across_blocks(at_scale):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [*pairwise(chain), *((300, leaf) for leaf in range(301, 500))]
    edges += [tuple(rng.sample(range(500, 800), 2)) for _ in range(150)]
    edges_df = make_df(
        at_scale, [(max(edge), min(edge)) for edge in edges], "node bigint, root bigint"
    )
    roots_df = with_roots(at_scale.range(800).toDF("node"), edges_df, block_edges=100)
    expected = {
        node: min(group)
        for node, group in find_connected_components(range(800), edges).items()
    }
    assert sorted(collect_rows(roots_df)) == sorted(expected.items())


def compute_pairing_stats(members_df, part_rows):
    """Return the comparison count for each node pair and the size of the largest tile."""
    tiles = defaultdict(list)
    for row in with_tiles(members_df, part_rows).collect():
        tiles[row.bucket, row.tile].append(row)
    pairs = (pair for rows in tiles.values() for pair in combinations(sorted(rows), 2))
    pair_counts = Counter((a.node, b.node) for a, b in pairs if a.side == -b.side)
    return pair_counts, max(map(len, tiles.values()))


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(at_scale):
    members = [(node, 0 if node < 90 else node // 3) for node in range(120)]
    pair_counts, max_tile_size = compute_pairing_stats(
        make_df(at_scale, members, "node bigint, bucket bigint"), 10
    )
    assert pair_counts == {
        (a, b): 1 for (a, x), (b, y) in combinations(members, 2) if x == y
    }
    assert max_tile_size < 40


def test_skips_pairs_within_largest_clique_of_each_bucket(at_scale):
    cliques = [7] * 60 + [8] * 12 + [NO_CLIQUE] * 12
    members = [(node, 0, clique) for node, clique in enumerate(cliques)]
    members += [(node, 1, 9) for node in range(100, 130)]
    pair_counts, _ = compute_pairing_stats(
        make_df(at_scale, members, "node bigint, bucket bigint, clique int"), 10
    )
    assert pair_counts == {
        (a, b): 1 for a, b in combinations(range(len(cliques)), 2) if cliques[b] != 7
    }


def test_sample_respects_size_limits_and_removes_duplicates(spark):
    docs_df = make_documents_df(
        spark, [(n, "copy" if n < 200 else f"text {n:05}") for n in range(400)]
    )
    rows = [(n, n % 2) for n in range(1000)] + [(None, 1), (3, None)]
    labels_df = make_df(spark, rows, "doc_id bigint, toxic int")
    assert sample_labelled_docs(docs_df, labels_df, "toxic", 1000, 10**6).count() == 202
    assert (
        0 < sample_labelled_docs(docs_df, labels_df, "toxic", 50, 10**6).count() <= 50
    )
    small_sample = sample_labelled_docs(
        docs_df, labels_df, "toxic", 1000, 500
    ).collect()
    assert 490 < sum(len(row.text) for row in small_sample) <= 500


def test_lbfgs_minimises_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert np.allclose(minimise_lbfgs(rosenbrock, np.array([0.0, 0.0])), 1, atol=1e-3)
