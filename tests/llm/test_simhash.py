"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from reelstats.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    find_connected_components,
    make_documents_df,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

UINT64_MASK = (1 << 64) - 1


def compute_expected_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def compute_expected_groups(rows, max_distance):
    fingerprints = [compute_expected_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    groups = find_connected_components(fingerprints, edges)
    docs_with_ids = [
        (id_, fp) for (id_, _), fp in zip(rows, fingerprints) if id_ is not None
    ]
    return [
        (
            id_,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_ids
                    if other_fp in groups[fp]
                ),
                default=None,
            ),
        )
        for (id_, _), fp in zip(rows, fingerprints)
    ]


def collect_simhash_groups(docs_df, **options):
    groups = near_duplicate_groups(docs_df, **options).collect()
    return [
        (id_, fingerprint & UINT64_MASK, component)
        for id_, fingerprint, component in groups
    ]


@pytest.fixture(scope="module")
def edited_copies():
    rng, texts = random.Random(3), []
    for _ in range(12):
        words = generate_random_text(rng, 150).split()
        for _ in range(40):
            edited = words.copy()
            edited[rng.randrange(len(words))] = generate_random_text(rng, 1)
            words = rng.choice([words, edited])
            texts.append(" ".join(edited))
    return list(zip(rng.sample(range(-100, 10_000), len(texts)), texts))


@given(st.text("aAzZÉé \t\n\x0b\x1c\x85\xa0", max_size=30))
def test_fingerprint_matches_reference_implementation(text):
    assert compute_simhash(text.encode()) & UINT64_MASK == compute_expected_fingerprint(
        text
    )


@pytest.mark.parametrize(
    ("max_distance", "part_rows"), [(2, 1000), (2, 2), (0, 1000), (4, 5)]
)
def test_finds_all_near_duplicates_when_buckets_are_split(
    at_scale, edited_copies, max_distance, part_rows
):
    docs_df = make_documents_df(at_scale, edited_copies)
    expected = compute_expected_groups(edited_copies, max_distance)
    assert_same_rows(
        collect_simhash_groups(docs_df, max_distance=max_distance, part_rows=part_rows),
        expected,
    )
    assert not max_distance or len({row[2] for row in expected}) < len(
        {row[1] for row in expected}
    )


EDGE_CASE_ROWS = [
    (5, None),
    (4, ""),
    (6, " \n"),
    (7, "One"),
    (7, "One"),
    (8, "ONE"),
    (7, "another text"),
    (None, "one"),
    (None, "nameless"),
    (9, generate_random_text(random.Random(1), 140_000)),
]


def test_groups_edge_case_rows(spark):
    actual = collect_simhash_groups(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(actual, compute_expected_groups(EDGE_CASE_ROWS, 2))
    assert collect_simhash_groups(make_documents_df(spark, [])) == []


def test_drop_near_duplicates_keeps_one_row_per_group(at_scale):
    docs_df = with_clashing_columns(make_documents_df(at_scale, EDGE_CASE_ROWS[:-1]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(4, ""), (7, "One"), (7, "another text"), (None, "nameless")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
