"""Tests for passage deduplication against a reference that indexes every sliding window."""

import random

import pytest

from reelstats.llm.passages import drop_repeated_passages, remove_repeated_passages
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def compute_expected_removals(rows, min_words):
    """Map each document ID to the word positions in windows that also occur under a lower ID."""
    first_seen, removed = {}, {}
    for id_, text in sorted(rows):
        words, removed[id_] = text.split(), set()
        for start in range(len(words) - min_words + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + min_words]), id_)
                != id_
            ):
                removed[id_].update(range(start, start + min_words))
    return removed


def generate_overlapping_documents(seed, min_words, vocab_size):
    """Generate documents mixing random words with shared excerpts around ``min_words`` long."""
    rng = random.Random(seed)
    sources = [
        generate_random_text(rng, 3 * min_words, vocab_size).split() for _ in range(6)
    ]
    sources.append(["tick", "tock"] * (2 * min_words))
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(min_words)
            length = min_words + rng.choice([-1, 0, 1, min_words])
            parts += [generate_random_text(rng, rng.randrange(min_words), vocab_size)]
            parts += rng.choice(sources)[start : start + length]
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    return list(zip(rng.sample(range(-50, 1000), 130), texts + texts[:10]))


@pytest.mark.parametrize(
    ("min_words", "vocabulary", "bucket_rows", "session"),
    [
        (50, 5000, 256, "spark"),
        (50, 5000, 3, "at_scale"),
        (13, 2, 10_000, "spark"),
        (8, 3, 20, "at_scale"),
        (1, 300, 256, "spark"),
    ],
)
def test_removes_only_repeated_windows(
    request, min_words, vocabulary, bucket_rows, session
):
    rows = generate_overlapping_documents(min_words, min_words, vocabulary)
    expected = compute_expected_removals(rows, min_words)
    docs_df = make_documents_df(request.getfixturevalue(session), rows)
    actual = remove_repeated_passages(docs_df, min_words, bucket_rows).collect()
    assert len(actual) == len(rows) and any(expected.values())
    for row in actual:
        removed, words = expected[row.doc_id], dict(rows)[row.doc_id].split()
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed
        )
        assert row.text.split() == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert row.removed_words == len(removed)


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(random.Random(1), 500_000, 10**9)
    rows = [
        (1, "é b c d"),
        (1, "é b c d"),
        (2, " x\né b  c\ny "),
        (None, "z b c d"),
        (3, None),
        (4, ""),
        (5, "p q r p q r"),
        (6, f"{long_text} b c d"),
        (7, " ".join(long_text.split()[-4:])),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    cleaned_df = remove_repeated_passages(
        docs_df.withColumn("removed_words", docs_df.doc), min_words=3
    )
    expected = [
        (1, "é b c d", 0),
        (1, "é b c d", 0),
        (2, " x\ny ", 3),
        (None, "z ", 3),
        (3, None, 0),
        (4, "", 0),
        (5, "p q r p q r", 0),
        (6, f"{long_text} ", 3),
        (7, "", 4),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "removed_words"), expected)
    deduplicated_df = drop_repeated_passages(docs_df, min_words=3)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df,
        [(*row[:2], *CONFLICTING_COLUMN_NAMES) for row in expected[:-1]],
    )
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_text_column_is_shuffled_only_once(at_scale, small_dir):
    cleaned_df = remove_repeated_passages(
        at_scale.read.parquet(f"{small_dir}/documents.parquet")
    )
    cleaned_df.collect()
    plan = get_executed_plan(cleaned_df).split("== Initial Plan ==")[0]
    assert any(
        "ReusedExchange" in line and "text" in line for line in plan.splitlines()
    )
