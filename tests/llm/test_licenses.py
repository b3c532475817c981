"""Tests for license scanning against a brute-force sliding window search."""

import random
import re

import pytest

from reelstats.llm.license_templates import TEMPLATES, LicenseTemplate
from reelstats.llm.licenses import compute_band_count, scan_licenses
from tests.llm.corpora import (
    make_documents_df,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def words_of(text):
    return re.findall(r"[^\W_]+", text.lower())


def make_shingles(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def containment(template, words, use_window):
    """Return the fraction of template shingles in ``words``, or in the best template-sized window."""
    width = min(5, len(words_of(template.text)))
    template_shingles = make_shingles(words_of(template.text), width)
    doc_shingles = make_shingles(words, width)
    template_set = set(template_shingles)
    window_size = len(template_shingles) if use_window else len(doc_shingles)
    windows = (
        doc_shingles[i : i + window_size]
        for i, shingle in enumerate(doc_shingles)
        if shingle in template_set
    )
    return max(
        (len(template_set.intersection(window)) for window in windows), default=0
    ) / len(template_set)


def test_finds_every_template_at_any_offset_without_false_positives(spark):
    rng, texts = random.Random(1), []
    for template in TEMPLATES * 3:
        words = template.text.split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice(["", "changed", "two words"])
        prefix = generate_random_text(rng, rng.randrange(60))
        suffix = generate_random_text(rng, rng.randrange(9))
        texts.append("\n".join([prefix, *words, suffix]))
    result_df = scan_licenses(make_documents_df(spark, enumerate(texts)))
    matches = {(row.doc_id, row.template): row for row in result_df.collect()}

    for doc_id, words in enumerate(map(words_of, texts)):
        for template_id, template in enumerate(TEMPLATES):
            reference_score, row = containment(template, words, True), matches.get(
                (doc_id, template_id)
            )
            assert reference_score < 0.8 or row and row.containment >= reference_score
            if row:
                matched_words = words[row.start_word : row.end_word]
                assert (
                    row.containment
                    == containment(template, matched_words, False)
                    >= 0.8
                )
    assert any(row.containment < 1 for row in matches.values())
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_handles_edge_cases_and_similar_licenses(spark):
    header = next(
        t.text for t in TEMPLATES if (t.license, t.wording) == ("GPL-3.0", "GNU header")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "rights"),
        (4, "All rights are reserved, says the MIT License."),
        (5, "Licensed under CC BY-NC 4.0."),
        (5, "Licensed under CC BY-NC 4.0."),
        (None, "ALL RIGHTS RESERVED"),
        (6, header),
        (
            7,
            generate_random_text(random.Random(1), 300_000)
            + " Released under the MIT License." * 2,
        ),
    ]
    matches = scan_licenses(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    best_matches = [
        (row.doc_id, row.license, row.start_word) for row in matches if row.is_best
    ]
    expected = [(5, "CC-BY-NC-4.0", 2), (6, "GPL-3.0", 0), (7, "MIT", 300_001)]
    assert_same_rows(best_matches, [*expected, (None, "All-Rights-Reserved", 0)])
    assert {row.doc_id for row in matches if not row.is_best} == {6}
    assert (
        scan_licenses(
            make_documents_df(spark, []), [LicenseTemplate("Own", "own", "ours")]
        ).collect()
        == []
    )


@pytest.mark.parametrize("similarity", [0.1, 0.3, 0.9])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity):
    num_bands = compute_band_count(similarity, 2, 1e-4)
    band_miss_prob = 1 - similarity**2
    assert band_miss_prob**num_bands <= 1e-4 < band_miss_prob ** (num_bands - 1)


@pytest.mark.parametrize(
    "text", ["...", "word " * 300_000], ids=["no words", "too large"]
)
def test_rejects_invalid_templates(spark, text):
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(
            make_documents_df(spark, []), [LicenseTemplate("Own", "own", text)]
        )
