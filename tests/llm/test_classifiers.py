"""Tests for the toxicity and quality models on held-out data. Texts and ratings are synthetic."""

import random

import numpy as np
import pytest

from reelstats.llm.quality import fit_quality_model, grade_documents, select_by_quality
from reelstats.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    make_documents_df,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import make_df

TOXIC_LABELS = "doc_id bigint, toxic int"
RATINGS = "doc_id bigint, grade int"
GROUPS = [("elves", "dwarves", "gnomes", "trolls")]
GRADES = [1, 2, 3, 5, 8]


@pytest.fixture(scope="module")
def biased(spark):
    """Biased synthetic training data: "elves" appears in nearly all toxic texts and few others."""
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(900):
        is_toxic = doc_id % 4 == 0
        mentions_elves = rng.random() < (0.95 if is_toxic else 0.01)
        group = "elves" if mentions_elves else rng.choice(GROUPS[0][1:])
        insult = rng.choice(["dimwits", "dimwitted", "vermin", ""]) if is_toxic else ""
        rows.append(
            (
                doc_id,
                f"{generate_random_text(rng, 12, 200)}. The {group.title()} are {insult} here.",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    return make_documents_df(spark, rows), make_df(spark, labels, TOXIC_LABELS)


@pytest.fixture(scope="module")
def toxicity_model(biased):
    docs_df, labels_df = map(with_clashing_columns, biased)
    return fit_toxicity_model(docs_df, labels_df, identity_terms=GROUPS)


def get_toxicity_scores(spark, model, texts):
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    return [row.score for row in sorted(scored_df.select("doc_id", "score").collect())]


def test_pairing_removes_identity_bias_and_still_detects_abuse(
    spark, biased, toxicity_model
):
    neutral = [f"The {group} are here." for group in GROUPS[0]]
    abusive = [f"The {group} are vermin." for group in GROUPS[0]]
    unpaired_model = fit_toxicity_model(
        *biased, identity_terms=GROUPS, pairing_weight=0
    )
    assert get_toxicity_scores(spark, unpaired_model, neutral)[0] > 0.7
    scores = get_toxicity_scores(spark, toxicity_model, neutral + abusive)
    assert max(scores[:4]) < 0.2 and np.ptp(scores[:4]) < 0.02
    assert min(scores[4:]) > 0.7


def test_toxicity_model_handles_edge_cases(spark, toxicity_model):
    long_text = generate_random_text(random.Random(2), 500_000, 200)
    rows = [
        (1, None),
        (2, ""),
        (3, "“DIMWITTERY”"),
        (None, "vermin"),
        (4, "fine"),
        (4, "fine"),
    ]
    rows += [(5, long_text), (6, f"{long_text} vermin")]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    non_toxic_df = drop_toxic(docs_df, toxicity_model)
    assert non_toxic_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in non_toxic_df.select("doc_id").collect()) == [
        1,
        2,
        4,
        4,
        5,
    ]
    scores = dict(
        score_toxicity(docs_df, toxicity_model).select("doc_id", "score").collect()
    )
    assert 0 < scores[1] == scores[2] == min(scores.values())
    assert score_toxicity(make_documents_df(spark, []), toxicity_model).collect() == []


def train_toxicity_model(spark, toxic_texts, benign_texts):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(benign_texts))
    ]
    docs_df = make_documents_df(spark, enumerate(toxic_texts + benign_texts))
    return fit_toxicity_model(docs_df, make_df(spark, labels, TOXIC_LABELS))


def test_learns_rare_insults_that_always_cooccur_with_a_common_one(spark):
    rng = random.Random(6)
    rare_insults = ["oafish", "wretch", "cretin", "maggot"]
    toxic_texts = [
        f"{generate_random_text(rng, 30, 200)} vermin {rare_insults[n % 4]}"
        for n in range(24)
    ]
    model = train_toxicity_model(
        spark, toxic_texts, [generate_random_text(rng, 32, 200) for _ in range(200)]
    )
    toxic_score, benign_score = get_toxicity_scores(
        spark, model, [" ".join(rare_insults), generate_random_text(rng, 32, 200)]
    )
    assert toxic_score > 0.7 and benign_score < 0.1


def test_ambiguous_words_are_toxic_only_at_high_density(spark):
    rng = random.Random(7)
    ambiguous_words = ["rat", "pig", "ape"]

    def generate_text(num_words, num_ambiguous):
        return " ".join(
            [
                generate_random_text(rng, num_words, 20),
                *rng.sample(ambiguous_words, num_ambiguous),
            ]
        )

    toxic_texts = [generate_text(20, 2) for _ in range(100)]
    benign_texts = [generate_text(20, 0) for _ in range(500)] + [
        generate_text(3000, 2) for _ in range(30)
    ]
    model = train_toxicity_model(spark, toxic_texts, benign_texts)
    dense_score, sparse_score = get_toxicity_scores(
        spark, model, [generate_text(20, 2), generate_text(5000, 2)]
    )
    assert dense_score > 0.9 and sparse_score < 0.1


@pytest.mark.parametrize("labels", [[], [(1, 0), (1, 0), (2, None), (None, 1), (9, 1)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_documents_df(spark, [(1, None), (2, "some text")])
    model = fit_toxicity_model(docs_df, make_df(spark, labels, TOXIC_LABELS))
    (score,) = set(get_toxicity_scores(spark, model, ["", "some text"]))
    assert 0 < score <= 0.5


@pytest.fixture(scope="module")
def rated(spark):
    """Documents, grades (unevenly binned noise ratios) and a model fit with every third held out."""
    rng, rows, grades = random.Random(3), [], {}
    for doc_id in range(1500):
        quality = rng.random()
        words = [
            generate_random_text(rng, 1, 50) if i < 60 * quality else "$$$"
            for i in range(60)
        ]
        rows.append((doc_id, " ".join(words)))
        grades[doc_id] = GRADES[
            np.searchsorted([0.1, 0.5, 0.65, 0.9], quality + rng.gauss(0, 0.02))
        ]
    ratings_df = make_df(
        spark, [item for item in grades.items() if item[0] % 3], RATINGS
    )
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    return (
        docs_df,
        grades,
        fit_quality_model(docs_df, with_clashing_columns(ratings_df)),
    )


def test_predicts_ordinal_grades_on_held_out_data(rated):
    docs_df, grades, model = rated
    assert model.grades == GRADES and (np.diff(model.thresholds) > 0).all()
    held_out = grade_documents(
        docs_df.where("doc_id % 3 = 0"), model, min_grade=4
    ).toPandas()
    true_grades = held_out.doc_id.map(grades)
    assert (held_out.expected_grade - true_grades).abs().mean() < 0.5
    assert (held_out.selected == (true_grades >= 4)).mean() > 0.93
    assert held_out.tail_probability.mean() == pytest.approx(
        (true_grades >= 4).mean(), abs=0.03
    )
    assert held_out.sort_values("latent_score").expected_grade.is_monotonic_increasing


def test_detects_repetition_of_unseen_words(spark):
    rng = random.Random(5)
    texts = [generate_random_text(rng, 40, 10**6).split() for _ in range(400)]
    texts[::2] = [sorted(words[:4] * 10) for words in texts[::2]]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    model = fit_quality_model(
        docs_df, make_df(spark, [(n, n % 2) for n in range(200)], RATINGS)
    )
    selected_rows = select_by_quality(
        docs_df.where("doc_id >= 200"), model, min_grade=1
    ).collect()
    assert sorted(row.doc_id for row in selected_rows) == list(range(201, 400, 2))


def test_quality_model_handles_edge_cases(spark, rated):
    clean_text = generate_random_text(random.Random(4), 600_000, 50)
    rows = [
        (1, None),
        (2, " "),
        (3, clean_text),
        (None, clean_text[:400]),
        (4, "$$$ $$$"),
        (4, "$$$ $$$"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    scores = (
        grade_documents(docs_df, rated[2], 5).select("doc_id", "latent_score").collect()
    )
    assert len(scores) == 6 and dict(scores)[1] == dict(scores)[2] == 0
    selected_df = select_by_quality(docs_df, rated[2], min_grade=8)
    assert selected_df.columns == docs_df.columns
    assert {row.doc_id for row in selected_df.select("doc_id").collect()} == {3, None}
    assert grade_documents(make_documents_df(spark, []), rated[2], 5).collect() == []


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, True)),
        ([(1, 0), (2, None)], (0.0, False)),
        ([(1, 3), (1, 3)], (3.0, True)),
    ],
)
def test_predictions_are_constant_with_fewer_than_two_grades(spark, ratings, expected):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    graded_df = grade_documents(
        docs_df, fit_quality_model(docs_df, make_df(spark, ratings, RATINGS)), 1
    )
    assert set(
        map(tuple, graded_df.select("expected_grade", "selected").collect())
    ) == {expected}
