"""Grade document quality using ordinal regression on hashed text features.

Ratings such as poor, fair and good are ordered but not evenly spaced. A cumulative-link model
(McCullagh 1980) computes one latent score per text from shared weights, and learns ordered
thresholds between the grades:

    P(grade above the k-th) = sigmoid(score - threshold[k])

All grades therefore train the same weights, and their cumulative probabilities never cross.
"""

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.support.arrays import slice_by_bytes, to_byte_buffer
from reelstats.llm.support.columns import sanitize_text
from reelstats.llm.support.training import (
    SparseFeatureMatrix,
    collect_examples,
    sample_labelled_docs,
    minimise_lbfgs,
    sigmoid,
)
from reelstats.llm.support.words import classify_bytes, find_words, mix_bits, hash_words
from reelstats.runtime.scratch import frees_scratch

MIN_PROBABILITY = 0.5

_HASH_BITS = 18
_BUCKETS = 1 << _HASH_BITS
_SPACE, _SYMBOL, _LOWER, _UPPER, _DIGIT = range(5)
# Token length is capped at this many bytes in shape features.
_LONG_TOKEN_LENGTH = 24
_REPETITION_LAGS = (1, 2, 3)
_MAX_STEPS = 60
# Keeps the thresholds finite when the training data is perfectly separable.
_THRESHOLD_RIDGE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model: a weight per hash bucket, ascending grades and the thresholds between them."""

    weights: np.ndarray
    grades: list[int]
    thresholds: list[float]

    def latent_score(self) -> Column:
        """Return the score of ``text`` on the threshold scale, or 0 if it is null or blank."""

        def score_batch(texts: pa.Array) -> pa.Array:
            feature_chunks = (
                _extract_hashed_features(texts[rows]) for rows in slice_by_bytes(texts)
            )
            return pa.array(
                np.concatenate(
                    [features.times(self.weights) for features in feature_chunks]
                )
            )

        return F.arrow_udf(score_batch, "double")(sanitize_text())

    def tail_probability(self, score: Column, min_grade: int) -> Column:
        """Return the probability that the grade is at least ``min_grade``."""
        num_lower_grades = sum(grade < min_grade for grade in self.grades)
        if num_lower_grades in (0, len(self.grades)):
            return F.lit(float(num_lower_grades == 0))
        return 1 / (1 + F.exp(self.thresholds[num_lower_grades - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean of the grades."""
        expected = F.lit(min(self.grades, default=None)).cast("double")
        for lower, higher in pairwise(self.grades):
            expected += (higher - lower) * self.tail_probability(score, higher)
        return expected


@frees_scratch
def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    ridge: float = 0.02,
    max_examples: int = 10_000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Fit a model to ``ratings`` (``doc_id`` and ``grade``, any integer; higher is better).

    Training samples whole texts, up to ``max_examples`` and ``max_bytes``, and collects their
    features to the driver. ``ridge`` is the L2 regularisation strength relative to the summed log
    loss. Null grades are ignored, and a text with several grades yields one example per grade.
    """
    sample = sample_labelled_docs(docs, ratings, "grade", max_examples, max_bytes)
    features, labels = collect_examples(sample, _extract_hashed_features)
    grades, grade_indices = np.unique(labels, return_inverse=True)
    num_thresholds = len(grades) - 1
    if num_thresholds < 1:
        return QualityModel(np.zeros(_BUCKETS, np.float32), grades.tolist(), [])

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds = params[:num_thresholds]
        weights = params[num_thresholds:]
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low = bounds[grade_indices]
        high = bounds[grade_indices + 1]
        score = features.times(weights)
        # P(grade) = sigmoid(score - low) * sigmoid(high - score) * gap_factor.
        gap_factor = -np.expm1(low - high)
        losses = (
            np.logaddexp(0, low - score)
            + np.logaddexp(0, score - high)
            - np.log(gap_factor)
        )
        prob_below = sigmoid(low - score)
        prob_above = sigmoid(score - high)
        gap_grad = 1 / gap_factor - 1
        low_grad, high_grad = (
            np.bincount(grade_indices, prob + gap_grad)
            for prob in (prob_below, prob_above)
        )
        gradient = [
            low_grad[1:] - high_grad[:-1],
            features.transposed_times(prob_above - prob_below),
        ]
        penalty = np.concatenate([_THRESHOLD_RIDGE * thresholds, ridge * weights])
        return losses.sum() + penalty @ params, np.concatenate(gradient) + 2 * penalty

    cumulative_probs = np.cumsum(np.bincount(grade_indices))[:-1] / len(grade_indices)
    initial_params = np.concatenate(
        [np.log(cumulative_probs / (1 - cumulative_probs)), np.zeros(_BUCKETS)]
    )
    fitted_params = minimise_lbfgs(
        compute_loss_and_gradient, initial_params, _MAX_STEPS
    )
    return QualityModel(
        fitted_params[num_thresholds:].astype(np.float32),
        grades.tolist(),
        fitted_params[:num_thresholds].tolist(),
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add ``latent_score``, ``expected_grade``, ``tail_probability`` and ``selected`` to every row.

    A row is selected if P(grade >= ``min_grade``) is at least ``min_probability``. Existing columns
    with these names are replaced. Scoring depends only on the full text and needs no shuffle. A
    model trained on one grade always predicts it; one trained on none returns a null expected grade
    and selects every row. Null or blank text scores 0, and all rows are kept regardless of id.
    """
    score = F.col("latent_score")
    tail_probability = model.tail_probability(score, min_grade)
    return docs.withColumn("latent_score", model.latent_score()).withColumns(
        {
            "expected_grade": model.expected_grade(score),
            "tail_probability": tail_probability,
            "selected": tail_probability >= min_probability,
        }
    )


def select_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Filter to the rows that `grade_documents` selects, without adding columns."""
    return docs.filter(
        model.tail_probability(model.latent_score(), min_grade) >= min_probability
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    category = unicodedata.category(character)[0]
    if category in "LM":
        return _UPPER if character.isupper() else _LOWER
    return _DIGIT if category == "N" else _SYMBOL


def _extract_hashed_features(texts: pa.Array) -> SparseFeatureMatrix:
    """Build a unit-norm vector of hashed token, shape and repetition features for each text.

    Values are square roots of relative frequencies. A token is an unnormalised word or run of
    symbols. Its shape is its length and the classes of its first and last characters. Its
    repetition flags record which of the previous few tokens it equals. Shape and repetition
    features generalise to words and languages not seen in training.
    """
    data, offsets = to_byte_buffer(texts)
    char_classes = classify_bytes(data, _classify_character)
    starts, ends, rows = find_words(np.minimum(char_classes, _LOWER), offsets)
    tokens = hash_words(data, starts, ends)
    shapes = (
        np.minimum(ends - starts, _LONG_TOKEN_LENGTH) << 8
        | char_classes[starts] << 4
        | char_classes[ends - 1]
    )
    repetition_flags = (char_classes[starts] == _SYMBOL).astype(np.uint64)
    for lag in _REPETITION_LAGS:
        repetition_flags[lag:][
            (tokens[lag:] == tokens[:-lag]) & (rows[lag:] == rows[:-lag])
        ] += (1 << lag)
    hashes = np.stack(
        [tokens, mix_bits(shapes.view(np.uint64)), mix_bits(repetition_flags)]
    )
    buckets = (hashes >> 64 - _HASH_BITS).view(np.int64)
    flat_indices, counts = np.unique(rows << _HASH_BITS | buckets, return_counts=True)
    totals = len(hashes) * np.bincount(rows)
    rows, features = np.divmod(flat_indices, _BUCKETS)
    return SparseFeatureMatrix(
        rows, features, np.sqrt(counts / totals[rows]), (len(texts), _BUCKETS)
    )
