"""A toxicity classifier trained to be insensitive to which identity group a text mentions.

Abuse often names its target, so a naive classifier learns to flag every mention of some groups.
Here each labelled sentence with an identity term is paired with copies that name other groups, and
the squared logit difference is added to the loss (counterfactual logit pairing, Garg et al. 2019).

The model is a sparse logistic regression on word and stem features. Its weights are non-negative,
so adding benign words cannot offset an insult. Long texts accumulate some positive-weight words by
chance, so the model subtracts a learnt allowance that grows with the log of the text length.

With little training data, a regression learns only enough insults to separate the classes. Each
weight therefore starts from a scaled prior based on that feature's own counts (cf. Wang and Manning
2012), and only the weight in excess of that prior is penalised.
"""

import logging
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.support.arrays import (
    Batches,
    slice_by_bytes,
    to_byte_buffer,
    columns_to_numpy,
    rebatch_by_bytes,
)
from reelstats.llm.support.columns import sanitize_text
from reelstats.llm.support.training import (
    SparseFeatureMatrix,
    collect_examples,
    sample_labelled_docs,
    minimise_lbfgs,
    sigmoid,
)
from reelstats.llm.support.words import classify_bytes, find_words, hash_words
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import frees_scratch

THRESHOLD = 0.7

# Terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans", "cisgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "american",
        "chinese",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

# Stems are byte prefixes, so that inflected forms share features in any language.
_STEM_BYTE_LENGTHS = (4, 5, 6, 7, 8)
# Log-likelihood ratio threshold that a non-toxic feature rarely exceeds by chance.
_MIN_SIGNIFICANCE = 7.0
# Priors shrink log odds ratios below this and amplify those above, downweighting ambiguous words.
_STRONG_LOG_ODDS = 3
# Texts shorter than this many bytes get almost no length allowance.
_SHORT_TEXT_BYTES = 256
# Keeps the bias, allowance and prior scale finite when the classes are perfectly separable.
_SHARED_PENALTY = 0.1
# Log-scaled counts are summed in fixed point, so that totals do not depend on summation order.
_HUNDREDTHS = 100
_SENTENCE_BATCH_SIZE = 2048

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed word and stem features that raise the toxicity score, and their weights.

    ``allowance`` is subtracted from a text's weighted feature sum, per unit of log length.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    allowance: float

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Null or empty text scores lowest."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            vocabulary = pd.Index(self.features)
            matrices = (
                _extract_features(texts[row_slice], vocabulary)[0]
                for row_slice in slice_by_bytes(texts)
            )
            raw_scores = np.concatenate(
                [matrix.times(self.weights) for matrix in matrices]
            )
            excess = raw_scores - self.allowance * _log_length(pc.binary_length(texts))
            return pa.array(sigmoid(self.bias + np.maximum(excess, 0)))

        return F.arrow_udf(predict_proba, "double")(sanitize_text())


@frees_scratch
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 1.0,
    sparsity: float = 0.3,
    max_features: int = 2048,
    max_examples: int = 20_000,
    max_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Fit a model on the documents labelled in ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    Training uses a sample of untruncated texts, capped at ``max_examples`` and ``max_bytes``. Spark
    counts their words and selects the ``max_features`` most significantly associated with toxicity;
    only selected and identity features are collected to the driver. ``pairing_weight`` weights the
    mean squared logit difference under identity swaps relative to the mean log loss. ``sparsity``
    is the L1 penalty on weight in excess of the prior, relative to the summed log loss. Identity
    terms have no prior. Without toxic examples, every text gets the same score of at most 0.5.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    )
    sample = sample_labelled_docs(docs, binary_labels, "toxic", max_examples, max_bytes)
    terms = [term for group in identity_terms for term in group]
    _, identity_features = _extract_features(pa.array(terms, pa.string()))
    selected_priors = _select_significant_features(sample, max_features).drop(
        identity_features, errors="ignore"
    )
    features = identity_features.append(selected_priors.index)
    priors = selected_priors.reindex(features, fill_value=0).to_numpy()
    examples, is_toxic = collect_examples(
        sample, lambda texts: _extract_features(texts, features)[0]
    )
    if not is_toxic.any():
        log.warning(
            "no toxic example among %d, so no text will be called toxic", len(is_toxic)
        )
    sizes = (
        sample.select("draw", F.octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    log_lengths = _log_length(sizes["bytes"])
    swap_penalty = _build_swap_penalty_matrix(sample, identity_terms, identity_features)
    pairing_matrix = pairing_weight * len(is_toxic) * swap_penalty
    identity_slice = slice(len(identity_features))
    penalties = np.concatenate(
        [np.full(3, _SHARED_PENALTY), np.full(len(features), sparsity)]
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, float, float]:
        # Fitting square roots keeps all but the bias non-negative and makes the L1 penalty smooth.
        allowance, prior_scale = params[1:3] ** 2
        return (
            prior_scale * priors + params[3:] ** 2,
            float(params[0]),
            float(allowance),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias, allowance = unpack_params(params)
        excess = np.maximum(examples.times(weights) - allowance * log_lengths, 0)
        logits = bias + excess
        errors = sigmoid(logits) - is_toxic
        pairing_term = pairing_matrix @ weights[identity_slice]
        loss = (
            np.logaddexp(0, logits).sum()
            - logits @ is_toxic
            + weights[identity_slice] @ pairing_term
        )
        active_errors = errors * (excess > 0)
        partials = examples.transposed_times(active_errors)
        partials[identity_slice] += 2 * pairing_term
        partials = np.concatenate(
            [[-active_errors @ log_lengths, partials @ priors], partials]
        )
        gradient = np.concatenate([[errors.sum()], 2 * params[1:] * partials])
        return loss + penalties @ params**2, gradient + 2 * penalties * params

    initial_params = np.concatenate([[0.0], np.full(len(penalties) - 1, 0.1)])
    weights, bias, allowance = unpack_params(minimise_lbfgs(objective, initial_params))
    keep_mask = weights > 1e-4
    return ToxicityModel(
        features.to_numpy()[keep_mask], weights[keep_mask], bias, allowance
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the ``score`` and ``is_toxic`` (``score >= threshold``) columns.

    The score depends only on the full text, so identical texts get identical scores. Null or empty
    text scores lowest. All rows are preserved regardless of id, and no shuffle is needed.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("is_toxic", F.col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that `score_toxicity` would flag, leaving the rest unchanged."""
    return docs.where(model.score() < threshold)


def _log_length(byte_counts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.log1p(byte_counts.to_numpy() / _SHORT_TEXT_BYTES)


def _is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _extract_features(
    texts: pa.Array, vocabulary: pd.Index | None = None
) -> tuple[SparseFeatureMatrix, pd.Index]:
    """Return log-scaled feature counts per text and the ``vocabulary``, inferred if not given."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    starts, ends, rows = find_words(classify_bytes(data, _is_word_character), offsets)
    word_ids, word_hashes = pd.factorize(hash_words(data, starts, ends))
    representatives = np.empty(len(word_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    starts, ends = starts[representatives], ends[representatives]
    stem_hashes = [
        hash_words(data, starts, np.minimum(ends, starts + size))
        for size in _STEM_BYTE_LENGTHS
    ]
    # Invert whole-word hashes to distinguish a word from an identical stem of a longer word.
    hashes = np.column_stack([~word_hashes, *stem_hashes]).view(np.int64)
    is_valid = (ends - starts)[:, None] >= (0, *_STEM_BYTE_LENGTHS)

    vocabulary = (
        pd.Index(pd.unique(hashes[is_valid])) if vocabulary is None else vocabulary
    )
    feature_ids = np.where(
        is_valid, vocabulary.get_indexer(hashes.ravel()).reshape(hashes.shape), -1
    )
    in_vocabulary = (feature_ids >= 0).any(axis=1)[word_ids]
    feature_ids = feature_ids[word_ids[in_vocabulary]]
    cells, counts = np.unique(
        (rows[in_vocabulary, None] << 32 | feature_ids)[feature_ids >= 0],
        return_counts=True,
    )
    shape = (len(texts), len(vocabulary))
    return (
        SparseFeatureMatrix(cells >> 32, cells & 0xFFFFFFFF, 1 + np.log(counts), shape),
        vocabulary,
    )


def _select_significant_features(sample: DataFrame, max_features: int) -> pd.Series:
    """Return prior weights for the features most significantly overrepresented in toxic texts.

    A prior grows with the feature's log odds ratio and tends to zero at the significance threshold.
    """

    def count_features(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text"):
            matrix, features = _extract_features(batch["text"])
            is_toxic = batch["label"].to_numpy()[matrix.rows]
            weights = np.rint(_HUNDREDTHS * matrix.values)
            metrics = {
                "total": weights,
                "toxic": weights * is_toxic,
                "witnesses": is_toxic,
            }
            sums = {
                name: np.bincount(matrix.features, values)
                for name, values in metrics.items()
            }
            yield pa.record_batch({"feature": features.to_numpy(), **sums})

    base_rate = sample.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    partial_counts = sample.mapInArrow(
        count_features, "feature long, total double, toxic double, witnesses double"
    )
    totals = aggregate(
        partial_counts,
        "feature",
        **{name: F.sum(name) for name in partial_counts.columns[1:]},
    )
    total = F.col("total")
    toxic = F.col("toxic")
    non_toxic = F.expr("total - toxic")
    log_likelihood_ratio = sum(
        F.zeroifnull(observed * F.log(observed / (rate * total))) / _HUNDREDTHS
        for observed, rate in ((toxic, base_rate), (non_toxic, 1 - base_rate))
    )
    significant = totals.where(
        (F.col("witnesses") > 1)
        & (toxic > base_rate * total)
        & (log_likelihood_ratio > _MIN_SIGNIFICANCE)
    )
    top_features = significant.orderBy(F.desc(log_likelihood_ratio), "feature").limit(
        max_features
    )
    # Additive smoothing: two pseudo-counts, split by the base rate, keep the odds finite.
    log_odds = F.log(
        (toxic / base_rate + 2 * _HUNDREDTHS)
        / (non_toxic / (1 - base_rate) + 2 * _HUNDREDTHS)
    )
    prior = (
        log_odds**2 / _STRONG_LOG_ODDS * (1 - _MIN_SIGNIFICANCE / log_likelihood_ratio)
    )
    priors = top_features.select("feature", prior.alias("prior")).toArrow()
    return pd.Series(*columns_to_numpy(priors, "prior", "feature"))


def _build_swap_penalty_matrix(
    sample: DataFrame, groups: Sequence[Sequence[str]], vocabulary: pd.Index
) -> np.ndarray:
    """Build M so that ``w @ M @ w`` bounds the mean squared logit difference per sentence swap.

    Swaps change only identity features, so any number of pairs aggregates into one small matrix.
    """
    groups = [[term.lower() for term in group] for group in groups]
    swaps = [
        {
            term: group[(i + shift) % len(group)]
            for group in groups
            for i, term in enumerate(group)
        }
        for shift in range(1, max(map(len, groups), default=0))
    ]
    matrix = np.zeros((len(vocabulary), len(vocabulary)))
    if not swaps:
        return matrix
    any_term = "|".join(map(re.escape, swaps[0]))
    term_pattern = re.compile(rf"(?<![^\W_])(?:{any_term})(?![^\W_])")

    def extract_dense_features(sentences: list[str]) -> np.ndarray:
        sparse, _ = _extract_features(pa.array(sentences), vocabulary)
        counts = np.zeros(sparse.shape)
        counts[sparse.rows, sparse.features] = sparse.values
        return counts

    def filter_identity_mentions(texts: pa.Array) -> pa.Array:
        has_term = pc.match_substring_regex(
            texts, rf"(^|[^\pL\pN])({any_term})($|[^\pL\pN])"
        )
        return texts.filter(has_term)

    def sum_swap_penalties(batches: Batches) -> Batches:
        gram_matrix = np.zeros((len(vocabulary), len(vocabulary)))
        num_pairs = 0
        for batch in rebatch_by_bytes(batches, "text"):
            texts = filter_identity_mentions(pc.utf8_lower(batch["text"]))
            sentences = filter_identity_mentions(
                pc.split_pattern_regex(texts, r"[.!?\n]").flatten()
            ).to_pylist()
            for start in range(0, len(sentences), _SENTENCE_BATCH_SIZE):
                chunk = sentences[start : start + _SENTENCE_BATCH_SIZE]
                original = extract_dense_features(chunk)
                for swap in swaps:
                    delta = (
                        extract_dense_features(
                            [
                                _swap_identity_terms(sentence, term_pattern, swap)
                                for sentence in chunk
                            ]
                        )
                        - original
                    )
                    gram_matrix += delta.T @ delta
                    num_pairs += len(chunk)
        # The sentinel cell -1 holds the pair count.
        cells = np.flatnonzero(gram_matrix)
        sums = np.append(gram_matrix.flat[cells], num_pairs)
        yield pa.record_batch({"cell": np.append(cells, -1), "total": sums})

    partial_sums = sample.mapInArrow(sum_swap_penalties, "cell bigint, total double")
    totals = aggregate(partial_sums, "cell", total=F.sum("total")).toArrow()
    cells, sums = columns_to_numpy(totals, "cell", "total")
    matrix.flat[cells[cells >= 0]] = sums[cells >= 0] / sums[cells < 0].sum()
    return matrix


def _swap_identity_terms(
    sentence: str, term_pattern: re.Pattern, swap: dict[str, str]
) -> str:
    return term_pattern.sub(lambda match: swap[match[0]], sentence)
