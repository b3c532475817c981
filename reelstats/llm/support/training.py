"""Fit small linear models on a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.support.arrays import Batches, columns_to_numpy, rebatch_by_bytes
from reelstats.llm.support.columns import doc_id, sanitize_text
from reelstats.runtime.scratch import materialize, materialize_with_metrics

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Maximum fraction of the sample's byte budget that a single example may use.
_MAX_SHARE = 1 / 32
_LBFGS_HISTORY_SIZE = 10


class SparseFeatureMatrix(NamedTuple):
    """A sparse examples-by-features matrix in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, the weighted sum of features for each example."""
        products = weights[self.features] * self.values
        return np.bincount(self.rows, products, self.shape[0]).astype(np.float64)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ row_weights``, the weighted sum over examples for each feature."""
        products = row_weights[self.rows] * self.values
        return np.bincount(self.features, products, self.shape[1]).astype(np.float64)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Sample untruncated ``text`` and ``label`` rows by hash, within the row and byte limits.

    Labels that are null or match no document are skipped. Examples are deduplicated on text and
    label so that heavily duplicated texts do not dominate the sample.
    """
    valid_labels = (
        labels.select(doc_id(), F.col(label_column).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    matched_labels = valid_labels.join(docs.select(doc_id()).distinct(), "doc_id")
    matched_labels, metrics = materialize_with_metrics(
        matched_labels, "labelled", labels=F.count("*")
    )
    id_hash = F.xxhash64("doc_id")
    # Downsample first so that the input to the single limit task does not grow with the label count.
    sampled_labels = matched_labels.filter(
        F.pmod(id_hash, max(metrics["labels"], 1)) < max_examples
    )
    sampled_labels = sampled_labels.orderBy(id_hash, "label").limit(max_examples)
    texts = docs.select(doc_id(), sanitize_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        texts.select("text", "label")
        .distinct()
        .withColumns(
            {"draw": F.xxhash64("text", "label"), "bytes": F.octet_length("text")}
        )
    )
    examples = materialize(
        examples.filter(F.col("bytes") <= _MAX_SHARE * max_bytes), "examples"
    )

    sizes = (
        examples.select("draw", "bytes").orderBy("draw").limit(max_examples).toArrow()
    )
    hashes, lengths = columns_to_numpy(sizes, "draw", "bytes")
    hash_cutoff = hashes[np.cumsum(lengths) <= max_bytes].max(
        initial=np.iinfo(np.int64).min
    )
    return examples.filter(F.col("draw") <= int(hash_cutoff)).select(
        "draw", "text", "label"
    )


def collect_examples(
    sample: DataFrame, featurize: Callable[[pa.Array], SparseFeatureMatrix]
) -> tuple[SparseFeatureMatrix, np.ndarray]:
    """Collect the features and labels of a `sample_labelled_docs` result, ordered by ``draw``."""

    def featurize_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text"):
            batch_matrix = featurize(batch["text"])
            offsets = batch_matrix.rows.searchsorted(np.arange(len(batch) + 1))
            flat_arrays = (
                batch_matrix.features.astype(np.int32),
                batch_matrix.values.astype(np.float32),
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
            ]
            names = ["draw", "label", "features", "values"]
            yield pa.record_batch([batch["draw"], batch["label"], *list_arrays], names)

    schema = "draw bigint, label int, features array<int>, values array<float>"
    table = sample.mapInArrow(featurize_batches, schema).toArrow().sort_by("draw")
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    matrix = SparseFeatureMatrix(
        features.value_parent_indices().to_numpy(),
        features.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy(),
        (len(table), featurize(pa.array([], pa.string())).shape[1]),
    )
    return matrix, table["label"].to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function elementwise."""
    return np.exp(-np.logaddexp(0, -values))


def minimise_lbfgs(
    objective: Objective, initial_params: np.ndarray, max_steps: int = 300
) -> np.ndarray:
    """Run L-BFGS until the loss converges. ``objective`` returns the loss and its gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(history, gradient)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if (grad_delta := trial[1] - gradient) @ step > 0:
            history.append((step, grad_delta))
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-7 * abs(loss):
            break
    return params


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (grad_delta @ step))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        result += (alphas.pop() - grad_delta @ result / (grad_delta @ step)) * step
    return result
