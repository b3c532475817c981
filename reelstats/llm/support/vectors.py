"""Validate and sample embeddings, and convert them to NumPy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.totals import aggregate


class VectorStats(NamedTuple):
    """The dimension, row count and maximum norm of a table's comparable vectors."""

    dimension: int = 1
    rows: int = 0
    max_norm: float = 1.0


def select_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` as bigint and ``embedding`` in its stored precision."""
    return embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "embedding"
    )


def compute_vector_stats(vectors: DataFrame) -> VectorStats:
    """Compute stats for valid vectors of the most common dimension, preferring the larger on ties."""
    norm = F.aggregate("embedding", F.lit(0.0), F.hypot)
    dimension = F.size("embedding").alias("dimension")
    stats = aggregate(
        vectors.filter(_is_valid_vector()),
        dimension,
        rows=F.count("*"),
        norm=F.max(norm),
    )
    return VectorStats(
        *stats.orderBy(F.desc("rows"), F.desc("dimension")).first() or ()
    )


def is_comparable(stats: VectorStats) -> Column:
    """Return false if a vector is null, zero, the wrong size, or has null or non-finite values."""
    return F.coalesce(
        (F.size("embedding") == stats.dimension) & _is_valid_vector(), F.lit(False)
    )


def draw_sample(
    vectors: DataFrame,
    total_rows: int,
    max_rows: int,
    column: Column | str = "embedding",
) -> pa.ChunkedArray:
    """Collect ``column`` for up to ``max_rows`` of ``total_rows``, sampled and ordered by hash."""
    sample = vectors.withColumn("draw", F.xxhash64(*vectors.columns))
    sample = sample.filter(F.pmod("draw", max(total_rows, 1)) < max_rows).select(
        "draw", column
    )
    return sample.orderBy("draw").limit(max_rows).toArrow().column(1)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length numeric lists to the rows of a float64 matrix."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().astype(np.float64).reshape(-1, width)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _is_valid_vector() -> Column:
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    magnitude = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    return (
        (magnitude > 0)
        & (magnitude < float("inf"))
        & F.forall("embedding", F.isnotnull)
    )
