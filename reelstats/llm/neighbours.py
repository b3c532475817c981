"""Approximate maximum inner product search using Gaussian random projections.

Adding one coordinate maps all vectors onto a sphere, where a larger inner product means a smaller
distance. Gaussian projections are 2-stable: they scale a squared distance by a chi-square variable.
The search scans points in order of projected distance and scores each using its original vector.
It terminates early once any better point would, with the chosen confidence, have been projected
closer than the current point (Sun et al. 2014).

The kd-tree over the projections is distributed. Its top levels are fitted on a sample and partition
the vectors into cells; each task builds the lower levels one block at a time. A query searches its
own cell first, then probes only the cells that the stopping criterion cannot prune.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.kdtree import KdTree, squared_box_distances, assign_leaves
from reelstats.llm.support.arrays import (
    Batches,
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from reelstats.llm.support.vectors import (
    normalise_rows,
    draw_sample,
    is_comparable,
    to_matrix,
    compute_vector_stats,
    select_vectors,
)
from reelstats.operators.ordering import top_per_group
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import materialize

_LEAF_ROWS = 256
# Target and approximate minimum sample sizes per cell for fitting the top-level splits.
_SAMPLED_PER_CELL, _LEAST_PER_CELL = 512, 8
# Upper bound on the rounding error of a squared distance on the unit sphere.
_EPSILON = 1e-12
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


@dataclass(frozen=True)
class Projection:
    """A random projection to a low-dimensional space and its search stopping criterion."""

    matrix: np.ndarray
    max_norm: float
    stretch: float  # Chi-square quantile at the chosen confidence level.

    @property
    def dimension(self) -> int:
        """The dimension of the original vectors."""
        return len(self.matrix) - 1

    def of_points(self, vectors: np.ndarray) -> np.ndarray:
        """Scale vectors into the unit ball, append a coordinate to reach unit norm, and project."""
        scaled = vectors / self.max_norm
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        return np.column_stack([scaled, extra_coordinate]) @ self.matrix

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and project query vectors, treating the extra coordinate as zero."""
        return normalise_rows(vectors) @ self.matrix[:-1]

    def reach(self, query_norm: float, score: float) -> float:
        """Return the squared projected radius beyond which a better ``score`` is unlikely."""
        if not math.isfinite(score):
            return math.inf
        return self.stretch * (2 - 2 * score / query_norm / self.max_norm + _EPSILON)


class BlockIndex:
    """A kd-tree index over the projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._tree = KdTree(
            projection.of_points(vectors), (len(ids) // _LEAF_ROWS).bit_length()
        )
        self.verified = 0

    def search(
        self, query_id: int, query: np.ndarray, count: int, min_score: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to ``count`` neighbours, highest score first.

        Excludes ``query_id`` and vectors scoring below ``min_score``.
        """
        ids = self._ids[:0]
        scores = np.empty(0)
        norm = math.hypot(*query)
        for rows, distances in self._tree.nearest_first(
            self._projection.of_queries(query)
        ):
            candidates = rows[
                : distances.searchsorted(
                    self._projection.reach(norm, min_score), "right"
                )
            ]
            self.verified += len(candidates)
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            products = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), query
            )
            if len(hits := np.flatnonzero(products >= min_score)):
                hits = hits[self._ids[candidates[hits]] != query_id]
                ids = np.concatenate([ids, self._ids[candidates[hits]]])
                scores = np.concatenate([scores, products[hits]])
                top_k = np.lexsort((ids, -scores))[:count]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(top_k) == count else min_score
            if len(candidates) < len(rows):
                break
        return ids, scores


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 20,
    confidence: float = 0.97,
    projections: int = 8,
    block_rows: int = 16_384,
    sample_rows: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top ``count`` neighbours of each query by inner product.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a one-based ``rank``,
    ``vec_id`` and the exact double-precision ``score``, with ties broken by lowest id. Each true
    neighbour is found with probability at least ``confidence``. All embeddings are indexed, in
    blocks of about ``block_rows``; at most ``sample_rows`` projected vectors are collected to the
    driver to fit the top-level splits.

    Rows are dropped if the id is null, or if the vector is null, zero, differs from the most common
    embedding dimension, or has a null or non-finite component. A query never matches its own id,
    and returns all other embeddings if there are fewer than ``count``. Embeddings are not
    deduplicated. Queries are deduplicated by id, keeping the lexicographically greatest vector.
    Other columns are ignored, and empty input produces empty output.
    """
    if count < 1 or not 0 < confidence < 1:
        raise ValueError("count must be positive and confidence between 0 and 1")
    points_df, queries_df = (
        select_vectors(df).dropna() for df in (embeddings, queries)
    )
    stats = compute_vector_stats(points_df)
    points_df = points_df.filter(is_comparable(stats))
    queries_df = aggregate(
        queries_df.filter(is_comparable(stats)), "vec_id", embedding=F.max("embedding")
    )

    matrix = np.random.default_rng(seed).standard_normal(
        (stats.dimension + 1, projections)
    )
    projection = Projection(
        matrix, stats.max_norm, chi_square_quantile(confidence, projections)
    )
    projected_point, projected_query = (
        _project_embeddings(project, stats.dimension)
        for project in (projection.of_points, projection.of_queries)
    )
    depth = min(stats.rows // block_rows, sample_rows // _LEAST_PER_CELL).bit_length()
    sample_size = min(_SAMPLED_PER_CELL << depth, sample_rows)
    top_tree = KdTree(
        to_matrix(
            draw_sample(points_df, stats.rows, sample_size, projected_point),
            projections,
        ),
        depth,
    )
    points_df = _assign_cells(points_df, projected_point, top_tree)
    queries_df = _assign_cells(queries_df, projected_query, top_tree)

    # Materialize because the generated row ids can change when a lost task is retried.
    points_df = materialize(
        points_df.withColumn("lot", F.monotonically_increasing_id()), "projected"
    )
    queries_df = queries_df.withColumn("lot", F.col("vec_id"))
    cell_index = _CellIndex(points_df, projections, block_rows)
    points_df = cell_index.with_block(points_df)
    queries_df = cell_index.with_block(queries_df)

    initial_results = _search_blocks(
        points_df, queries_df.withColumn("floor", F.lit(-math.inf)), projection, count
    )
    initial_results = materialize(initial_results, "at-home")
    min_score = F.coalesce(F.get("scores", count - 1), F.lit(-math.inf))
    min_scores = initial_results.select(
        F.col("query_id").alias("vec_id"), min_score.alias("floor")
    )
    probes = (
        queries_df.withColumnRenamed("block", "home")
        .join(min_scores, "vec_id")
        .withColumn("block", F.explode(cell_index.blocks_in_reach(projection)))
        .filter("block != home")
    )
    candidates = initial_results.union(
        _search_blocks(points_df, probes, projection, count)
    ).selectExpr("query_id", "inline(arrays_zip(vec_ids, scores)) AS (vec_id, score)")
    ranked = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], count)
    return ranked.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        half = value / 2
        return sum(
            math.exp(s * math.log(half) - half - math.lgamma(s + 1)) for s in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _project_embeddings(
    project: Callable[[np.ndarray], np.ndarray], dimension: int
) -> Column:
    def project_batch(embeddings: pa.Array) -> pa.Array:
        projected = project(to_matrix(embeddings, dimension))
        return pa.ListArray.from_arrays(
            np.arange(len(projected) + 1) * projected.shape[1], projected.ravel()
        )

    return F.arrow_udf(project_batch, "array<double>")("embedding")


def _assign_cells(
    vectors_df: DataFrame, projected: Column, top_tree: KdTree
) -> DataFrame:
    """Add each vector's projected coordinates (``at``) and the ``cell`` that contains them."""
    axes, split_values = top_tree.axes, top_tree.cuts

    def find_cells(coordinates: pa.Array) -> pa.Array:
        return pa.array(
            assign_leaves(
                to_matrix(coordinates, len(coordinates[0])), axes, split_values
            )
        )

    return vectors_df.withColumns(
        {"at": projected, "cell": F.arrow_udf(find_cells, "long")(projected)}
    )


class _CellIndex:
    """Bounding boxes and block ranges of the non-empty cells (at most one per few sampled rows).

    Skewed cells are split into multiple blocks, e.g. when a third of all vectors are identical.
    """

    def __init__(self, points_df: DataFrame, projections: int, block_rows: int):
        coordinates = [F.col("at")[axis] for axis in range(projections)]
        cells = aggregate(
            points_df,
            "cell",
            blocks=F.ceil(F.count("*") / block_rows),
            lows=F.array(*map(F.min, coordinates)),
            highs=F.array(*map(F.max, coordinates)),
        )
        cells = cells.toArrow().sort_by("cell")
        self._boxes = [
            to_matrix(cells[name], projections) for name in ("lows", "highs")
        ]
        first_blocks = pa.array(lengths_to_offsets(cells["blocks"].to_numpy())[:-1])
        self._blocks = cells.select(["cell", "blocks"]).append_column(
            "first_block", first_blocks
        )

    def with_block(self, vectors_df: DataFrame) -> DataFrame:
        """Assign each vector a ``block`` in its cell by hashing ``lot``, or 0 for an empty cell."""
        blocks = F.broadcast(vectors_df.sparkSession.createDataFrame(self._blocks))
        block = F.col("first_block") + F.pmod(F.xxhash64("lot"), "blocks")
        return vectors_df.join(blocks, "cell", "left").select(
            "vec_id", "embedding", F.coalesce(block, F.lit(0)).alias("block")
        )

    def blocks_in_reach(self, projection: Projection) -> Column:
        """Return the blocks to probe, pruning cells by bounding box and the ``floor`` score."""
        boxes = self._boxes
        first_blocks, block_counts = columns_to_numpy(
            self._blocks, "first_block", "blocks"
        )

        def find_candidate_blocks(
            embeddings: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            queries = to_matrix(embeddings, projection.dimension)
            blocks = []
            for query, min_score in zip(queries, min_scores.to_pylist()):
                distances = squared_box_distances(*boxes, projection.of_queries(query))
                in_radius = distances <= projection.reach(math.hypot(*query), min_score)
                blocks.append(
                    concat_ranges(first_blocks[in_radius], block_counts[in_radius])
                )
            return pa.array(blocks, pa.list_(pa.int64()))

        return F.arrow_udf(find_candidate_blocks, "array<bigint>")("embedding", "floor")


def _search_blocks(
    points_df: DataFrame, queries_df: DataFrame, projection: Projection, count: int
) -> DataFrame:
    """Search each query's ``block``. Tasks load one block at a time and stream its queries."""

    def search_partition(batches: Batches) -> Batches:
        current_block = None
        point_batches = []
        index = None
        for block, is_query, rows in _iter_block_runs(batches):
            if block != current_block:
                current_block = block
                point_batches = [rows[:0]]
                index = None
            if not is_query:
                point_batches.append(rows)
                continue
            if index is None:
                table = pa.Table.from_batches(point_batches)
                vectors = to_matrix(table["embedding"], projection.dimension)
                index = BlockIndex(table["vec_id"].to_numpy(), vectors, projection)
            query_ids, min_scores = columns_to_numpy(rows, "vec_id", "floor")
            queries = to_matrix(rows["embedding"], projection.dimension)
            ids, scores = zip(
                *map(index.search, query_ids, queries, repeat(count), min_scores)
            )
            result_arrays = pa.array(ids, pa.list_(pa.int64())), pa.array(
                scores, pa.list_(pa.float64())
            )
            yield pa.record_batch(
                [query_ids, *result_arrays], ["query_id", "vec_ids", "scores"]
            )

    combined_df = points_df.unionByName(
        queries_df.select(*points_df.columns, "floor"), allowMissingColumns=True
    )
    # The search is expensive relative to its input size, so AQE must not coalesce these partitions.
    num_partitions = int(
        points_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        combined_df.withColumn("is_query", F.isnotnull("floor"))
        .repartition(num_partitions, "block")
        .sortWithinPartitions("block", "is_query", "vec_id")
        .mapInArrow(search_partition, _SEARCH_RESULT_SCHEMA)
    )


def _iter_block_runs(batches: Batches) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Yield contiguous batch slices that share the same ``block`` and ``is_query`` values."""
    for batch in batches:
        block, is_query = columns_to_numpy(batch, "block", "is_query")
        for start, end in pairwise(find_run_offsets(block, is_query)):
            yield block[start], is_query[start], batch[start:end]
