"""Exact nearest neighbours by cosine similarity, without an all-pairs comparison.

A sample of the vectors serves as pivots, and each vector is assigned to the Voronoi cell of its nearest
pivot. The other vectors in that cell give it a threshold (``floor``): a lower bound on the cosine of
its k-th nearest neighbour. Another cell is searched only if its boundary is close enough for a member
to meet that threshold, which prunes most cells in low dimensions.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.kernels import (
    find_candidate_cells,
    find_nearest_pivot,
    find_neighbours_in_block,
)
from reelstats.operators.lookups import lookup
from reelstats.operators.ordering import top_per_group
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import materialize


def find_nearest_neighbours(
    vectors: DataFrame, count: int, block_size: int = 2048
) -> DataFrame:
    """Return ``id, neighbour, cosine, rank_no`` for a materialized table of ``id`` and unit ``vector``.

    The number of cells is about the square root of the vector count, so the pivots sent to every task
    take 6 MB for ten billion vectors in 8 dimensions. A cell with more than ``block_size`` vectors
    is split into chunks, all of which are searched.

    Ties for the last rank are broken arbitrarily.
    """
    pivot_count = math.isqrt(vectors.count()) + count
    pivot_sample = vectors.orderBy(F.xxhash64("id")).limit(pivot_count)
    pivots = np.array([row.vector for row in pivot_sample.collect()])

    nearest_pivot_udf = F.arrow_udf(
        lambda column: find_nearest_pivot(column, pivots), "bigint"
    )
    assigned = materialize(
        vectors.select("id", "vector", nearest_pivot_udf("vector").alias("cell")),
        "cells",
    )
    chunk_counts = aggregate(assigned, "cell", chunks=F.ceil(F.count("*") / block_size))
    # Only one row per pivot. Broadcast it to avoid shuffling every query vector twice.
    chunk_counts = F.broadcast(materialize(chunk_counts, "chunks"))
    points = lookup(assigned, chunk_counts, "cell").withColumn(
        "chunk", F.pmod(F.xxhash64("id"), "chunks")
    )
    candidate_cells = points.groupBy("cell", "chunk").applyInArrow(
        lambda block: find_candidate_cells(block, pivots, count),
        "id long, vector array<double>, floor double, cell long, is_settled boolean",
    )

    # Hash a cell's queries into as many buckets (``lane``) as it has chunks; a task pairs one of each.
    bucketed_queries = (
        lookup(candidate_cells, chunk_counts, "cell")
        .withColumn("lane", F.pmod(F.xxhash64("id"), "chunks"))
        .selectExpr(
            "*",
            "explode(if(is_settled, array(lane), sequence(0, chunks - 1))) AS chunk",
        )
    )
    replicated_points = points.selectExpr(
        "*", "explode(sequence(0, chunks - 1)) AS lane"
    )
    cogroup_keys = ["cell", "chunk", "lane"]
    neighbours = (
        bucketed_queries.groupBy(cogroup_keys)
        .cogroup(replicated_points.groupBy(cogroup_keys))
        .applyInArrow(
            lambda queries, block: find_neighbours_in_block(queries, block, count),
            "id long, neighbour long, cosine double",
        )
    )
    return top_per_group(neighbours, ["id"], [F.desc("cosine"), "neighbour"], count)
