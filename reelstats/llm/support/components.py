"""Cluster duplicates by finding the connected components of the duplicate graph."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.lookups import lookup
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import IterationState

EDGE_SCHEMA = "node bigint, root bigint"
BLOCK_EDGES = 250_000


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root ``node`` to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = find_component_roots(len(nodes), *np.split(node_indices, 2))
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's component, given edges from ``src`` to ``dst``."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def with_roots(
    nodes: DataFrame, edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Add ``root``: the smallest node in each ``node``'s component, or itself if isolated.

    ``edges`` is a union of `build_star_edges` outputs. Each iteration merges the stars within
    blocks of about ``block_edges`` edges, then points every edge at its root's root. This makes at
    least as much progress as one star contraction step (Kiveris et al. 2014). Blocks are keyed by
    leaf rather than by root, so a very large component does not cause skew.
    """
    state = IterationState(nodes.sparkSession, "components")
    while True:
        edges, metrics = state.save(edges, edges=F.count("*"))
        num_blocks = max(1, math.ceil(metrics["edges"] / block_edges))
        grouped = edges.withColumn(
            "block", F.pmod(F.xxhash64("node"), num_blocks)
        ).groupBy("block")
        edges, _ = state.save(grouped.applyInArrow(_merge_block_stars, EDGE_SCHEMA))
        if num_blocks == 1 or _is_star_forest(edges):
            return nodes.join(edges, "node", "left").withColumn(
                "root", F.coalesce("root", "node")
            )
        next_roots = aggregate(
            edges, F.col("node").alias("root"), next_root=F.min("root")
        )
        joined = lookup(edges, next_roots, "root", "left")
        edges = joined.selectExpr(
            "node", "coalesce(next_root, root) AS root"
        ).distinct()


def with_component_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Replace ``root`` with ``component_id``, the minimum ``id_column`` per root."""
    component_ids = aggregate(df, "root", component_id=F.min(id_column))
    return lookup(df, component_ids, "root").drop("root")


def _merge_block_stars(block: pa.Table) -> pa.Table:
    return pa.table(
        build_star_edges(block["node"].to_numpy(), block["root"].to_numpy())
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = aggregate(
        endpoints, "node", degree=F.count("*"), is_leaf=F.bool_or("is_leaf")
    )
    return degrees.filter("is_leaf AND degree > 1").isEmpty()
