"""Kernels for k-core peeling within one block of links.

Movies and high-degree users have a ``links`` column holding their degree across all blocks, or 0 if
already removed. Removals in other blocks are not visible here, so degrees are upper bounds and no
node is removed prematurely. The functions are pickled by value, so the package does not need to be
installed on the executors.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelstats.graph.kernels import Block
from reelstats.operators.kernels import concat_ranges

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_removed_shared_links(block: Block, min_degree: int) -> pa.Table:
    """Return ``member_id, kind, lost`` for movies and high-degree users that lose links here."""
    is_removed = ~_compute_k_core_mask(block, min_degree)
    is_high_degree = block.users["is_busy"].to_numpy()[block.user]
    tables = []
    for kind, nodes, endpoints in (
        ("movie", block.movies, block.movie[is_removed]),
        ("user", block.users, block.user[is_removed & is_high_degree]),
    ):
        indices, removed_counts = np.unique(endpoints, return_counts=True)
        columns = [
            nodes[f"{kind}_id"].take(indices),
            pa.repeat(kind, len(removed_counts)),
            removed_counts,
        ]
        tables.append(pa.table(columns, ["member_id", "kind", "lost"]))
    return pa.concat_tables(tables)


def get_remaining_users(block: Block, min_degree: int) -> pa.Table:
    """Return ``member_id, core_links`` for users left after peeling, except high-degree users."""
    core_degrees = np.bincount(
        block.user[_compute_k_core_mask(block, min_degree)], minlength=len(block.users)
    )
    users = pa.table({"member_id": block.users["user_id"], "core_links": core_degrees})
    return users.filter((core_degrees > 0) & ~block.users["is_busy"].to_numpy())


def get_remaining_links(block: Block, min_degree: int) -> pa.Table:
    """Return ``user_id, movie_id`` for the links left after peeling."""
    core_mask = _compute_k_core_mask(block, min_degree)
    user_ids = block.users["user_id"].take(block.user[core_mask])
    movie_ids = block.movies["movie_id"].take(block.movie[core_mask])
    return pa.table({"user_id": user_ids, "movie_id": movie_ids})


def _compute_k_core_mask(block: Block, min_degree: int) -> np.ndarray:
    """Iteratively remove nodes below ``min_degree`` and return a mask of the remaining links."""
    user_degrees = pa.array(np.bincount(block.user))
    if "links" in block.users.column_names:
        user_degrees = pc.coalesce(block.users["links"], user_degrees)
    degrees = np.concatenate([user_degrees, block.movies["links"]])
    # Link i has its user endpoint at index i and its movie endpoint at i + len(block.user).
    endpoints = np.concatenate([block.user, block.movie + len(block.users)])
    local_degrees = np.bincount(endpoints)
    sort_order = np.argsort(endpoints)
    offsets = np.cumsum(local_degrees) - local_degrees

    is_removed = degrees < min_degree
    frontier = np.flatnonzero(is_removed)
    while len(frontier):
        neighbours = endpoints[
            sort_order[concat_ranges(offsets[frontier], local_degrees[frontier])]
            - len(block.user)
        ]
        np.subtract.at(degrees, neighbours, 1)
        frontier = np.unique(
            neighbours[(degrees[neighbours] < min_degree) & ~is_removed[neighbours]]
        )
        is_removed[frontier] = True
    return ~is_removed[endpoints].reshape(2, -1).any(axis=0)
