"""Kernels that assign the users in one block of links to subcommunities.

High-degree users are excluded because a block may not contain all their links. The functions are
pickled by value, so the package does not need to be installed on the executors.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reelstats.graph.kernels import Block, hash_to_shard
from reelstats.operators.kernels import serialize_table, group_indices, unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def user_parts(block: Block) -> pa.Table:
    """Return each user's best subcommunity as ``part``; null with no intra-community links."""
    subcommunities, assignments, _ = _choose_subcommunities(block)
    columns = {
        "user_id": block.users["user_id"],
        "link_count": np.bincount(block.user),
        "community_id": block.users["community_id"],
        "part": pa.array(subcommunities[assignments], mask=assignments < 0),
    }
    return pa.table(columns).filter(~block.users["is_busy"].to_numpy())


def count_block_subcommunity_links(block: Block, num_shards: int) -> pa.Table:
    """Return the block's partial link counts for `added_tallies`, serialized per shard."""
    subcommunities, assignments, is_internal = _choose_subcommunities(block)
    pair_keys = (
        block.movie[is_internal] * len(subcommunities)
        + assignments[block.user[is_internal]]
    )
    pair_keys, link_counts = np.unique(pair_keys, return_counts=True)
    movie_idx, subcommunity_idx = np.divmod(pair_keys, len(subcommunities))
    link_assignments = assignments[block.user]
    assigned_idx, total_degrees = np.unique(
        link_assignments[link_assignments >= 0], return_counts=True
    )
    partial_counts = (
        [
            block.movies["movie_id"].take(movie_idx),
            subcommunities[subcommunity_idx],
            link_counts,
        ],
        [
            pa.nulls(len(assigned_idx), pa.int64()),
            subcommunities[assigned_idx],
            total_degrees,
        ],
    )
    table = pa.concat_tables(
        pa.table(columns, ["movie_id", "part", "links"]) for columns in partial_counts
    )
    shard_ids = hash_to_shard(
        np.concatenate([partial_counts[0][0].to_numpy(), subcommunities[assigned_idx]]),
        num_shards,
    )
    table = table.combine_chunks()
    payloads = [
        {"shelf": shard_id, "tallies": serialize_table(table.take(indices))}
        for shard_id, indices in group_indices(shard_ids)
    ]
    return pa.Table.from_pylist(
        payloads, pa.schema({"shelf": pa.int32(), "tallies": pa.binary()})
    )


def added_tallies(parcels: pa.Table) -> pa.Table:
    """Sum the partial counts of intra-community ``links`` by movie and user subcommunity.

    Rows with a null ``movie_id`` hold the total degree of the subcommunity's users.
    """
    partial_counts = pa.concat_tables(map(unpack, parcels["tallies"]))
    sums = partial_counts.group_by(["movie_id", "part"], use_threads=False).aggregate(
        [("links", "sum")]
    )
    return sums.rename_columns({"links_sum": "links"}).sort_by("movie_id")


def _choose_subcommunities(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Choose the best subcommunity for each user in the block.

    Returns the candidate subcommunity ids, each user's index into them (-1 if unassigned), and a
    mask of the intra-community links.
    """
    user_communities, movie_communities = (
        nodes["community_id"].to_numpy() for nodes in (block.users, block.movies)
    )
    is_internal = user_communities[block.user] == movie_communities[block.movie]
    is_internal &= ~block.users["is_busy"].to_numpy()[block.user]
    movie_subcommunities = block.movies["part"].to_numpy()
    subcommunities, first_idx, inverse_idx = np.unique(
        movie_subcommunities, return_index=True, return_inverse=True
    )

    pair_keys = (
        block.user[is_internal] * len(subcommunities)
        + inverse_idx[block.movie[is_internal]]
    )
    pair_keys, link_counts = np.unique(pair_keys, return_counts=True)
    user_idx, subcommunity_idx = np.divmod(pair_keys, len(subcommunities))
    surplus = (
        link_counts
        - np.bincount(block.user)[user_idx]
        * block.movies["share"].to_numpy()[first_idx][subcommunity_idx]
    )
    max_surplus = np.full(len(block.users), -np.inf)
    assignments = np.full(len(block.users), -1)
    np.maximum.at(max_surplus, user_idx, surplus)
    is_best = surplus == max_surplus[user_idx]
    np.maximum.at(assignments, user_idx[is_best], subcommunity_idx[is_best])
    return subcommunities, assignments, is_internal
