"""Python kernels for `PackedLinks`, each operating on one block or shard of bounded size.

The functions are pickled by value, so the package need not be installed on the executors.
The ``band`` column holds the block group id, and ``shelf`` holds the shard id.
"""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelstats.operators.kernels import serialize_table, group_indices, unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Constants for a hash that Spark and NumPy can both compute without overflow.
PRIME, MULTIPLIER = 2**31 - 1, 1_583_458_089
# Sentinel shard id for messages that contain user attributes.
_USER_SHARD = -1
_MESSAGE_SCHEMA = pa.schema(
    {"band": pa.int32(), "shelf": pa.int32(), "content": pa.binary()}
)


class Block:
    """A deserialized block of links, with its ``users`` and ``movies`` and their attributes.

    Link n connects row ``user[n]`` of ``users`` to row ``movie[n]`` of ``movies`` and has value
    ``value[n]``. Links are sorted by user. ``places`` holds each movie's row index in the block
    group's movie table.
    """

    def __init__(self, packed: pa.Table, movies: pa.Table, users: pa.Table | None):
        self.users, block_movies, links = (
            unpack(packed[name][0]) for name in ("users", "movies", "links")
        )
        self.user, self.movie = (
            links[endpoint].to_numpy().astype(np.intp) for endpoint in ("user", "movie")
        )
        self.value = links["value"].to_numpy()
        self.places = (
            movies["movie_id"]
            .to_numpy()
            .searchsorted(block_movies["movie_id"].to_numpy())
        )
        self.movies = (
            movies if len(block_movies) == len(movies) else movies.take(self.places)
        )
        if users is not None:
            self.users = _concat_columns(
                self.users, _lookup_rows(self.users, users, "user_id")
            )
        # Arrow's pool would otherwise retain freed memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()

    def whole(self, sums: np.ndarray, offset: int = 0) -> np.ndarray:
        """Replace high-degree users' partial sums, in place, with their totals across all blocks.

        ``sums`` has one row per user, starting at user index ``offset``.
        """
        if "totals" in self.users.column_names:
            totals = self.users["totals"].slice(offset, len(sums))
            if totals.null_count < len(totals):
                sums[totals.is_valid().to_numpy()] = matrix(totals.drop_null())
        return sums


class BlockGroup:
    """Blocks that share one ``movies`` attribute table and are deserialized one at a time."""

    def __init__(self, packed: pa.Table, messages: pa.Table, num_shards: int):
        self.number = packed["band"][0].as_py()
        self._packed = packed
        payloads = dict(
            zip(messages["shelf"].to_pylist(), map(unpack, messages["content"]))
        )
        self._users = payloads.pop(_USER_SHARD, None)
        movies = _get_distinct_movie_ids(packed)
        movie_attrs = pa.concat_tables(payloads[shard] for shard in sorted(payloads))
        order = np.concatenate(
            [indices for _, indices in _group_by_shard(movies, num_shards)]
        )
        self.movies = _concat_columns(movies, movie_attrs.take(np.argsort(order)))

    def __iter__(self) -> Iterator[Block]:
        for row in np.argsort(self._packed["block"].to_numpy()):
            yield Block(self._packed.slice(row, 1), self.movies, self._users)

    def movie_sums(self, aggregator: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply ``aggregator`` to each block and sum the results per movie."""
        if len(self._packed) == 1:
            return aggregator(*self)
        totals = None
        for block in self:
            sums = aggregator(block)
            if totals is None:
                totals = np.zeros((len(self.movies), *sums.shape[1:]))
            totals[block.places] += sums
        return totals


def pack_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's links into a single row."""
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches).sort_by("user_id")
    _, first_idx, user_idx = np.unique(
        rows["user_id"].to_numpy(), return_index=True, return_inverse=True
    )
    movie_ids, movie_idx = np.unique(rows["movie_id"].to_numpy(), return_inverse=True)
    users = rows.select(["user_id", "is_busy"]).take(first_idx)
    links = {
        "user": user_idx.astype(np.int32),
        "movie": movie_idx.astype(np.int32),
        "value": rows["value"],
    }
    yield pa.record_batch(
        {
            "block": rows["block"][:1].combine_chunks(),
            "movie_count": [len(movie_ids)],
            "user_ids": [users["user_id"].to_numpy()],
            "users": [serialize_table(users)],
            "movies": [serialize_table(pa.table({"movie_id": movie_ids}))],
            "links": [serialize_table(pa.table(links))],
        }
    )


def band_movies(packed: pa.Table) -> pa.Table:
    """Serialize a block group's distinct movie ids into a single row."""
    ids = _get_distinct_movie_ids(packed)
    return pa.table(
        {
            "band": packed["band"][:1],
            "movie_count": [len(ids)],
            "movies": [serialize_table(ids)],
        }
    )


def build_routing_table(
    batches: Iterable[pa.RecordBatch], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the movie ids that each block group needs from each shard."""
    for batch in batches:
        for group_id, movies in zip(
            batch["band"].to_pylist(), map(unpack, batch["movies"])
        ):
            shard_indices = _group_by_shard(movies, num_shards)
            yield from _build_message_table(
                (group_id, shard, movies.take(idx)) for shard, idx in shard_indices
            ).to_batches()


def movie_parcels(routes: pa.Table, figures: pa.Table) -> pa.Table:
    """Build one message of a shard's movie attributes per block group.

    Rows follow the routing table's order, so movie ids are omitted.
    """
    route_ids = [unpack(route) for route in routes["content"]]
    rows = (
        _lookup_rows(pa.concat_tables(route_ids), figures, "movie_id")
        if route_ids
        else figures
    )
    end_offsets = np.cumsum([len(ids) for ids in route_ids])
    payloads = (rows[end - len(ids) : end] for ids, end in zip(route_ids, end_offsets))
    return _build_message_table(
        zip(routes["band"].to_pylist(), routes["shelf"].to_pylist(), payloads)
    )


def user_parcel(figures: pa.Table) -> pa.Table:
    """Serialize a block group's user attributes into a single message."""
    return _build_message_table(
        [(figures["band"][0].as_py(), _USER_SHARD, figures.drop_columns("band"))]
    )


def pack_partial_sums(group: BlockGroup, sums: np.ndarray, num_shards: int) -> pa.Table:
    """Split a block group's per-movie sums into one message per shard."""
    group_id = group.number
    shard_indices = _group_by_shard(group.movies, num_shards)
    return _build_message_table(
        (group_id, shard, pa.table({"sums": sums[idx].ravel()}))
        for shard, idx in shard_indices
    )


def merge_partial_sums(
    routes: pa.Table,
    messages: pa.Table,
    decode: Callable | None,
    finalize: Callable | None,
) -> pa.Table:
    """Merge the partial sums from all blocks into ``sums`` for each movie in a shard."""
    route_ids = [unpack(route)["movie_id"].to_numpy() for route in routes["content"]]
    movie_ids = np.unique(np.concatenate(route_ids))
    totals = None
    for route_idx, message_idx in zip(
        *(np.argsort(table["band"].to_numpy()) for table in (routes, messages))
    ):
        flat_sums = unpack(messages["content"][message_idx])["sums"].to_numpy()
        num_movies = len(route_ids[route_idx])
        sums = (
            decode(flat_sums, num_movies)
            if decode
            else flat_sums.reshape(num_movies, -1)
        )
        if totals is None:
            totals = np.zeros((len(movie_ids), sums.shape[1]))
        totals[movie_ids.searchsorted(route_ids[route_idx])] += sums
    return pa.table(
        {
            "movie_id": movie_ids,
            "sums": to_list_array(finalize(totals) if finalize else totals),
        }
    )


def select_high_degree_sums(block: Block, sums: np.ndarray) -> pa.Table:
    """Filter per-user sums to the high-degree users."""
    is_high_degree = block.users["is_busy"].to_numpy()
    ids = block.users["user_id"].filter(is_high_degree)
    return pa.table({"user_id": ids, "sums": to_list_array(sums[is_high_degree])})


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def hash_to_shard(ids: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard that each id hashes to."""
    return ids % PRIME * MULTIPLIER % PRIME % num_shards


def _get_distinct_movie_ids(packed: pa.Table) -> pa.Table:
    """Return the distinct movie ids across the blocks, in ascending order."""
    ids = np.empty(0, np.int64)
    for movies in map(unpack, packed["movies"]):
        ids = np.sort(np.append(ids, movies["movie_id"].to_numpy()), kind="stable")
        ids = ids[np.append(True, ids[1:] != ids[:-1])]
    return pa.table({"movie_id": ids})


def _group_by_shard(
    movies: pa.Table, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each non-empty shard with the row indices of its movies."""
    return group_indices(hash_to_shard(movies["movie_id"].to_numpy(), num_shards))


def _lookup_rows(members: pa.Table, figures: pa.Table, key: str) -> pa.Table:
    return figures.drop_columns(key).take(pc.index_in(members[key], figures[key]))


def _concat_columns(left: pa.Table, right: pa.Table) -> pa.Table:
    return pa.table(
        left.columns + right.columns, left.column_names + right.column_names
    )


def _build_message_table(messages: Iterable[tuple[int, int, pa.Table]]) -> pa.Table:
    rows = (
        [[group_id], [shard], [serialize_table(payload)]]
        for group_id, shard, payload in messages
    )
    return pa.Table.from_batches(
        (pa.record_batch(row, schema=_MESSAGE_SCHEMA) for row in rows), _MESSAGE_SCHEMA
    )
