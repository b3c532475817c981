"""NumPy kernels for matrix operations. Each runs on one bounded block partitioned by Spark.

The functions are pickled by value, so the package need not be installed on the executors.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per dense matrix product, to bound memory usage.
_SLICE_SIZE = 256
_BATCHES_PER_CHUNK = 64
_PAIRS_PER_CHUNK = 500_000
# Tolerance larger than the floating-point error of a cosine similarity.
_EPSILON = 1e-12
_NEIGHBOURS_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbour": pa.int64(), "cosine": pa.float64()}
)
_SUFFIXES_SCHEMA = pa.schema({"tile": pa.int32(), "tails": pa.binary()})
_RECOMMENDATIONS_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "movie_id": pa.int64(), "score": pa.float64()}
)


def pack_suffixes_by_tile(
    batches: Iterable[pa.RecordBatch], ranges: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Serialize, per tile, each sorted list's suffix starting in its range. ``heads`` counts the members in range."""
    range_starts, salts = (ranges[name].to_numpy() for name in ("first", "salts"))
    first_tile = np.cumsum(salts) - salts
    for batch in batches:
        entries = {
            name: batch[name].flatten().to_numpy()
            for name in ("member", "weight", "marks")
        }
        lengths = batch["member"].value_lengths().to_numpy()
        row_idx = np.repeat(np.arange(len(batch)), lengths)
        range_idx = range_starts.searchsorted(entries["member"], side="right") - 1
        starts = np.flatnonzero(
            np.diff(row_idx, prepend=-1) | np.diff(range_idx, prepend=-1)
        )
        head_counts = np.diff(starts, append=len(row_idx)).astype(np.int32)
        row_idx = row_idx[starts]
        range_idx = range_idx[starts]
        widths = np.cumsum(lengths)[row_idx] - starts
        tile_ids = (
            first_tile[range_idx]
            + batch["group"].to_numpy()[row_idx] % salts[range_idx]
        )
        pairable_idx = np.flatnonzero(widths > 1)
        for tile_id, positions in group_indices(tile_ids[pairable_idx]):
            selected = pairable_idx[positions]
            indices, offsets = concat_ranges(
                starts[selected], widths[selected]
            ), np.append(0, widths[selected].cumsum())
            suffixes = {
                name: pa.ListArray.from_arrays(offsets, values[indices])
                for name, values in entries.items()
            }
            suffixes |= {
                "is_salted": salts[range_idx[selected]] > 1,
                "heads": head_counts[selected],
            }
            yield pa.record_batch(
                [[tile_id], [serialize_table(pa.table(suffixes))]],
                schema=_SUFFIXES_SCHEMA,
            )


def count_tile_overlaps(
    tile: pa.Table, min_shared: int, top_k: int | None, mask_bits: int
) -> pa.Table:
    """Count the groups shared by each list's leading members (``heads``) and the members after them.

    An unsalted tile has complete counts for its pairs, so it returns only those that qualify.
    """
    tile = pa.concat_tables(map(unpack, tile["tails"])).combine_chunks()
    ids, weight, marks = (
        _flatten_column(tile, name) for name in ("member", "weight", "marks")
    )
    distinct_ids = np.sort(pa.array(ids).unique().to_numpy())
    ids, member_idx = distinct_ids, distinct_ids.searchsorted(ids)
    size, hot_mask = np.empty((2, len(ids)), np.int64)
    size[member_idx], hot_mask[member_idx] = np.divmod(marks, 2**mask_bits)

    lengths = tile["member"].combine_chunks().value_lengths().to_numpy()
    ends = np.cumsum(lengths)
    head_counts = tile["heads"].to_numpy()
    heads = concat_ranges(ends - lengths, head_counts)
    widths = np.repeat(ends, head_counts) - heads - 1
    # Keep all pairs of a head member in the same chunk so that their counts are complete.
    order = np.argsort(member_idx[heads], kind="stable")
    cumulative_work = np.cumsum(np.bincount(member_idx[heads], widths))[
        member_idx[heads[order]]
    ]
    is_salted = tile["is_salted"][0].as_py()
    results = []
    for chunk in _split_by_work(order, cumulative_work):
        left = np.repeat(heads[chunk], widths[chunk])
        right = concat_ranges(heads[chunk] + 1, widths[chunk])
        pair_keys, pair_idx = np.unique(
            member_idx[left] * len(ids) + member_idx[right], return_inverse=True
        )
        shared = np.bincount(pair_idx)
        product = np.bincount(pair_idx, weight[left] * weight[right])

        a, b = np.divmod(pair_keys, len(ids))
        selected = np.arange(len(pair_keys))
        if not is_salted:
            total_shared = shared + np.bitwise_count(hot_mask[a] & hot_mask[b])
            selected = np.flatnonzero(total_shared >= min_shared)
            if top_k:
                jaccard = total_shared / (size[a] + size[b] - total_shared)
                selected = selected[
                    _is_in_top_k(a[selected], b[selected], jaccard[selected], top_k)
                ]
        value_columns = [
            shared[selected],
            product[selected].astype(np.float64),
            np.full(len(selected), is_salted),
        ]
        names = ["member_a", "member_b", "shared", "product", "is_salted"]
        results.append(
            pa.table([ids[a[selected]], ids[b[selected]], *value_columns], names)
        )
    return pa.concat_tables(results)


def frequent_items(
    batches: Iterable[pa.RecordBatch], tracked: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries (1982) summary of the first column, with up to ``tracked`` items and counts.

    Counts are never overestimated, and are underestimated by at most the row count divided by
    ``tracked``. Items whose count drops to zero are retained while capacity allows.
    """
    items = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    columns = (batch[0].to_numpy() for batch in batches)
    while chunk := list(islice(columns, _BATCHES_PER_CHUNK)):
        new_items, new_counts = np.unique(np.concatenate(chunk), return_counts=True)
        items, item_idx = np.unique(
            np.concatenate([items, new_items]), return_inverse=True
        )
        counts = np.bincount(item_idx, np.concatenate([counts, new_counts])).astype(
            np.int64
        )
        if len(items) > tracked:
            order = np.argsort(-counts, kind="stable")
            items = items[order[:tracked]]
            counts = counts[order[:tracked]] - counts[order[tracked]]
    yield pa.record_batch({"item": items, "count": counts})


def find_nearest_pivot(vectors: pa.ListArray, pivots: np.ndarray) -> pa.Array:
    """Return the index of each vector's nearest pivot."""
    points = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    chunks = (
        points[start : start + _SLICE_SIZE]
        for start in range(0, len(points), _SLICE_SIZE)
    )
    return pa.array(
        np.concatenate([(chunk @ pivots.T).argmax(axis=1) for chunk in chunks])
    )


def find_candidate_cells(block: pa.Table, pivots: np.ndarray, k: int) -> pa.Table:
    """For each vector in one cell, return a row per cell that may hold one of its ``k`` nearest neighbours.

    A vector with enough duplicates in this block is flagged ``is_settled`` and searches only this block.
    """
    points = _to_vector_matrix(block)
    home_cell = block["cell"][0].as_py()
    pivot_distances = np.sqrt(2 - 2 * (pivots @ pivots[home_cell] - _EPSILON))
    candidates = []
    for start in range(0, len(points), _SLICE_SIZE):
        chunk = points[start : start + _SLICE_SIZE]
        pivot_cosines = chunk @ pivots.T
        # Use ``k + 1`` because a vector matches itself. Pivots are data points, so they also give a lower bound.
        local_threshold = _kth_largest(chunk @ points.T, k + 1)
        threshold = (
            np.maximum(local_threshold, _kth_largest(pivot_cosines, k + 1)) - _EPSILON
        )
        is_settled = local_threshold >= 1 - _EPSILON

        is_candidate = pivot_cosines[:, [home_cell]] - pivot_cosines <= np.outer(
            np.sqrt(2 - 2 * threshold), pivot_distances
        )
        is_candidate[is_settled] = False
        is_candidate[:, home_cell] = True
        rows, cells = np.nonzero(is_candidate)
        queries = {name: block[name].take(start + rows) for name in ("id", "vector")}
        candidates.append(
            queries
            | {"floor": threshold[rows], "cell": cells, "is_settled": is_settled[rows]}
        )
    return pa.concat_tables(map(pa.table, candidates))


def find_neighbours_in_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` neighbours in the block per query, excluding itself, with cosine >= its ``floor``."""
    results = [_NEIGHBOURS_SCHEMA.empty_table()]
    if block.num_rows:
        candidate_ids = block["id"].to_numpy()
        points = _to_vector_matrix(block)
        for start in range(0, queries.num_rows, _SLICE_SIZE):
            chunk = queries.slice(start, _SLICE_SIZE)
            cosines = _to_vector_matrix(chunk) @ points.T
            has_candidate = cosines.max(axis=1) >= chunk["floor"].to_numpy()
            chunk = chunk.filter(has_candidate)
            query_ids = chunk["id"].to_numpy()
            cosines = np.where(
                query_ids[:, None] == candidate_ids, -np.inf, cosines[has_candidate]
            )
            top_idx = np.argpartition(-cosines, min(k, len(candidate_ids) - 1), axis=1)[
                :, :k
            ]
            cosines = np.take_along_axis(cosines, top_idx, axis=1)
            rows, positions = np.nonzero(cosines >= chunk["floor"].to_numpy()[:, None])
            columns = [
                query_ids[rows],
                candidate_ids[top_idx[rows, positions]],
                cosines[rows, positions],
            ]
            results.append(pa.table(columns, schema=_NEIGHBOURS_SCHEMA))
    return pa.concat_tables(results)


def find_candidate_blocks(
    vectors: pa.ListArray, thresholds: pa.Array, bounds: pa.Table
) -> pa.Array:
    """For each vector, return the blocks whose dot product upper bound meets its threshold."""
    points = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    low, high = (
        _flatten_column(bounds, name).reshape(-1, points.shape[1])
        for name in ("low", "high")
    )
    blocks = bounds["block"].to_numpy()
    max_norms = bounds["length"].to_numpy()
    candidates = []
    for start in range(0, len(points), _SLICE_SIZE):
        chunk, threshold = (
            points[start : start + _SLICE_SIZE],
            thresholds.to_numpy()[start : start + _SLICE_SIZE],
        )
        box_bound = np.maximum(chunk, 0) @ high.T + np.minimum(chunk, 0) @ low.T
        norm_bound = np.outer(np.linalg.norm(chunk, axis=1), max_norms)
        upper_bound = np.minimum(box_bound, norm_bound) + _EPSILON * norm_bound
        candidates += [blocks[mask] for mask in upper_bound >= threshold[:, None]]
    return pa.array(candidates, pa.list_(pa.int64()))


def find_top_movies_in_band(users: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` movies in their ``blocks``, excluding ``seen`` and scores below ``floor``."""
    if not users.num_rows or not movies.num_rows:
        return _RECOMMENDATIONS_SCHEMA.empty_table()
    movies = movies.sort_by("movie_id")
    ids, movie_blocks = (movies[name].to_numpy() for name in ("movie_id", "block"))
    user_factors = _to_vector_matrix(users)
    movie_factors = _to_vector_matrix(movies)
    thresholds = users["floor"].to_numpy()
    probe_users, seen_users = (
        users[name].combine_chunks().value_parent_indices().to_numpy()
        for name in ("blocks", "seen")
    )
    probe_blocks = _flatten_column(users, "blocks")
    seen_movies = ids.searchsorted(_flatten_column(users, "seen"))
    results = []
    for block in np.unique(probe_blocks):
        block_users = probe_users[probe_blocks == block]
        block_movies = np.flatnonzero(movie_blocks == block)
        in_block = (movie_blocks[seen_movies] == block) & np.isin(
            seen_users, block_users
        )
        seen_idx = block_users.searchsorted(
            seen_users[in_block]
        ), block_movies.searchsorted(seen_movies[in_block])
        for start in range(0, len(block_users), _SLICE_SIZE):
            chunk = block_users[start : start + _SLICE_SIZE]
            scores = user_factors[chunk] @ movie_factors[block_movies].T
            seen_slice = slice(*seen_idx[0].searchsorted([start, start + _SLICE_SIZE]))
            scores[seen_idx[0][seen_slice] - start, seen_idx[1][seen_slice]] = np.nan
            rows, columns = _top_k_indices(scores, thresholds[chunk], k)
            results.append(
                (chunk[rows], ids[block_movies[columns]], scores[rows, columns])
            )
    user_idx, movie_id, score = map(np.concatenate, zip(*results, strict=True))
    order = np.lexsort((movie_id, -score, user_idx))
    top_idx = order[
        np.arange(len(order)) - user_idx[order].searchsorted(user_idx[order]) < k
    ]
    return pa.table(
        [users["user_id"].take(user_idx[top_idx]), movie_id[top_idx], score[top_idx]],
        schema=_RECOMMENDATIONS_SCHEMA,
    )


def unpack_symmetric(triangles: np.ndarray, size: int) -> np.ndarray:
    """Rebuild symmetric matrices from lower triangles packed in row-major order along the last axis."""
    rows, columns = np.sort(np.indices((size, size)), axis=0)[::-1]
    return triangles[..., rows * (rows + 1) // 2 + columns]


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes, which are far smaller to shuffle than its rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(cell: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by `serialize_table`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(cell.as_buffer(), options=options).read_all()


def group_indices(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices where it occurs, both in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts)[1:], strict=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def _split_by_work(items: np.ndarray, cumulative_work: np.ndarray) -> list[np.ndarray]:
    return np.split(
        items, np.flatnonzero(np.diff(cumulative_work // _PAIRS_PER_CHUNK)) + 1
    )


def _top_k_indices(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of each row's top ``k`` scores that meet its threshold. Ties go to the lower column."""
    selected = scores >= thresholds[:, None]
    overflow_rows = np.flatnonzero(np.count_nonzero(selected, axis=1) > k)
    if len(overflow_rows):
        candidates = np.where(selected[overflow_rows], scores[overflow_rows], -np.inf)
        kth_score = np.partition(candidates, -k, axis=1)[:, [-k]]
        is_above = candidates > kth_score
        is_tied = candidates == kth_score
        remaining = k - is_above.sum(axis=1, keepdims=True)
        selected[overflow_rows] = is_above | is_tied & (
            is_tied.cumsum(axis=1) <= remaining
        )
    return np.divmod(np.flatnonzero(selected), scores.shape[1])


def _is_in_top_k(
    a: np.ndarray, b: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return whether each pair is in the top ``k`` of either member. Ties go to the lower partner id."""
    members = np.concatenate([a, b])
    partners = np.concatenate([b, a])
    order = np.lexsort((partners, -np.tile(scores, 2), members))
    is_top_k = np.empty(len(members), bool)
    is_top_k[order] = (
        np.arange(len(members)) - members[order].searchsorted(members[order]) < k
    )
    return is_top_k[: len(a)] | is_top_k[len(a) :]


def _kth_largest(cosines: np.ndarray, k: int) -> np.ndarray:
    """Return each row's ``k``-th largest cosine, or -1 (the minimum) if it has fewer than ``k`` values."""
    if cosines.shape[1] < k:
        return np.full(len(cosines), -1.0)
    return np.partition(cosines, -k, axis=1)[:, -k]


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return _flatten_column(table, "vector").reshape(table.num_rows, -1)


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()
