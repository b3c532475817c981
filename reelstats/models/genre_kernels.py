"""Compute genre evidence for movies from the users in one block of links.

This module is pickled by value, so the package does not need to be installed on the executors.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reelstats.graph.kernels import Block
from reelstats.operators.kernels import concat_ranges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EVIDENCE_SCHEMA = pa.schema(
    {"movie_id": pa.int64(), "genre": pa.string(), "evidence": pa.int64()}
)


def compute_genre_evidence(block: Block, weight_scale: int) -> pa.Table:
    """Compute per-genre evidence for each movie flagged ``is_asked``.

    Evidence is the sum, over the movie's raters, of rater weight times movies rated in the genre.
    High-degree users are excluded because the block may not contain all their links.
    """
    user_degrees = np.bincount(block.user)
    movie_degrees = np.bincount(block.movie)
    user_offsets = np.cumsum(user_degrees) - user_degrees
    movie_offsets = np.cumsum(movie_degrees) - movie_degrees
    users_by_movie = block.user[np.argsort(block.movie)]
    weights = np.where(
        block.users["is_busy"].to_numpy(), 0, -(-weight_scale // user_degrees)
    )
    movie_ids, is_target = (
        block.movies[name].to_numpy() for name in ("movie_id", "is_asked")
    )

    genre_lists = block.movies["genre_list"].combine_chunks()
    labels = pa.table(
        {"genre": genre_lists.flatten(), "movie": genre_lists.value_parent_indices()}
    )
    genres = labels.group_by("genre", use_threads=False).aggregate([("movie", "list")])
    tables = [_EVIDENCE_SCHEMA.empty_table()]
    for genre, movie_list in zip(genres["genre"], genres["movie_list"], strict=True):
        movies = movie_list.values.to_numpy()
        genre_counts = np.bincount(
            users_by_movie[concat_ranges(movie_offsets[movies], movie_degrees[movies])]
        )
        users = np.flatnonzero(genre_counts)
        rated_movies = block.movie[
            concat_ranges(user_offsets[users], user_degrees[users])
        ]
        evidence = np.bincount(
            rated_movies,
            np.repeat(genre_counts[users] * weights[users], user_degrees[users]),
            len(movie_ids),
        )
        targets = np.flatnonzero(evidence * is_target)
        columns = [
            movie_ids[targets],
            pa.repeat(genre, len(targets)),
            evidence[targets].astype(np.int64),
        ]
        tables.append(pa.table(columns, schema=_EVIDENCE_SCHEMA))
    return pa.concat_tables(tables)
