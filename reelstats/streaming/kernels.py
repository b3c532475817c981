"""Python functions for the streaming jobs, applied per Arrow batch or per state group.

The functions are pickled by value, so the package need not be installed on the executors.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field order is also the sort order, which puts the latest vote last for each (user, movie) pair.
_VOTE_DTYPE = np.dtype(
    [
        ("user_id", "<i8"),
        ("movie_id", "<i8"),
        ("is_dated", "?"),
        ("ts", "<i8"),
        ("rating", "<f8"),
    ]
)


def distinct_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate the rows within each batch."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def keep_latest_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep only the latest vote per user and movie within each batch."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [(name, "ascending") for name in _VOTE_DTYPE.names]
        )
        user_ids, movie_ids = (
            sorted_batch[name].to_numpy() for name in ("user_id", "movie_id")
        )
        yield sorted_batch.filter(
            _is_last_in_group(user_ids) | _is_last_in_group(movie_ids)
        )


def update_vote_state(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert votes into the group state and emit deltas to each movie's ``voters`` and ``votes``."""
    stored = np.frombuffer(state.get[0] if state.exists else b"", _VOTE_DTYPE)
    for pdf in batches:
        incoming = np.rec.fromarrays(
            [pdf[name].to_numpy() for name in _VOTE_DTYPE.names], _VOTE_DTYPE
        )
        votes = np.concatenate([incoming, stored])
        # The sort is stable, so a stored vote takes precedence over an incoming duplicate.
        order = np.lexsort([votes[name] for name in reversed(_VOTE_DTYPE.names)])
        votes = votes[order]
        is_latest = _is_last_in_group(votes["user_id"]) | _is_last_in_group(
            votes["movie_id"]
        )
        delta = is_latest.astype(np.int64) - (order >= len(incoming))
        stored = votes[is_latest]
        changed = votes[delta != 0]
        delta = delta[delta != 0]
        yield pd.DataFrame(
            {
                "movie_id": changed["movie_id"],
                "voters": delta,
                "votes": delta * changed["rating"],
            }
        )
    state.update((stored.tobytes(),))


def _is_last_in_group(keys: np.ndarray) -> np.ndarray:
    return np.append(keys[1:] != keys[:-1], True)
