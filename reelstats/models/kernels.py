"""Build and solve the ALS normal equations for one block of links.

Each equation is stored as a row of sums: the lower triangle of its matrix, its right-hand side and
its rating count. This module is pickled by value, so the package does not need to be installed on
the executors.
"""

import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reelstats.graph.kernels import Block, to_list_array, matrix
from reelstats.operators.kernels import concat_ranges, unpack_symmetric

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of links or equations per batch. Bounds the memory used by intermediate products.
_SLICE_SIZE = 8_192
# Below this count, raw ratings take less space than their aggregated sums.
_MIN_SUMMED = 6


class AlsSolver:
    """Solver for one side's factors. ``common`` is the matrix term shared by all its equations."""

    def __init__(self, implicit: bool, regularization: float, common: np.ndarray):
        self.implicit = implicit
        self.regularization = regularization
        self.common = common

    def busy_equations(self, block: Block) -> np.ndarray:
        """Compute the block's partial equations for high-degree users, leaving other rows untouched."""
        is_high_degree = block.users["is_busy"].to_numpy()
        link_idx = np.flatnonzero(is_high_degree[block.user])
        owner_idx = np.cumsum(is_high_degree)[block.user[link_idx]] - 1
        movie_factors = matrix(block.movies["vector"])
        sums = self._equations(
            owner_idx, block.movie[link_idx], block.value[link_idx], movie_factors
        )
        equations = np.zeros((len(is_high_degree), sums.shape[1]))
        equations[is_high_degree] = sums
        return equations

    def users(self, block: Block) -> pa.Table:
        """Return ``user_id, vector``. A high-degree user's row is duplicated across their blocks."""
        vectors = to_list_array(self._user_vectors(block))
        return pa.table({"user_id": block.users["user_id"], "vector": vectors})

    def movie_equations(self, block: Block) -> "FoldedEquations":
        """Solve the block's user factors and return its partial equations for each movie."""
        return FoldedEquations(self, block, self._user_vectors(block))

    def fold(self, counts: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        """Pack per-movie (vector, value) ``ratings`` as sums, or as raw rows where that is smaller."""
        is_sparse = counts < _MIN_SUMMED
        is_raw = np.repeat(is_sparse, counts)
        sums = self._summed(counts[~is_sparse], ratings[~is_raw])
        return np.concatenate([counts, ratings[is_raw].ravel(), sums.ravel()])

    def unfold(self, packed: np.ndarray, movies: int) -> np.ndarray:
        """Unpack the output of `fold` into one equation per movie; ``movies`` is the movie count."""
        counts = packed[:movies].astype(np.intp)
        width = len(self.common) + 1
        is_sparse = counts < _MIN_SUMMED
        raw_ratings, sums = np.split(packed[movies:], [counts[is_sparse].sum() * width])
        sparse_sums = self._summed(counts[is_sparse], raw_ratings.reshape(-1, width))
        equations = np.empty((movies, sparse_sums.shape[1]))
        equations[is_sparse], equations[~is_sparse] = sparse_sums, sums.reshape(
            -1, sparse_sums.shape[1]
        )
        return equations

    def solve(self, equations: np.ndarray) -> np.ndarray:
        """Solve the regularized normal equations, returning one factor vector per row."""
        rank, solutions = len(self.common), []
        for start in range(0, len(equations), _SLICE_SIZE):
            batch = equations[start : start + _SLICE_SIZE]
            lhs = self.common + unpack_symmetric(batch, rank)
            lhs[:, range(rank), range(rank)] += batch[:, -1:] * self.regularization
            solutions.append(
                np.linalg.solve(lhs, batch[:, -rank - 1 : -1, None])[:, :, 0]
            )
        return np.concatenate(solutions)

    def _user_vectors(self, block: Block) -> np.ndarray:
        """Solve user factors in batches, since an equation takes far more memory than its solution."""
        movie_factors = matrix(block.movies["vector"])
        user_factors = np.empty((len(block.users), len(self.common)))
        for batch in _slice_by_owner(block.user):
            first_user = block.user[batch.start]
            owner_idx = block.user[batch] - first_user
            sums = self._equations(
                owner_idx, block.movie[batch], block.value[batch], movie_factors
            )
            user_factors[first_user : first_user + len(sums)] = self.solve(
                block.whole(sums, first_user)
            )
        return user_factors

    def _summed(self, counts: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        owner_idx = np.repeat(np.arange(len(counts)), counts)
        return self._equations(
            owner_idx, np.arange(len(ratings)), ratings[:, -1], ratings[:, :-1]
        )

    def _equations(
        self,
        owner_idx: np.ndarray,
        factor_idx: np.ndarray,
        values: np.ndarray,
        factors: np.ndarray,
    ) -> np.ndarray:
        """Aggregate links into one equation per owner. Links must be sorted by ``owner_idx``."""
        rank = factors.shape[1]
        sums = np.zeros((owner_idx.max(initial=-1) + 1, rank * (rank + 3) // 2 + 1))
        for batch in _slice_by_owner(owner_idx):
            components = np.ascontiguousarray(factors[factor_idx[batch]].T)
            weighted = components * values[batch] if self.implicit else components
            rhs = components * (1 + values[batch] if self.implicit else values[batch])
            terms = chain(
                (weighted[n] * components[: n + 1] for n in range(rank)), [rhs]
            )
            group_starts = np.flatnonzero(np.diff(owner_idx[batch], prepend=-1))
            totals = np.vstack(
                [np.add.reduceat(term, group_starts, axis=1) for term in terms]
            )
            sums[owner_idx[batch][group_starts], :-1] += totals.T
        sums[:, -1] = np.bincount(owner_idx)
        return sums


class FoldedEquations:
    """Lazy view of a block's packed movie equations, accessed by block-local movie index."""

    def __init__(self, solver: AlsSolver, block: Block, user_factors: np.ndarray):
        self._steps = solver
        self._block = block
        self._tastes = user_factors
        self._order = np.argsort(block.movie, kind="stable")
        self._counts = np.bincount(block.movie)
        self._starts = np.cumsum(self._counts) - self._counts

    def __getitem__(self, movies: np.ndarray) -> np.ndarray:
        link_idx = self._order[
            concat_ranges(self._starts[movies], self._counts[movies])
        ]
        ratings = np.column_stack(
            [self._tastes[self._block.user[link_idx]], self._block.value[link_idx]]
        )
        return self._steps.fold(self._counts[movies], ratings)


def _slice_by_owner(owner_idx: np.ndarray) -> Iterator[slice]:
    """Split links into batches at owner boundaries, so equal ratings give bit-identical sums."""
    starts = np.unique(owner_idx.searchsorted(owner_idx[::_SLICE_SIZE]))
    return map(slice, starts, [*starts[1:], None])
