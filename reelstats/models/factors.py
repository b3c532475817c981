"""User and movie latent factors, trained with alternating least squares (ALS)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.vectors import vector_sum
from reelstats.graph.links import HIGH_DEGREE_THRESHOLD
from reelstats.graph.packed import PackedLinks
from reelstats.models.kernels import AlsSolver
from reelstats.operators.kernels import unpack_symmetric
from reelstats.runtime.scratch import IterationState, frees_scratch, materialize

# Block capacity, as a multiple of the maximum rating count of an unsplit user.
_USERS_PER_BLOCK = 20
# In a large catalogue, nearly every rating adds one input and one output vector to its block. The
# Python worker holds them outside the JVM heap, where Spark cannot spill them.
_MAX_BLOCK_VOTES = 500_000
# Packed partial sums are never larger than the ratings they summarize.
_LINKS_PER_SUM = 2


class Factors(NamedTuple):
    """Latent factors ``user_id, vector`` and ``movie_id, vector``; predictions are dot products."""

    users: DataFrame
    movies: DataFrame


@dataclass(frozen=True)
class Factorizer:
    """Skew-tolerant alternating least squares with support for 64-bit ids.

    Each factor is solved from a few sums over its id's ratings. These can be partially aggregated,
    so every movie, and any user with more than ``max_votes_per_block`` ratings, is split across
    tasks without changing the result. MLlib's ALS holds all of an id's ratings in one task and
    supports only 32-bit ids. User factors, by far the larger side, are solved and used locally
    within their blocks.

    With ``implicit``, a value is the confidence in the user's preference for the movie, and
    unobserved pairs count as weak negative feedback (Hu, Koren and Volinsky 2008).
    """

    implicit: bool
    regularization: float
    dimensions: int = 8
    passes: int = 6
    max_votes_per_block: int = HIGH_DEGREE_THRESHOLD

    @frees_scratch
    def fit(self, interactions: DataFrame, seed: int = 0) -> Factors:
        """Fit factors to ``user_id, movie_id, value``, with one row per user-movie pair."""
        interactions = materialize(interactions, "values")
        hashes = (
            F.xxhash64("movie_id", F.lit(seed), F.lit(n))
            for n in range(self.dimensions)
        )
        initial_vector = F.array(*(hash_col / 2.0**63 for hash_col in hashes)).alias(
            "vector"
        )
        movie_factors = (
            interactions.select("movie_id")
            .distinct()
            .select("movie_id", initial_vector)
        )
        state = IterationState(interactions.sparkSession, "vectors")
        movie_factors, _ = state.save(movie_factors)
        degree_threshold = self.max_votes_per_block
        block_size = min(_USERS_PER_BLOCK * degree_threshold, _MAX_BLOCK_VOTES)
        with PackedLinks(
            interactions, block_size, degree_threshold, _LINKS_PER_SUM
        ) as blocks:
            for _ in range(self.passes):
                movie_factors, _ = state.save(
                    self._better_movies(blocks, movie_factors)
                )
            user_factors = self._best_users(
                blocks, movie_factors, self._given(movie_factors)
            )
            return Factors(materialize(user_factors, "user-vectors"), movie_factors)

    def gram(self, vectors: DataFrame) -> np.ndarray:
        """Compute the Gram matrix, the sum of the vectors' outer products."""
        return unpack_symmetric(
            np.array(vectors.agg(self._outer_sums()).first()[0]), self.dimensions
        )

    def _given(self, fixed_factors: DataFrame) -> AlsSolver:
        """Build a solver for one side's normal equations, holding the other side's factors fixed."""
        gram_matrix = (
            self.gram(fixed_factors)
            if self.implicit
            else np.zeros((self.dimensions,) * 2)
        )
        return AlsSolver(self.implicit, self.regularization, gram_matrix)

    def _best_users(
        self, blocks: PackedLinks, movie_factors: DataFrame, solver: AlsSolver
    ) -> DataFrame:
        high_degree_totals = blocks.busy_totals(solver.busy_equations, movie_factors)
        user_factors = blocks.apply(
            solver.users,
            "user_id long, vector array<double>",
            movie_factors,
            high_degree_totals,
        )
        return (
            user_factors.dropDuplicates(["user_id"])
            if blocks.has_busy
            else user_factors
        )

    def _better_movies(
        self, blocks: PackedLinks, movie_factors: DataFrame
    ) -> DataFrame:
        """Run one ALS iteration: solve the user factors, then return the updated movie factors."""
        user_solver = self._given(movie_factors)
        movie_solver = self._given(self._best_users(blocks, movie_factors, user_solver))
        high_degree_totals = blocks.busy_totals(
            user_solver.busy_equations, movie_factors
        )
        updated_factors = blocks.movie_sums(
            user_solver.movie_equations,
            movie_factors,
            high_degree_totals,
            user_solver.unfold,
            movie_solver.solve,
        )
        return updated_factors.toDF("movie_id", "vector")

    def _outer_sums(self) -> Column:
        """Build an aggregate for the lower triangle of the Gram matrix, in row-major order."""
        rows = range(self.dimensions)
        return F.concat(*(vector_sum("vector", n + 1, f"vector[{n}]") for n in rows))
