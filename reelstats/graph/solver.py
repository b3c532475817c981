"""Conjugate gradient solver for one unknown per movie, coupled through shared users."""

import logging
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.graph.kernels import Block
from reelstats.graph.packed import PackedLinks
from reelstats.runtime.scratch import IterationState

_BLOCK_LINKS = 1_000_000
_BLOCKS_PER_GROUP = 16

log = logging.getLogger(__name__)


def pack_solver_links(
    links_df: DataFrame, block_links: int = _BLOCK_LINKS
) -> PackedLinks:
    """Pack links for `solve_for_movies`, in large block groups as it sends one scalar per movie."""
    return PackedLinks(
        links_df, block_links, links_per_sum=1, band_blocks=_BLOCKS_PER_GROUP
    )


def solve_for_movies(
    links: PackedLinks,
    equations: DataFrame,
    coupling: float,
    user_prior: float,
    tolerance: float,
    max_iterations: int = 500,
) -> DataFrame:
    """Add ``solution`` to ``equations``, such that for every movie

        diagonal * solution - coupling * (weighted sum of its users' means) = target

    within ``tolerance``. A user's mean is the weighted mean of their movies' solutions, shrunk
    towards zero by a prior of weight ``user_prior``.

    The system is symmetric, so the conjugate gradient method needs far fewer passes over the links
    than fixed-point iteration. This variant (Chronopoulos and Gear 1989) runs one job per pass.

    Args:
        links: The packed links, with their weights in ``value``.
        equations: ``movie_id, diagonal, target`` for every linked movie. Other columns are kept.
    """
    loop = IterationState(equations.sparkSession, "solver")
    initial_state = equations.selectExpr(
        "*", "0D AS solution", "target AS residual", "0D AS direction", "0D AS effect"
    )
    state, _ = loop.save(initial_state)
    residual = F.col("residual")
    preconditioned_residual = F.col("residual") / F.col("diagonal")
    prev_energy = prev_alpha = float("inf")

    for iteration in range(1, max_iterations + 1):
        propagated = _propagate_user_means(
            links,
            state.select("movie_id", preconditioned_residual.alias("value")),
            user_prior,
        )
        state, metrics = loop.save(
            state.join(propagated, "movie_id")
            .withColumn("response", residual - coupling * F.col("echo"))
            .drop("echo"),
            energy=F.sum(preconditioned_residual * residual),
            curvature=F.sum(preconditioned_residual * F.col("response")),
            worst=F.max(F.abs(residual)),
        )
        log.info("pass %d: largest residual %s", iteration, metrics["worst"])
        if (metrics["worst"] or 0.0) <= tolerance:
            return state.select(*equations.columns, "solution")
        if not math.isfinite(metrics["energy"]):
            raise OverflowError("the targets are too large to solve for")

        beta = metrics["energy"] / prev_energy
        alpha = metrics["energy"] / (
            metrics["curvature"] - beta * metrics["energy"] / prev_alpha
        )
        prev_energy, prev_alpha = metrics["energy"], alpha
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = F.col("response") + beta * F.col("effect")
        state = state.withColumns(
            {
                "direction": direction,
                "effect": direction_matvec,
                "solution": F.col("solution") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
    raise ArithmeticError(
        f"residual {metrics['worst']} is left after {max_iterations} passes"
    )


def _propagate_user_means(
    links: PackedLinks, values: DataFrame, user_prior: float
) -> DataFrame:
    """Average ``value`` per user and return each movie's weighted sum of the means as ``echo``."""

    def compute_user_sums(block: Block) -> np.ndarray:
        weighted_values = block.value * block.movies["value"].to_numpy()[block.movie]
        return np.column_stack(
            [np.bincount(block.user, term) for term in (weighted_values, block.value)]
        )

    def compute_movie_sums(block: Block) -> np.ndarray:
        value_sum, weight_sum = block.whole(compute_user_sums(block)).T
        user_means = value_sum / (weight_sum + user_prior)
        return np.bincount(block.movie, block.value * user_means[block.user])

    sums = links.movie_sums(
        compute_movie_sums, values, links.busy_totals(compute_user_sums, values)
    )
    return sums.select("movie_id", F.col("sums")[0].alias("echo"))
