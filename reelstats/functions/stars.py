"""Predicates and helpers for rating values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions import as_column

LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
STAR_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))
MAX_DISLIKE_RATING = 2.0
MIN_LIKE_RATING = 4.0


def is_finite(rating: Column | str) -> Column:
    """Check whether a rating is finite: false for NaN and infinities, null for null.

    Uses a range predicate so that the filter can be pushed down to the scan.
    """
    return as_column(rating).between(-sys.float_info.max, sys.float_info.max)


def is_on_scale(rating: Column | str) -> Column:
    """Check whether a rating is one of the ten half-star values."""
    return as_column(rating).isin(*STAR_SCALE)


def clamp_to_scale(rating: Column | str) -> Column:
    """Clamp a finite rating to the bounds of the rating scale."""
    return F.greatest(F.lit(LOWEST_RATING), F.least(F.lit(HIGHEST_RATING), rating))


def is_like(rating: Column | str) -> Column:
    """Check whether a finite rating is high enough to count as a like."""
    return as_column(rating) >= MIN_LIKE_RATING
