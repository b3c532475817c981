"""Compute means from additive (sum, count) totals.

Because totals are additive, an analysis can pre-aggregate ratings to one row per movie or user
before joining, exploding or regrouping. That step combines rows map-side, so a hot key contributes
only one row per input task to the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions import all_present
from reelstats.functions.dates import is_valid_timestamp
from reelstats.functions.stars import is_finite

# Minimum number of ratings for a mean to be reliable enough to rank.
MIN_RATINGS = 5
USER_MOVIE_KEY = ("user_id", "movie_id")


def filter_valid_ratings(
    ratings: DataFrame, *required_cols: str, dated: bool = False
) -> DataFrame:
    """Keep finite ratings with non-null ``required_cols`` and, if ``dated``, a valid ``ts``."""
    is_valid = is_finite("rating") & all_present(*required_cols)
    return ratings.filter(is_valid & is_valid_timestamp("ts") if dated else is_valid)


def totals_by(
    ratings: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``rating_sum``, ``rating_count`` and any ``extra_aggs`` per key."""
    return aggregate(
        ratings,
        *keys,
        rating_sum=F.sum("rating"),
        rating_count=F.count("*"),
        **extra_aggs,
    )


def roll_up(totals: DataFrame, *keys: Column | str, **extra_aggs: Column) -> DataFrame:
    """Re-aggregate totals to a coarser grain, along with any ``extra_aggs``."""
    return aggregate(
        totals,
        *keys,
        rating_sum=F.sum("rating_sum"),
        rating_count=F.sum("rating_count"),
        **extra_aggs,
    )


def aggregate(rows: DataFrame, /, *keys: Column | str, **aggs: Column) -> DataFrame:
    """Group by ``keys`` and alias each aggregate with its keyword name."""
    return rows.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggs.items()))


def variance(column: Column | str) -> Column:
    """Return the sample variance: exactly 0 for identical values and null for fewer than two.

    Spark's ``var_samp`` introduces floating-point error when merging partial aggregates, which a
    later division would amplify.
    """
    raw_variance = F.var_samp(column)
    return F.when(
        F.isnotnull(raw_variance) & (F.min(column) == F.max(column)), 0.0
    ).otherwise(raw_variance)


def with_mean(totals: DataFrame) -> DataFrame:
    """Replace ``rating_sum`` with the unrounded ``avg_rating``."""
    mean = F.col("rating_sum") / F.col("rating_count")
    return totals.withColumn("rating_sum", mean).withColumnRenamed(
        "rating_sum", "avg_rating"
    )


def means_by(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``avg_rating`` and ``rating_count`` per key."""
    return with_mean(totals_by(ratings, *keys))


def filter_by_min_count(stats: DataFrame, min_count: int = MIN_RATINGS) -> DataFrame:
    """Keep groups with at least ``min_count`` ratings."""
    return stats.filter(F.col("rating_count") >= min_count)


def pivot_means(
    ratings: DataFrame, key: str, segment: str, prefixes: Mapping[str, str]
) -> DataFrame:
    """Pivot segments into ``<prefix>_avg`` and ``<prefix>_count`` columns, one row per key.

    ``prefixes`` maps segment labels to column prefixes. A segment with no ratings has a null mean
    and a count of 0. Unmapped segments are not aggregated, but their keys still get a row.
    Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    aggs = {}
    for label, prefix in prefixes.items():
        rating = F.when(F.col(segment) == label, F.col("rating"))
        aggs |= {f"{prefix}_avg": F.avg(rating), f"{prefix}_count": F.count(rating)}
    return aggregate(ratings, key, **aggs)


def collect_segment_maps(
    stats: DataFrame, *keys: str, segment: str = "segment"
) -> DataFrame:
    """Collect each key's rows into ``segments``, a map from segment to mean and count."""
    entry = F.struct(segment, F.struct("avg_rating", "rating_count"))
    return aggregate(
        stats, *keys, segments=F.map_from_entries(F.sort_array(F.collect_list(entry)))
    )
