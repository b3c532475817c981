"""Data marts for ad hoc analysis."""

from pyspark.sql import DataFrame

from reelstats.functions.dates import utc_year
from reelstats.operators.dimensions import (
    AUDIENCE_DIMENSIONS,
    get_current_movies,
    get_user_segments,
)
from reelstats.operators.lookups import lookup_or_default, salted_lookup
from reelstats.operators.totals import filter_valid_ratings, collect_segment_maps
from reelstats.plans.audience import movie_segment_stats
from reelstats.sources.delivery import RATINGS
from reelstats.sources.outputs import write_table


def write_enriched_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write and return ``enriched_ratings``: finite ratings with movie, user and year attributes.

    The table is partitioned by ``rating_year`` to allow partition pruning. Each task writes its
    own file per year: there are too few distinct years to justify repartitioning by year.
    """
    valid_ratings = filter_valid_ratings(ratings)
    enriched = lookup_or_default(
        valid_ratings, get_user_segments(users, occupations), "user_id"
    )
    movie_dim = get_current_movies(movies, "title", "genres")
    enriched = salted_lookup(
        enriched, movie_dim, "movie_id", "left", census=valid_ratings
    ).select(
        *RATINGS.fields,
        utc_year("ts").alias("rating_year"),
        "title",
        "genres",
        *AUDIENCE_DIMENSIONS,
    )
    return write_table(
        enriched, output_dir, "enriched_ratings", partition_by="rating_year"
    )


def write_segment_maps(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``segment_maps``: a segment -> (mean, count) map per movie and dimension."""
    maps = collect_segment_maps(
        movie_segment_stats(ratings, users, occupations), "movie_id", "dimension"
    )
    return write_table(maps, output_dir, "segment_maps")
