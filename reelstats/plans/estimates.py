"""Approximate analyses based on sketches and sampling.

Sketches are fixed-size and mergeable, so these analyses shuffle sketches instead of the user ids
that exact analyses would need.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.dates import epoch_day, utc_year
from reelstats.operators.dimensions import (
    get_current_users,
    explode_genres,
    get_movie_genres,
    get_user_occupations,
    with_user_labels,
)
from reelstats.operators.kernels import frequent_items
from reelstats.operators.lookups import lookup, lookup_or_default, salted_lookup
from reelstats.operators.ordering import with_rank
from reelstats.operators.totals import aggregate, filter_valid_ratings, means_by

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
ACTIVITY_WINDOW_DAYS = (1, 7, 30)
PERCENTILES = (10, 50, 90, 99)
# Tracking this many ids keeps the frequent-items error below 1/10000 of the total rating count.
MAX_TRACKED_MOVIES = 10_000


def approx_genre_reach(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre, for each year and overall (period ``all``)."""
    genre_ratings = _explode_distinct_genres(
        filter_valid_ratings(ratings, "user_id", dated=True), movies
    )
    yearly = aggregate(
        genre_ratings, "genre", utc_year("ts").alias("year"), raters=_rater_sketch()
    )
    periods = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    return aggregate(
        yearly.withColumn("period", periods),
        "genre",
        "period",
        rater_estimate=F.hll_sketch_estimate(F.hll_union_agg("raters")),
    )


def approx_active_raters(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate trailing 1-, 7- and 30-day active raters per day with ratings."""
    daily = aggregate(
        filter_valid_ratings(ratings, "user_id", dated=True),
        epoch_day("ts").alias("day"),
        rating_count=F.count("*"),
        raters=_rater_sketch(),
    )
    days_ago = F.col("days_ago")
    estimates = {
        f"raters_{window_days}d": F.hll_sketch_estimate(
            F.hll_union_agg(F.when(days_ago < window_days, F.col("raters")))
        )
        for window_days in ACTIVITY_WINDOW_DAYS
    }
    rolling_stats = aggregate(
        daily.selectExpr(
            "*", f"explode(sequence(0, {max(ACTIVITY_WINDOW_DAYS) - 1})) AS days_ago"
        ),
        F.date_from_unix_date(F.col("day") + days_ago).alias("rating_day"),
        rating_count=F.max(F.when(days_ago == 0, F.col("rating_count"))),
        **estimates,
    )
    return rolling_stats.filter(F.isnotnull("rating_count"))


def approx_activity_quantiles(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate percentiles of per-user rating count and mean rating for each age band."""
    metric_cols = ["rating_count", "avg_rating"]
    user_stats = means_by(filter_valid_ratings(ratings, "user_id"), "user_id")
    enriched = with_user_labels(user_stats, get_current_users(users, "age_band"))
    quantiles = aggregate(
        enriched.unpivot("age_band", metric_cols, "metric", "value"),
        "age_band",
        "metric",
        rater_count=F.count("*"),
        estimates=F.percentile_approx("value", [pct / 100 for pct in PERCENTILES]),
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates"))
    return quantiles.select("*", by_percentile.alias("pct", "estimate")).select(
        "age_band", "metric", "pct", "rater_count", "estimate"
    )


def approx_most_rated_movies(
    ratings: DataFrame, count: int = 50, tracked: int = MAX_TRACKED_MOVIES
) -> DataFrame:
    """Estimate the most-rated movie ids using a frequent-items sketch.

    Each task emits at most ``tracked`` ids, regardless of input size. Sketches are merged by
    summing their counts, so the undercount is less than the total rating count over ``tracked``.
    """
    sketches = (
        filter_valid_ratings(ratings, "movie_id")
        .select("movie_id")
        .mapInArrow(
            partial(frequent_items, tracked=max(tracked, count)),
            "item long, count long",
        )
    )
    # A movie in a sketch occurred at least once, even if its counter was decremented to zero.
    estimate = F.greatest(F.sum("count"), F.lit(1))
    order = [F.desc("count_estimate"), "movie_id"]
    merged = aggregate(
        sketches, F.col("item").alias("movie_id"), count_estimate=estimate
    )
    top_movies = merged.orderBy(*order).limit(count)
    return with_rank(top_movies, order, sql_type="int").select(
        "rank_no", "movie_id", "count_estimate"
    )


def approx_audience_overlap(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of raters for each pair of genres.

    Ratings are aggregated into one theta sketch per genre; each output row compares two sketches.
    """
    genre_ratings = _explode_distinct_genres(
        filter_valid_ratings(ratings, "user_id"), movies
    )
    sketch = F.theta_sketch_agg("user_id")
    genre_sketches = with_rank(
        aggregate(genre_ratings, "genre", raters=sketch), ["genre"]
    )
    left_df = genre_sketches.selectExpr("rank_no", "genre AS genre_a", "raters AS a")
    right_df = genre_sketches.filter("rank_no > 1").selectExpr(
        "explode(sequence(1, rank_no - 1)) AS rank_no",
        "genre AS genre_b",
        "raters AS b",
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b"))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return lookup(right_df, left_df, "rank_no").select(
        "genre_a",
        "genre_b",
        union_size.alias("either_estimate"),
        F.least(intersection_size, union_size).alias("both_estimate"),
    )


def sampled_occupation_stats(
    ratings: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate occupation means and standard errors from a reproducible random sample of ratings.

    ``ratings`` must be a Parquet scan. Each row is sampled using a hash of the seed, its values and
    its position in its file, so duplicates are sampled independently. Unlike ``DataFrame.sample``,
    the result does not depend on cluster size.
    """
    metadata = ratings.metadataColumn("_metadata")
    row_hash = F.xxhash64(
        F.lit(seed), metadata["file_name"], metadata["row_index"], *ratings.columns
    )
    sample = filter_valid_ratings(ratings.filter(row_hash / 2.0**64 + 0.5 < fraction))
    return aggregate(
        lookup_or_default(sample, get_user_occupations(users, occupations), "user_id"),
        "occupation",
        sample_count=F.count("*"),
        avg_estimate=F.avg("rating"),
        std_error=F.stddev_samp("rating") / F.sqrt(F.count("*")),
    )


def _explode_distinct_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return explode_genres(
        salted_lookup(ratings, get_movie_genres(movies, once=True), "movie_id")
    )


def _rater_sketch() -> Column:
    return F.hll_sketch_agg("user_id", HLL_PRECISION)
