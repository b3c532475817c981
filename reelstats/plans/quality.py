"""Data quality checks to run on stored tables and new deliveries before relying on a report."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.attributes import GENDERS
from reelstats.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    is_valid_timestamp,
)
from reelstats.functions.stars import is_finite, is_on_scale
from reelstats.operators.dimensions import get_current_movies, get_current_users
from reelstats.operators.lookups import salted_lookup
from reelstats.operators.ordering import with_running_aggregates
from reelstats.operators.totals import (
    MIN_RATINGS,
    aggregate,
    filter_valid_ratings,
    totals_by,
    variance,
)
from reelstats.sources.delivery import RATINGS, LineFormat

# Inclusive upper bound in seconds for each lateness class; anything later is "longer".
LATENESS_CLASSES = {
    "on_time": 0,
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
    "month": 30 * SECONDS_PER_DAY,
}


def malformed_line_audit(delivery: Mapping[LineFormat, DataFrame]) -> DataFrame:
    """Return every malformed line in a delivery with its position, text and rejection reason."""
    rejected_dfs = (
        line_format.rejected(lines) for line_format, lines in delivery.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rejected_dfs
    )


def shard_quality_profile(ratings: DataFrame) -> DataFrame:
    """Count nulls, invalid values, duplicate rows and distinct ids per ratings shard."""
    has_finite_rating = is_finite("rating")
    return aggregate(
        aggregate(ratings, "shard", *RATINGS.fields, row_count=F.count("*")),
        "shard",
        row_count=F.sum("row_count"),
        null_users=_count_rows_where(F.isnull("user_id")),
        null_movies=_count_rows_where(F.isnull("movie_id")),
        unusable_ratings=_count_rows_where(~_null_to_false(has_finite_rating)),
        off_scale_ratings=_count_rows_where(has_finite_rating & ~is_on_scale("rating")),
        unusable_ts=_count_rows_where(~_null_to_false(is_valid_timestamp("ts"))),
        repeated_rows=F.sum("row_count") - F.count("*"),
        user_count=F.count_distinct("user_id"),
        movie_count=F.count_distinct("movie_id"),
    )


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return duplicated ratings with the number of copies and of shards containing them."""
    return aggregate(
        filter_valid_ratings(ratings, *RATINGS.fields),
        *RATINGS.fields,
        copy_count=F.count("*"),
        shard_count=F.size(F.collect_set("shard")).cast("bigint"),
    ).filter("copy_count > 1")


def unmatched_keys(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Return movie, user and occupation foreign keys missing from their dimension tables."""

    def find_unmatched_keys(
        kind: str, referencing_df: DataFrame, dimension_df: DataFrame
    ) -> DataFrame:
        key = f"{kind}_id"
        return (
            aggregate(
                referencing_df.filter(F.isnotnull(key)), key, row_count=F.count("*")
            )
            .join(dimension_df.select(key).distinct(), key, "left_anti")
            .select(
                F.lit(kind).alias("kind"), F.col(key).alias("missing_id"), "row_count"
            )
        )

    return (
        find_unmatched_keys("movie", ratings, movies)
        .unionByName(find_unmatched_keys("user", ratings, users))
        .unionByName(
            find_unmatched_keys(
                "occupation", get_current_users(users, "occupation_id"), occupations
            )
        )
    )


def repeated_dimension_keys(
    movies: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Return duplicate dimension keys with their version count and the line that lookups use."""

    def find_duplicate_keys(
        source: str, dimension_df: DataFrame, key: str
    ) -> DataFrame:
        versions = aggregate(
            dimension_df.filter(F.isnotnull(key)),
            *dimension_df.drop("line_no").columns,
            copies=F.count("*"),
            first_line=F.min("line_no"),
            last_line=F.max("line_no"),
        )
        return aggregate(
            versions,
            F.lit(source).alias("source"),
            F.col(key).alias("key_id"),
            row_count=F.sum("copies"),
            version_count=F.count("*"),
            first_line_no=F.min("first_line"),
            winning_line_no=F.max("last_line"),
        ).filter("row_count > 1")

    return (
        find_duplicate_keys("movies", movies, "movie_id")
        .unionByName(find_duplicate_keys("users", users, "user_id"))
        .unionByName(find_duplicate_keys("occupations", occupations, "occupation_id"))
    )


def report_reconciliation(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the ratings that are invalid, unmatched to a movie, hidden or shown per analysis."""
    user_flags = get_current_users(users, "gender", "age").select(
        "user_id",
        F.col("gender").isin(*GENDERS).alias("has_gender_cell"),
        F.isnotnull("age").alias("has_age_cell"),
    )
    counts_by_flags = aggregate(
        salted_lookup(ratings, user_flags, "user_id", "left"),
        "movie_id",
        "has_gender_cell",
        "has_age_cell",
        is_finite("rating").alias("finite"),
        is_valid_timestamp("ts").alias("dated"),
        row_count=F.count("*"),
    )
    catalogue = get_current_movies(movies).withColumn("listed", F.lit(True))
    counts_by_flags = counts_by_flags.join(catalogue, "movie_id", "left").fillna(False)

    has_finite_rating = F.col("finite")
    in_catalogue = F.col("listed")
    always_true = F.lit(True)
    analysis_counts = F.array(
        _reconcile_counts("movie", has_finite_rating, in_catalogue, always_true),
        _reconcile_counts("genre", has_finite_rating, in_catalogue, always_true),
        _reconcile_counts(
            "gender", has_finite_rating, in_catalogue, F.col("has_gender_cell")
        ),
        _reconcile_counts(
            "age", has_finite_rating, in_catalogue, F.col("has_age_cell")
        ),
        _reconcile_counts("occupation", has_finite_rating, always_true, always_true),
        _reconcile_counts(
            "year", has_finite_rating & F.col("dated"), always_true, always_true
        ),
    )
    return aggregate(counts_by_flags, accounts=analysis_counts).select(
        F.inline("accounts")
    )


def arrival_lateness_profile(rating_lines: DataFrame) -> DataFrame:
    """Profile how far ratings lag behind the running maximum timestamp in their shard."""
    valid_ratings = RATINGS.accepted(rating_lines).filter(is_valid_timestamp("ts"))
    with_max_ts = with_running_aggregates(
        valid_ratings.select("shard", "line_no", "ts"),
        ["line_no"],
        {"newest_ts": (F.max, F.col("ts"))},
        group=["shard"],
    )
    lateness = F.col("newest_ts") - F.col("ts")
    lateness_cases = (
        F.when(lateness <= max_seconds, name)
        for name, max_seconds in LATENESS_CLASSES.items()
    )
    return aggregate(
        with_max_ts,
        "shard",
        F.coalesce(*lateness_cases, F.lit("longer")).alias("lateness_class"),
        line_count=F.count("*"),
        max_lateness=F.max(lateness),
    )


def delivery_impact(
    ratings: DataFrame, rating_lines: DataFrame, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Preview how merging a delivery would change the statistics of each movie it rates.

    ``z_score`` compares the delivered and stored means using the stored standard deviation. A
    large value suggests rating manipulation or a faulty export. It is null where the stored
    ratings have no variance.
    """
    stored_stats = aggregate(
        filter_valid_ratings(ratings, "movie_id"),
        "movie_id",
        stored_count=F.count("*"),
        stored_sum=F.sum("rating"),
        spread=F.sqrt(variance("rating")),
    )
    joined_stats = totals_by(RATINGS.accepted(rating_lines), "movie_id").join(
        stored_stats, "movie_id", "left"
    )
    standard_error = "spread * sqrt(1 / stored_count + 1 / rating_count)"
    merged_count = "nvl(stored_count, 0) + rating_count"
    return joined_stats.selectExpr(
        "movie_id",
        "nvl(stored_count, 0) AS stored_count",
        "stored_sum / stored_count AS stored_avg",
        "rating_count AS delivered_count",
        "rating_sum / rating_count AS delivered_avg",
        f"(nvl(stored_sum, 0) + rating_sum) / ({merged_count}) AS merged_avg",
        f"try_divide(delivered_avg - stored_avg, {standard_error}) AS z_score",
        f"nvl(stored_count, 0) < {min_count} AND {merged_count} >= {min_count} AS newly_qualified",
    )


def _reconcile_counts(
    analysis: str, is_valid: Column, is_matched: Column, is_visible: Column
) -> Column:
    """Count each rating once, under the first check it fails or as shown if it passes all."""
    return F.struct(
        F.lit(analysis).alias("analysis"),
        _count_rows_where(~is_valid).alias("unusable"),
        _count_rows_where(is_valid & ~is_matched).alias("unknown_movie"),
        _count_rows_where(is_valid & is_matched & ~is_visible).alias("hidden"),
        _count_rows_where(is_valid & is_matched & is_visible).alias("shown"),
    )


def _count_rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0))


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
