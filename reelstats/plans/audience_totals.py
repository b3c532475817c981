"""Join ratings to users once and share the totals across movie, audience and occupation analyses."""

from collections.abc import Mapping
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.attributes import AGE_BANDS, GENDERS
from reelstats.functions.dates import utc_year
from reelstats.operators.dimensions import get_current_users
from reelstats.operators.parcel_kernels import OCCUPATION_CELL, aggregate_audience
from reelstats.operators.parcels import (
    PACKED_SCHEMA,
    estimate_bucket_count,
    shuffle_and_unpack,
    cogroup_buckets,
    with_buckets,
)
from reelstats.operators.totals import filter_valid_ratings, means_by, roll_up
from reelstats.runtime.scratch import COMPACT_WRITE_OPTIONS, materialize

# A user's cell is gender code * _AGE_BAND_COUNT + age band code. A code of 0 means unknown.
_AGE_BAND_COUNT = len(AGE_BANDS) + 1
_SUMS_SCHEMA = "version int, id long, cell byte, rating_sum double, rating_count long"


class AudienceTotals:
    """Materialized totals per movie (overall and by gender and age), occupation and year.

    Multiple versions of an append-only history can share the same scans. In that case, ``users``
    has one table per version, oldest first, and ``since`` is the zero-based index of the first
    version that includes a rating. Methods return results for the first version; use `of_version`
    to select another.
    """

    def __init__(self, ratings: DataFrame, *users: DataFrame, since: Column | int = 0):
        ratings = ratings.withColumn("since", F.lit(since))
        num_versions = len(users)
        raters = reduce(
            DataFrame.union, map(_prepare_raters, users, range(num_versions))
        )
        buckets = estimate_bucket_count(raters, ratings)
        valid_ratings = filter_valid_ratings(ratings).select(
            "user_id", "movie_id", "rating", "since"
        )
        valid_ratings, raters = with_buckets(
            valid_ratings, raters, ["user_id"], buckets
        )
        packed_batches = cogroup_buckets(
            raters,
            valid_ratings,
            buckets,
            lambda *sides: aggregate_audience(*sides, buckets, num_versions),
            PACKED_SCHEMA,
        )
        # All sums for a version and id land in one task, so partial aggregation emits a single row.
        partial_sums = shuffle_and_unpack(
            packed_batches, num_versions * buckets, _SUMS_SCHEMA
        )

        aggs = {}
        for prefixes, code_expr in (
            (GENDERS, f"cell DIV {_AGE_BAND_COUNT}"),
            (AGE_BANDS, f"cell % {_AGE_BAND_COUNT}"),
        ):
            for code, prefix in enumerate(prefixes.values(), start=1):
                for measure in ("sum", "count"):
                    value_expr = f"if({code_expr} = {code}, rating_{measure}, 0)"
                    aggs[f"{prefix}_{measure}"] = F.sum(F.expr(value_expr))
        is_movie = (F.col("cell") != OCCUPATION_CELL).alias("is_movie")
        totals = roll_up(partial_sums, "version", is_movie, "id", **aggs)
        self._table = materialize(totals, "audience-totals")
        self._years = materialize(_yearly_means(ratings, num_versions), "yearly-means")
        self._version = 0

    def of_version(self, version: int) -> "AudienceTotals":
        """Return a view of the totals for the given zero-based version."""
        view = copy(self)
        view._version = version
        return view

    def by_movie(self) -> DataFrame:
        """Return ``rating_sum`` and ``rating_count`` per rated movie id."""
        return self._movies().select("movie_id", "rating_sum", "rating_count")

    def by_occupation(self) -> DataFrame:
        """Return totals per ``occupation_id``; the null id also covers unmatched users."""
        occupation_totals = self._own(self._table).filter("NOT is_movie")
        return occupation_totals.selectExpr(
            "id AS occupation_id", "rating_sum", "rating_count"
        )

    def movie_cells(self, prefixes: Mapping[str, str]) -> DataFrame:
        """Return each segment's mean and count per rated movie id; null and 0 if it is empty."""
        stat_cols = []
        for prefix in prefixes.values():
            mean = F.try_divide(f"{prefix}_sum", f"{prefix}_count")
            stat_cols += [mean.alias(f"{prefix}_avg"), f"{prefix}_count"]
        return self._movies().select("movie_id", *stat_cols)

    def yearly_means(self) -> DataFrame:
        """Return ``avg_rating`` and ``rating_count`` per ``rating_year``."""
        return self._own(self._years)

    def _movies(self) -> DataFrame:
        return (
            self._own(self._table)
            .filter("is_movie")
            .withColumnRenamed("id", "movie_id")
        )

    def _own(self, table: DataFrame) -> DataFrame:
        return table.filter(F.col("version") == self._version).drop("version")


def _prepare_raters(users: DataFrame, version: int) -> DataFrame:
    segment_code = _encode_attribute(
        "gender", GENDERS
    ) * _AGE_BAND_COUNT + _encode_attribute("age_band", AGE_BANDS)
    current_users = get_current_users(users, "gender", "age_band", "occupation_id")
    raters = current_users.select(
        "user_id", segment_code.cast("tinyint").alias("cell"), "occupation_id"
    )
    return materialize(raters, "raters", options=COMPACT_WRITE_OPTIONS).withColumn(
        "version", F.lit(version)
    )


def _yearly_means(ratings: DataFrame, num_versions: int) -> DataFrame:
    """Aggregate yearly means from the scan; they need no user data, so skip the join's shuffle."""
    dated_ratings = filter_valid_ratings(ratings, dated=True).withColumn(
        "rating_year", utc_year("ts")
    )
    versioned = dated_ratings.withColumn(
        "version", F.explode(F.lit(list(range(num_versions))))
    )
    return means_by(versioned.filter("version >= since"), "version", "rating_year")


def _encode_attribute(attribute: str, prefixes: Mapping[str, str]) -> Column:
    return F.zeroifnull(F.array_position(F.lit(list(prefixes)), F.col(attribute)))
