"""Single-pass aggregation of the parsed ratings, shared by all six reports.

Each report requires different fields, so fields may be null here. A rating without a user id still
counts toward its movie and year, and a user record with an invalid age still provides a gender.
"""

from collections.abc import Collection, Mapping
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.attributes import AGE_BANDS, GENDERS, age_band
from reelstats.functions.dates import utc_year
from reelstats.operators.dimensions import join_catalogue_lines
from reelstats.operators.lookups import salted_lookup
from reelstats.operators.totals import aggregate, filter_valid_ratings, totals_by
from reelstats.runtime.scratch import materialize

_SEGMENT_VALUES = {"gender": GENDERS, "age_band": AGE_BANDS}


class ReportTotals:
    """Materialized rating sums and counts by each of ``movie_id, occupation_id, rating_year``.

    ``census`` is a sample of the ratings, used to detect hot user keys without a full scan.
    """

    def __init__(
        self,
        ratings: DataFrame,
        users: DataFrame | None,
        keys: Collection[str],
        census: DataFrame | None = None,
    ):
        valid_ratings = filter_valid_ratings(ratings)
        segment_predicates = {}
        if "rating_year" in keys:
            valid_ratings = valid_ratings.withColumn(
                "rating_year", utc_year("ts").cast("bigint")
            ).drop("ts")
        if users is not None:
            raters = _prepare_raters(users)
            valid_ratings = salted_lookup(
                valid_ratings, raters, "user_id", "left", census
            )
            segment_predicates["with_user"] = "user_id IS NOT NULL"
            for attribute in _SEGMENT_VALUES.keys() & raters.columns:
                prefixes = enumerate(_SEGMENT_VALUES[attribute].values(), start=1)
                segment_predicates |= {
                    prefix: f"{attribute} = {index}" for index, prefix in prefixes
                }

        aggregations = {}
        for prefix, predicate in sorted(segment_predicates.items()):
            aggregations[f"{prefix}_sum"] = F.expr(
                f"sum(if({predicate}, rating, NULL))"
            )
            aggregations[f"{prefix}_count"] = F.expr(f"count_if({predicate})")
        self._keys = sorted(keys)
        exploded_ratings = valid_ratings.select(
            "*", F.posexplode(F.array(self._keys)).alias("grain", "id")
        )
        self._table = materialize(
            totals_by(exploded_ratings, "grain", "id", **aggregations), "report-totals"
        )
        self._labels = ()

    def with_titles(self, movies: DataFrame) -> "ReportTotals":
        """Return a movie-only copy, materialized per catalogue line with ``line_no, title``."""
        totals_with_titles = copy(self)
        totals_with_titles._table = materialize(
            join_catalogue_lines(self._rows("movie_id"), movies), "titled"
        )
        totals_with_titles._labels = ("line_no", "title")
        return totals_with_titles

    def by(self, key: str) -> DataFrame:
        """Return ``rating_sum`` and ``rating_count`` of all ratings per movie id or year."""
        totals = self._rows(key).filter(F.isnotnull(key))
        return totals.select(key, *self._labels, "rating_sum", "rating_count")

    def by_occupation(self) -> DataFrame:
        """Return totals of ratings with a user id by ``occupation_id`` (null if unmatched)."""
        return (
            self._rows("occupation_id")
            .filter("with_user_count > 0")
            .selectExpr(
                "occupation_id",
                "with_user_sum AS rating_sum",
                "with_user_count AS rating_count",
            )
        )

    def movie_cells(self, cells: Mapping[str, str]) -> DataFrame:
        """Return the mean and count per segment for each movie that has a rating with a user id."""
        means = (
            f"{prefix}_sum / {prefix}_count AS {prefix}_avg"
            for prefix in cells.values()
        )
        counts = (f"{prefix}_count" for prefix in cells.values())
        movie_totals = self._rows("movie_id").filter(
            "movie_id IS NOT NULL AND with_user_count > 0"
        )
        return movie_totals.selectExpr("movie_id", *self._labels, *means, *counts)

    def _rows(self, key: str) -> DataFrame:
        totals = self._table.filter(F.col("grain") == self._keys.index(key))
        return totals.withColumnRenamed("id", key)


def _prepare_raters(users: DataFrame) -> DataFrame:
    """Return each user's latest non-null attributes, with gender and age as segment indexes."""
    latest_attributes = {
        name: F.max_by(name, F.when(F.isnotnull(name), F.col("line_no")))
        for name in ("gender", "age", "occupation_id")
        if name in users.columns
    }
    raters = aggregate(
        users.filter(F.isnotnull("user_id")), "user_id", **latest_attributes
    )
    if "age" in latest_attributes:
        raters = raters.withColumn("age_band", age_band("age")).drop("age")
    for name in _SEGMENT_VALUES.keys() & raters.columns:
        raters = raters.withColumn(
            name, F.array_position(F.lit(list(_SEGMENT_VALUES[name])), F.col(name))
        )
    return raters
