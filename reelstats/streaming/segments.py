"""Streaming mean ratings, grouped by attributes from static lookup tables.

The lookup runs inside the micro-batch rather than as a stream-static join. This allows
pre-aggregation before the join and enables adaptive query execution, so a hot movie or user does
not skew one task. A late rating is simply added to the totals of its event-time period.
"""

from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.dates import epoch_day, utc_year
from reelstats.operators.dimensions import (
    get_movie_genres,
    join_and_explode_genres,
    get_user_occupations,
    with_user_labels,
)
from reelstats.operators.totals import (
    filter_valid_ratings,
    roll_up,
    totals_by,
    with_mean,
)
from reelstats.runtime.scratch import materialize
from reelstats.streaming.base import UpsertStreamJob


class GenreDailyStats(UpsertStreamJob):
    """Mean rating and count per genre and UTC day."""

    lookup_tables = ("movies",)
    has_many_groups = True

    def __init__(self, spark: SparkSession, output_dir: str, movies: DataFrame):
        super().__init__(spark, output_dir)
        self.genres = materialize(get_movie_genres(movies), "genres")
        self.totals = self._table(
            "totals",
            "day int, genre string, rating_sum double, rating_count bigint",
            key=["day", "genre"],
        )

    def result(self) -> DataFrame:
        """Return the statistics for each genre and day that has ratings."""
        return with_mean(self.totals.read()).selectExpr(
            "genre",
            "date_from_unix_date(day) AS rating_day",
            "avg_rating",
            "rating_count",
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_ratings(batch_df, "movie_id", dated=True)
        daily_df = totals_by(valid_df, "movie_id", epoch_day("ts").alias("day"))
        self.totals.add(
            batch_id,
            roll_up(join_and_explode_genres(daily_df, self.genres), "day", "genre"),
        )


class AudienceYearlyStats(UpsertStreamJob):
    """Mean rating and count per UTC year, occupation and age band."""

    lookup_tables = ("users", "occupations")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        users: DataFrame,
        occupations: DataFrame,
    ):
        super().__init__(spark, output_dir)
        self.raters = materialize(
            get_user_occupations(users, occupations, "age_band"), "raters"
        )
        self.totals = self._table(
            "totals",
            "rating_year int, occupation string, age_band string, rating_sum double,"
            " rating_count bigint",
            key=["rating_year", "occupation", "age_band"],
        )

    def result(self) -> DataFrame:
        """Return the statistics for each year, occupation and age band that has ratings."""
        return with_mean(self.totals.read())

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        year = utc_year("ts").alias("rating_year")
        yearly_df = totals_by(
            filter_valid_ratings(batch_df, dated=True), "user_id", year
        )
        self.totals.add(
            batch_id,
            roll_up(with_user_labels(yearly_df, self.raters), *self.totals.key),
        )
