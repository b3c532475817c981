"""Rating trends over time.

Ratings are pre-aggregated to one row per period before any window function runs. Window size is
therefore bounded by the number of periods, regardless of how many ratings a movie has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelstats.functions.dates import epoch_day, month_number, utc_month, utc_year
from reelstats.operators.dimensions import get_movie_genres, join_and_explode_genres
from reelstats.operators.totals import (
    filter_valid_ratings,
    roll_up,
    totals_by,
    with_mean,
)


def genre_yearly_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's yearly mean, share of that year's ratings and previous-year mean."""
    yearly = _totals_by_movie_period(ratings, utc_year("ts").alias("rating_year"))
    stats = with_mean(
        roll_up(
            join_and_explode_genres(yearly, get_movie_genres(movies)),
            "genre",
            "rating_year",
        )
    )
    year_total = F.sum("rating_count").over(Window.partitionBy("rating_year"))
    previous_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return stats.withColumns(
        {
            "year_share": F.col("rating_count") / year_total,
            "previous_avg": F.max("avg_rating").over(previous_year_window),
        }
    )


def movie_monthly_history(ratings: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute each movie's monthly, cumulative and trailing rating mean and count."""
    month_window = Window.partitionBy("movie_id").orderBy("month_no")
    history = (
        _totals_by_movie_period(ratings, utc_month("ts").alias("month_start"))
        .withColumn("month_no", month_number("month_start"))
        .withColumns(
            _window_stats(
                month_window.rangeBetween(Window.unboundedPreceding, 0), "running"
            )
            | _window_stats(
                month_window.rangeBetween(1 - trailing_months, 0), "trailing"
            )
        )
    )
    return with_mean(history).drop("month_no")


def rating_burst_days(
    ratings: DataFrame, min_count: int = 10, factor: int = 5, prior_days: int = 28
) -> DataFrame:
    """Find days when a movie's rating count reached ``factor`` times its ``prior_days`` average."""
    prior_window = (
        Window.partitionBy("movie_id").orderBy("day").rangeBetween(-prior_days, -1)
    )
    daily = _totals_by_movie_period(ratings, epoch_day("ts").alias("day"))
    day_count = F.col("rating_count")
    bursts = daily.withColumns(_window_stats(prior_window, "prior")).filter(
        (day_count >= min_count)
        & (day_count * prior_days >= F.col("prior_count") * factor)
    )
    return with_mean(bursts).selectExpr(
        "movie_id",
        "date_from_unix_date(day) AS rating_day",
        "rating_count AS day_count",
        "avg_rating AS day_avg",
        "prior_count",
        "prior_avg",
    )


def _totals_by_movie_period(ratings: DataFrame, period: Column) -> DataFrame:
    return totals_by(
        filter_valid_ratings(ratings, "movie_id", dated=True), "movie_id", period
    )


def _window_stats(window: WindowSpec, prefix: str) -> dict[str, Column]:
    """Return rating mean and count columns over a window; null and 0 for an empty frame."""
    count = F.sum("rating_count").over(window)
    return {
        f"{prefix}_avg": F.sum("rating_sum").over(window) / count,
        f"{prefix}_count": F.coalesce(count, F.lit(0)),
    }
