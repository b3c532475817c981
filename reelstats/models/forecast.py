"""Forecast monthly rating volume per genre."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.dates import month_number, utc_date
from reelstats.operators.dimensions import get_movie_genres, join_and_explode_genres
from reelstats.operators.totals import (
    aggregate,
    filter_valid_ratings,
    roll_up,
    totals_by,
)
from reelstats.runtime.scratch import materialize

# Half-life, in months, of the weights used for a genre's share, which tracks its recent releases.
SHARE_HALF_LIFE = 6
# Shrink the seasonal estimate with a prior equivalent to this many years without seasonality.
SEASON_PRIOR_YEARS = 4


def forecast_genre_volume(
    ratings: DataFrame, movies: DataFrame, first_year: int = 2015, test_year: int = 2024
) -> DataFrame:
    """Return forecast and actual rating counts per genre for each month of ``test_year``.

    A single genre's monthly counts are too noisy to estimate trend or seasonality. Both are fitted
    to the total across genres, and the curve is then scaled by each genre's recent share. Training
    uses only ratings from ``first_year`` through the year before ``test_year``.
    """
    train_months = 12 * (test_year - first_year)
    month = F.col("month")
    count = F.col("rating_count")
    dated_ratings = filter_valid_ratings(ratings, "movie_id", dated=True).withColumn(
        "month", month_number(utc_date("ts")) - 12 * first_year
    )
    movie_totals = totals_by(
        dated_ratings.filter(month.between(0, train_months + 11)), "movie_id", "month"
    )
    volumes = roll_up(
        join_and_explode_genres(movie_totals, get_movie_genres(movies)),
        "genre",
        "month",
    )
    volumes = materialize(volumes.drop("rating_sum"), "volumes")
    history = volumes.filter(month < train_months)

    totals = dict(history.groupBy("month").sum("rating_count").collect())
    curve = fit_seasonal_trend(
        np.array([totals.get(n, 0) for n in range(train_months)], dtype=float)
    )
    forecast_total = F.get(F.lit(curve), month)
    recency_weight = F.pow(0.5, (train_months - month) / SHARE_HALF_LIFE)
    lags = train_months - np.arange(train_months)
    weighted_total = float(curve[:train_months] @ 0.5 ** (lags / SHARE_HALF_LIFE))

    return (
        aggregate(
            history, "genre", share=F.sum(count * recency_weight) / weighted_total
        )
        .selectExpr(
            "*", f"explode(sequence({train_months}, {train_months + 11})) AS month"
        )
        .join(volumes, ["genre", "month"], "left")
        .select(
            "genre",
            F.make_date(F.lit(test_year), month - train_months + 1, F.lit(1)).alias(
                "month_start"
            ),
            F.zeroifnull(count).alias("actual_count"),
            (F.col("share") * forecast_total).alias("forecast_count"),
        )
    )


def fit_seasonal_trend(totals: np.ndarray) -> np.ndarray:
    """Fit a linear trend with multiplicative monthly seasonality and extrapolate it by one year.

    ``totals`` must cover whole years. Months before the first rating carry no information about
    demand, so they are excluded from the fit and returned as 0.
    """
    months = np.arange(len(totals) + 12)
    first_month = int(np.argmax(totals > 0))
    observed_months = months[first_month : len(totals)]
    degree = 1 if len(observed_months) >= 12 else 0
    trend = np.maximum(
        np.polyval(
            np.polyfit(observed_months, totals[observed_months], degree), months
        ),
        1.0,
    )

    seasonality = np.ones(12)
    num_years = len(observed_months) // 12
    if num_years:
        recent_months = observed_months[-12 * num_years :]
        # Use the median so that a one-off campaign is not mistaken for seasonality.
        median_ratios = np.median(
            (totals[recent_months] / trend[recent_months]).reshape(num_years, 12),
            axis=0,
        )
        seasonality += (
            (median_ratios - median_ratios.mean())
            * num_years
            / (num_years + SEASON_PRIOR_YEARS)
        )
    return np.where(
        months < first_month, 0.0, trend * np.maximum(seasonality, 0.0)[months % 12]
    )
