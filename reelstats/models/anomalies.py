"""Detect anomalous accounts by how far their behaviour deviates from that of typical raters."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.dates import MAX_EPOCH_DAY, epoch_day
from reelstats.functions.stars import HIGHEST_RATING, LOWEST_RATING, clamp_to_scale
from reelstats.operators.dimensions import get_current_users
from reelstats.operators.lookups import salted_lookup
from reelstats.operators.spread import spread
from reelstats.operators.totals import USER_MOVIE_KEY, aggregate, filter_valid_ratings
from reelstats.runtime.scratch import materialize, materialize_with_metrics

# Behavioural features by group. Each feature is a mean over the account's ratings.
FEATURE_GROUPS = {
    "timing": ("busiest_day", "same_minute", "crowding"),
    "value": ("bias", "straying", "extreme"),
    "choice": ("popularity", "repeated"),
}
BEHAVIOUR_FEATURES = tuple(
    feature for features in FEATURE_GROUPS.values() for feature in features
)
# Smooth each account with this many average ratings, so that a few outliers cannot flag it.
PRIOR_RATINGS = 5
# Sentinel day for ratings without a valid ts.
_UNDATED_DAY = MAX_EPOCH_DAY + 1


def suspicious_rater_scores(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute anomaly scores per account: overall and for timing, value and choice features.

    Typical behaviour is modelled as a normal distribution fitted to all accounts' features. A score
    is the Mahalanobis distance from it, scaled so that about 1 is typical. ``main_reason`` is the
    highest-scoring feature group, and ``is_listed`` is true if the account is in the user table.
    """
    feature_sums, global_means = materialize_with_metrics(
        _sum_behaviour_features(ratings),
        "habits",
        **{
            feature: F.avg(F.col(feature) / F.col("rating_count"))
            for feature in BEHAVIOUR_FEATURES
        },
    )
    count = F.col("rating_count")
    deviations = {
        feature: (F.col(feature) - count * (global_means[feature] or 0.0))
        / (count + PRIOR_RATINGS)
        for feature in BEHAVIOUR_FEATURES
    }
    accounts = feature_sums.withColumns(deviations)
    moments = _compute_second_moments(accounts)

    scores = {
        f"{name}_score": _mahalanobis_distance(features, moments)
        for name, features in FEATURE_GROUPS.items()
    }
    reasons = (
        F.expr(f"struct({name}_score AS score, '{name}' AS aspect)")
        for name in FEATURE_GROUPS
    )
    current_users = get_current_users(users).withColumn("is_listed", F.lit(True))
    return (
        accounts.join(current_users, "user_id", "left")
        .fillna(False)
        .withColumns(scores)
        .select(
            "user_id",
            "is_listed",
            "rating_count",
            *scores,
            _mahalanobis_distance(BEHAVIOUR_FEATURES, moments).alias("score"),
            F.greatest(*reasons)["aspect"].alias("main_reason"),
        )
    )


def _sum_behaviour_features(ratings: DataFrame) -> DataFrame:
    """Return ``rating_count`` and the sum of each behavioural feature per account."""
    events = filter_valid_ratings(ratings, *USER_MOVIE_KEY).select(
        *USER_MOVIE_KEY,
        clamp_to_scale("rating").alias("rating"),
        F.coalesce(epoch_day("ts"), F.lit(_UNDATED_DAY)).alias("day"),
        F.floor(F.col("ts") / 60).alias("minute"),
    )
    by_movie_day = spread(events, "movie_id", "day")
    daily_totals = aggregate(
        by_movie_day, "movie_id", "day", on_day=F.count("*"), day_sum=F.sum("rating")
    )
    movie_window = Window.partitionBy("movie_id")
    movie_day_stats = spread(daily_totals, "movie_id").withColumns(
        {
            "consensus": F.sum("day_sum").over(movie_window)
            / F.sum("on_day").over(movie_window),
            "audience": F.sum("on_day").over(movie_window),
            "usual_day": F.avg("on_day").over(movie_window),
        }
    )
    enriched = salted_lookup(
        events, materialize(movie_day_stats, "movie-days"), ["movie_id", "day"]
    )
    residual = F.col("rating") - F.col("consensus")
    rating_features = aggregate(
        spread(enriched, "user_id"),
        "user_id",
        rating_count=F.count("*"),
        crowding=F.zeroifnull(F.sum(F.log(F.col("on_day") / F.col("usual_day")))),
        bias=F.sum(residual),
        straying=F.sum(residual * residual),
        extreme=F.count_if(F.col("rating").isin(LOWEST_RATING, HIGHEST_RATING)),
        popularity=F.sum(F.log("audience")),
        repeated=F.count("*") - F.count_distinct("movie_id"),
    )
    user_day_stats = aggregate(
        spread(events.filter(F.col("day") != _UNDATED_DAY), "user_id"),
        "user_id",
        "day",
        on_day=F.count("*"),
        minutes=F.count_distinct("minute"),
    )
    burst_features = aggregate(
        user_day_stats,
        "user_id",
        busiest_day=F.max("on_day") - 1,
        same_minute=F.sum(F.col("on_day") - F.col("minutes")),
    )
    return rating_features.join(burst_features, "user_id", "left").fillna(0)


def _compute_second_moments(accounts: DataFrame) -> dict[tuple[str, str], float]:
    """Return the mean product of deviations for each feature pair, keyed in both orders."""
    pairs = list(combinations_with_replacement(BEHAVIOUR_FEATURES, 2))
    means = accounts.selectExpr(
        *(f"coalesce(avg({a} * {b}), 0D)" for a, b in pairs)
    ).first()
    moments = dict(zip(pairs, means, strict=True))
    return moments | {(b, a): value for (a, b), value in moments.items()}


def _mahalanobis_distance(
    features: Sequence[str], moments: dict[tuple[str, str], float]
) -> Column:
    """Return the Mahalanobis distance, normalised for feature count. Constant features add zero."""
    covariance = np.array([[moments[a, b] for b in features] for a in features])
    precision = np.linalg.inv(covariance + 1e-9 * np.eye(len(features)))
    terms = (
        f"{precision[row, column]}D * {a} * {b}"
        for row, a in enumerate(features)
        for column, b in enumerate(features)
    )
    return F.expr(f"sqrt(greatest({' + '.join(terms)}, 0D) / {len(features)})")
