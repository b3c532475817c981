"""Test that the models beat simple baselines on held-out data without target leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from reelstats.models import queries
from reelstats.models.anomalies import suspicious_rater_scores
from reelstats.models.factors import Factorizer
from reelstats.models.forecast import forecast_genre_volume, fit_seasonal_trend
from reelstats.models.genres import infer_movie_genres, taste_clusters
from reelstats.models.holdout import hold_out_latest
from reelstats.models.prediction import predict_ratings
from reelstats.models.recommendations import (
    fit_preference_factors,
    movie_embedding_neighbours,
    recommend,
)
from reelstats.registry import discover_queries
from reelstats.runtime.session import run_concurrently
from reelstats.sources.tables import read_table, read_tables
from tests.datasets import NEW_YEAR_2020, generate_clustered_ratings
from tests.support import (
    assert_same_rows,
    make_df,
    make_ratings_df,
    collect_rows,
    fetch_sql_rows,
)

NEW_YEAR_2024 = 1_704_067_200
PAIRS_SQL = """
    SELECT user_id, movie_id, avg(rating) AS vote, count(*) AS times,
        count(*) OVER (PARTITION BY user_id) >= 5 AND 1 = row_number() OVER (
            PARTITION BY user_id ORDER BY min(ts) DESC NULLS LAST, movie_id DESC
        ) AS held_out
    FROM counted WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id"""


def split(data_dir):
    """Compute the expected training and held-out user-movie pairs in SQL."""
    columns = ["user_id", "movie_id", "vote", "times", "held_out"]
    pairs = pd.DataFrame(fetch_sql_rows(data_dir, PAIRS_SQL), columns=columns)
    return pairs[~pairs.held_out], pairs[pairs.held_out]


def make_vote_rows(pairs):
    """Return the pairs as ``(user_id, movie_id, vote)`` tuples."""
    return pairs[["user_id", "movie_id", "vote"]].itertuples(index=False)


def test_latest_movie_is_held_out_with_all_its_ratings(spark, awkward_dir):
    splits = hold_out_latest(read_table(spark, awkward_dir, "ratings"))
    for actual, expected in zip(splits, split(awkward_dir), strict=True):
        assert_same_rows(actual, make_vote_rows(expected))


def test_predictions_beat_movie_mean_baseline(spark, small_dir):
    training, held_out = split(small_dir)
    ratings = training.loc[training.index.repeat(training.times)]
    result = queries.predict_ratings(spark, small_dir)
    assert_same_rows(result.drop("predicted_rating"), make_vote_rows(held_out))

    scored = result.toPandas()
    baseline = scored.movie_id.map(ratings.groupby("movie_id").vote.mean())
    baseline_error = math.dist(
        baseline.fillna(ratings.vote.mean()), scored.actual_rating
    )
    assert scored.predicted_rating.between(0.5, 5).all()
    assert (
        math.dist(scored.predicted_rating, scored.actual_rating)
        <= 0.95 * baseline_error
    )


def test_held_out_ratings_do_not_leak_into_predictions(spark):
    def predict(held_out_rating):
        held_out = [
            (user, 100 + user % 3, held_out_rating, NEW_YEAR_2024)
            for user in range(120)
        ]
        result = predict_ratings(
            make_ratings_df(spark, generate_clustered_ratings() + held_out + held_out)
        )
        return collect_rows(result.drop("actual_rating"))

    assert_same_rows(*run_concurrently(spark, predict, [0.5, 5.0]), tolerance=1e-5)


@pytest.mark.parametrize("implicit", [False, True])
def test_splitting_hot_keys_does_not_change_factors(spark, implicit):
    ratings = [
        (user, movie * 2**40, 3.0)
        for user, movie, _, _ in generate_clustered_ratings(400, 20)
    ]
    ratings_df = make_df(
        spark, ratings, "user_id bigint, movie_id bigint, value double"
    )

    def fit(max_votes_per_block):
        model = Factorizer(
            implicit, 0.05, passes=3, max_votes_per_block=max_votes_per_block
        )
        return [dict(collect_rows(vectors)) for vectors in model.fit(ratings_df)]

    (user_factors, movie_factors), unsplit = run_concurrently(spark, fit, [5, 10**6])
    for actual, expected in zip((user_factors, movie_factors), unsplit, strict=True):
        assert all(np.allclose(actual[id_], expected[id_]) for id_ in expected)
    assert (len(user_factors), len(movie_factors)) == (400, 20)
    mean_score = np.mean(
        [np.dot(user_factors[user], movie_factors[movie]) for user, movie, _ in ratings]
    )
    assert mean_score == pytest.approx(0.9 if implicit else 3.0, abs=0.2)


def test_recommendations_match_popularity_baseline_hits_with_higher_coverage(
    spark, small_dir
):
    training, held_out = split(small_dir)
    seen = training.groupby("user_id").movie_id.agg(set)
    rater_counts = Counter(training.movie_id)
    by_popularity = sorted(
        rater_counts, key=lambda movie: (-rater_counts[movie], movie)
    )
    baseline = {
        user: [m for m in by_popularity if m not in seen[user]][:10]
        for user in held_out.user_id
    }
    recommended = defaultdict(list)
    for user, rank_no, movie in sorted(
        queries.learned_recommendations(spark, small_dir).collect()
    ):
        recommended[user].append(movie)
        assert (
            rank_no == len(recommended[user])
            and movie in rater_counts
            and movie not in seen[user]
        )

    def count_hits(movies_by_user):
        without_top_movie = held_out[held_out.movie_id != by_popularity[0]]
        return sum(
            movie in movies_by_user[user]
            for user, movie, _ in make_vote_rows(without_top_movie)
        )

    assert recommended.keys() == baseline.keys()
    assert all(len(movies) == len(set(movies)) == 10 for movies in recommended.values())
    assert count_hits(recommended) >= count_hits(baseline)
    assert len(set().union(*recommended.values())) >= 1.5 * len(
        set().union(*baseline.values())
    )


def test_user_gets_fewer_recommendations_only_when_too_few_unseen_movies_remain(spark):
    # Users 0-19 have rated every movie their cluster rated; two others have rated all or most movies.
    histories = {user: range(5) for user in range(20)} | {-1: range(37), -2: range(40)}
    histories |= {user: range(user - 15, user) for user in range(20, 41)}
    rated = [(user, movie) for user, movies in histories.items() for movie in movies]
    rated = make_df(spark, rated, "user_id bigint, movie_id bigint")

    recommendations = recommend(rated, rated.select("user_id").distinct()).collect()
    assert not any(row.movie_id in histories[row.user_id] for row in recommendations)
    expected = Counter(
        {user: min(10, 40 - len(movies)) for user, movies in histories.items()}
    )
    assert (
        Counter(
            user for user, _ in {(row.user_id, row.movie_id) for row in recommendations}
        )
        == expected
    )


def test_relevant_niche_movie_outranks_popular_movies(spark):
    popular_pairs = [
        (user, movie) for user, movie, _, _ in generate_clustered_ratings(600, 100)
    ]
    niche_pairs = [(user, movie) for user in range(-20, 0) for movie in range(-10, 0)]
    rated = make_df(
        spark, popular_pairs + niche_pairs[1:], "user_id bigint, movie_id bigint"
    )
    recommendations = recommend(
        rated, make_df(spark, [(-20,)], "user_id bigint"), count=1
    )
    assert collect_rows(recommendations) == [(-20, 1, -10)]


def test_top_recommendation_is_highest_scoring_unseen_movie(spark):
    pairs = [
        (user, movie) for user, movie, _, _ in generate_clustered_ratings(300, 200)
    ]
    rated = make_df(spark, pairs, "user_id bigint, movie_id bigint")
    user_factors, movie_factors = (
        dict(collect_rows(vectors)) for vectors in fit_preference_factors(rated)
    )
    recommendations = recommend(
        rated, rated.select("user_id").distinct(), count=1
    ).collect()
    assert len(recommendations) == len(user_factors)
    for user, _, top_movie in recommendations:
        unseen = movie_factors.keys() - {
            movie for rater, movie in pairs if rater == user
        }
        scores = {
            movie: np.dot(user_factors[user], movie_factors[movie]) for movie in unseen
        }
        assert scores[top_movie] == pytest.approx(max(scores.values()), abs=1e-4)


def test_embedding_neighbours_share_cluster_even_without_common_rater(spark):
    ratings = [
        row
        for row in generate_clustered_ratings()
        if (row[1], row[0] % 4) not in {(0, 0), (2, 2)}
    ]
    movies = make_df(spark, [(n, n, f"Movie {n}", None) for n in range(39)], "movies")
    neighbours = movie_embedding_neighbours(
        make_ratings_df(spark, ratings), movies, count=5
    ).collect()

    assert Counter(row.movie_id for row in neighbours) == dict.fromkeys(range(39), 5)
    assert all(
        row.neighbour_title == f"Movie {row.neighbour_id}" != row.title
        for row in neighbours
    )
    assert all(row.movie_id % 2 == row.neighbour_id % 2 for row in neighbours)


def test_cold_start_model_ranks_positives_above_negatives(spark, small_dir):
    sql = f"""
        SELECT user_id, movie_id, ts, rating >= 4
        FROM counted SEMI JOIN users USING (user_id) SEMI JOIN movies USING (movie_id)
        WHERE rating_year IS NOT NULL AND (ts >= {NEW_YEAR_2024}) = """
    result = queries.cold_start_like_model(spark, small_dir)
    assert_same_rows(
        result.drop("like_probability"), fetch_sql_rows(small_dir, sql + "true")
    )

    scored = result.toPandas()
    positives, negatives = (
        scored.like_probability[scored.liked == label] for label in (True, False)
    )
    auc = (
        np.sign(np.subtract.outer(positives.values, negatives.values)).mean() + 1
    ) / 2
    training_like_rate = np.mean(
        [row[3] for row in fetch_sql_rows(small_dir, sql + "false")]
    )
    assert auc >= 0.55
    assert scored.like_probability.mean() == pytest.approx(training_like_rate, abs=0.1)


def test_taste_clusters_have_low_within_cluster_variance(spark, small_dir):
    sql = """
        SELECT user_id, genre, count(DISTINCT movie_id) OVER (PARTITION BY user_id) AS movie_count
        FROM links JOIN distinct_genres USING (movie_id) QUALIFY movie_count >= 5"""
    user_genres = pd.DataFrame(
        fetch_sql_rows(small_dir, sql), columns=["user_id", "genre", "movies"]
    )
    profiles = pd.crosstab(user_genres.user_id, user_genres.genre, normalize="index")
    result = (
        queries.taste_clusters(spark, small_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert (
        result.movie_count.to_dict()
        == user_genres.groupby("user_id").movies.max().to_dict()
    )

    centroids = profiles.groupby(result.cluster_id).mean()
    distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(profiles)), result.cluster_id]
    assert list(centroids.index) == list(range(8))
    assert (
        assigned_distances.sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).values.sum()
    )
    assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.9


def test_inferred_genres_beat_majority_class_baseline(spark, small_dir):
    sql = """
        SELECT movie_id, list(DISTINCT genre) FROM links JOIN listed_genres USING (movie_id)
        GROUP BY movie_id HAVING count(DISTINCT user_id) >= 5"""
    labels = {
        movie: set(genres) - {""} for movie, genres in fetch_sql_rows(small_dir, sql)
    }
    inferred = queries.infer_movie_genres(spark, small_dir).collect()
    assert_same_rows(
        [row[:2] for row in inferred], [(m, bool(labels[m])) for m in labels]
    )

    baseline_hits = max(
        Counter(genre for genres in labels.values() for genre in genres).values()
    )
    assert (
        sum(row.predicted_genre in labels[row.movie_id] for row in inferred)
        > 2 * baseline_hits
    )


@pytest.mark.parametrize("own_genres", [None, "Odd", "Even|Unique"])
def test_own_labels_do_not_leak_into_genre_prediction(spark, own_genres):
    # Movie 99's raters rated nothing else, so it falls back to the most common genre.
    ratings = make_ratings_df(
        spark, generate_clustered_ratings() + [(-user, 99) for user in range(1, 6)]
    )
    genres = {n: "Odd" if n % 2 else "Even" for n in (*range(40), 41, 43, 45)}
    genres |= {0: own_genres, 99: own_genres}
    movies = make_df(
        spark, [(n, n, "", labels) for n, labels in genres.items()], "movies"
    )
    predicted = {
        row[0]: row[2] for row in infer_movie_genres(ratings, movies).collect()
    }
    assert (predicted[0], predicted[99]) == ("Even", "Odd")


def test_rare_genres_are_retained_at_high_genre_cardinality(spark):
    ratings = [
        (user, user // 10 * 6 + movie) for user in range(80) for movie in range(6)
    ]
    filler_genres = "|".join(f"Filler {n}" for n in range(200))
    genres = [f"Rare {movie // 6}" for movie in range(48)] + [filler_genres] * 7
    ratings = make_ratings_df(spark, ratings)
    movies = make_df(
        spark, [(n, n, "", labels) for n, labels in enumerate(genres)], "movies"
    )

    assert_same_rows(
        infer_movie_genres(ratings, movies), [(n, True, genres[n]) for n in range(48)]
    )
    clustered = taste_clusters(ratings, movies).collect()
    assignments = {(row.user_id // 10, row.cluster_id) for row in clustered}
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 8


def test_sole_labelled_movie_has_no_predicted_genre(spark):
    ratings = make_ratings_df(
        spark, [(user, movie) for user in range(5) for movie in (1, 2)]
    )
    movies = make_df(spark, [(1, 1, "", "Farce"), (2, 2, "", None)], "movies")
    assert_same_rows(
        infer_movie_genres(ratings, movies), [(1, True, None), (2, False, "Farce")]
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, small_dir):
    sql = """
        SELECT genre, date_trunc('month', rating_day)::DATE, count(*)
        FROM counted JOIN listed_genres USING (movie_id)
        WHERE rating_year BETWEEN 2015 AND 2024 GROUP BY ALL"""
    actual = Counter(
        {(genre, month): n for genre, month, n in fetch_sql_rows(small_dir, sql)}
    )
    genres = {genre for genre, month in actual if month.year < 2024}
    expected_keys = [
        (genre, date(2024, month, 1)) for genre in genres for month in range(1, 13)
    ]
    forecast = collect_rows(queries.forecast_genre_volume(spark, small_dir))
    assert_same_rows(
        [row[:3] for row in forecast], [(*key, actual[key]) for key in expected_keys]
    )

    baseline_error = sum(
        abs(n - actual[genre, day.replace(year=2023)]) for genre, day, n, _ in forecast
    )
    assert sum(abs(n - predicted) for _, _, n, predicted in forecast) < baseline_error

    ratings, movies = read_tables(spark, small_dir, "ratings", "movies")
    train_only_forecast = forecast_genre_volume(
        ratings.where(ratings.ts < NEW_YEAR_2024), movies
    )
    assert_same_rows(
        train_only_forecast,
        [(genre, day, 0, predicted) for genre, day, _, predicted in forecast],
    )


def test_seasonal_trend_extrapolates_and_ignores_leading_zeros():
    growing_series = np.concatenate([np.zeros(12), 100.0 + np.arange(24)])
    assert fit_seasonal_trend(growing_series)[-12:] == pytest.approx(
        124.0 + np.arange(12)
    )
    assert (fit_seasonal_trend(np.arange(240.0, 0, -10))[-12:] > 0).all()


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(3)
    # Three synthetic abusive accounts: a bot, a review bomber, and one that spams a single movie.
    bot_rows = [(-1, movie, 3.0, NEW_YEAR_2020 + movie) for movie in range(30)]
    low_rating_rows = [
        (-2, movie, 0.5, NEW_YEAR_2020 + rng.randrange(10**8)) for movie in range(30)
    ]
    spam_rows = [(-3, 7, 3.0, NEW_YEAR_2020 + rng.randrange(10**8)) for _ in range(30)]
    ratings = make_ratings_df(
        spark, generate_clustered_ratings() + bot_rows + low_rating_rows + spam_rows
    )
    users = make_df(spark, [(1, -2, "F", 30, 1, "")], "users")

    top_scores = (
        suspicious_rater_scores(ratings, users)
        .orderBy("score", ascending=False)
        .limit(3)
    )
    assert_same_rows(
        top_scores.select("user_id", "is_listed", "main_reason"),
        [(-1, False, "timing"), (-2, True, "value"), (-3, False, "choice")],
    )


@pytest.mark.parametrize("name", discover_queries(queries))
def test_models_return_complete_rows_for_edge_cases_and_none_for_empty_input(
    spark, awkward_dir, empty_dir, name
):
    def run_query(data_dir):
        return collect_rows(
            getattr(queries, name)(spark, data_dir).drop("title", "neighbour_title")
        )

    edge_case_rows, empty_input_rows = run_concurrently(
        spark, run_query, [awkward_dir, empty_dir]
    )
    values = [value for row in edge_case_rows for value in row]
    assert edge_case_rows and not empty_input_rows
    assert None not in values
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
