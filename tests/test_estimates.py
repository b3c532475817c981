"""Tests that sketch and sample estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from reelstats.plans import estimates, queries
from reelstats.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    records_moved,
    collect_rows,
    settings,
    fetch_sql_rows,
    write_data_folder,
)


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the medium, edge-case and empty data folders."""
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Assert all counts are within 10% and 90% of them within 4%, ignoring differences up to 2."""
    assert estimated.keys() == exact.keys()
    abs_errors = {key: abs(estimated[key] - count) for key, count in exact.items()}
    rel_errors = [
        abs_error / exact[key] for key, abs_error in abs_errors.items() if abs_error > 2
    ]
    assert all(error <= 0.10 for error in rel_errors)
    assert sum(error > 0.04 for error in rel_errors) <= len(exact) / 10


def test_genre_reach(spark, data_dir):
    statement = """
        SELECT genre, coalesce(rating_year::TEXT, 'all'), count(DISTINCT user_id)
        FROM counted JOIN listed_genres USING (movie_id)
        WHERE user_id IS NOT NULL AND rating_year IS NOT NULL
        GROUP BY genre, ROLLUP (rating_year)"""
    estimated = collect_rows(queries.approx_genre_reach(spark, data_dir))
    exact = fetch_sql_rows(data_dir, statement)
    assert_close_counts(
        {row[:2]: row[2] for row in estimated}, {row[:2]: row[2] for row in exact}
    )


def test_active_raters(spark, data_dir):
    statement = """
        SELECT rating_day + days_ago::INTEGER, count(*) FILTER (days_ago = 0) AS rating_count,
            count(DISTINCT user_id) FILTER (days_ago = 0),
            count(DISTINCT user_id) FILTER (days_ago < 7), count(DISTINCT user_id)
        FROM (SELECT *, unnest(range(30)) AS days_ago FROM counted)
        WHERE user_id IS NOT NULL AND rating_day IS NOT NULL GROUP BY ALL HAVING rating_count > 0"""
    estimated = collect_rows(queries.approx_active_raters(spark, data_dir))
    exact = fetch_sql_rows(data_dir, statement)
    for col_index in (2, 3, 4):
        assert_close_counts(
            *({row[:2]: row[col_index] for row in rows} for rows in (estimated, exact))
        )


def test_activity_quantiles(spark, data_dir):
    statement = """
        SELECT age_band,
            {'rating_count': list(n ORDER BY n), 'avg_rating': list(mean ORDER BY mean)}
        FROM (
            SELECT user_id, age_band, count(*) AS n, avg(rating) AS mean
            FROM labelled WHERE user_id IS NOT NULL GROUP BY ALL
        ) GROUP BY age_band"""
    bands = dict(fetch_sql_rows(data_dir, statement))
    estimated = queries.approx_activity_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in estimated}) == len(estimated) == 8 * len(bands)
    for row in estimated:
        values = bands[row.age_band][row.metric]
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        tolerance = 0.005 * len(values) + 1
        assert row.rater_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= row.pct * len(values) / 100 <= max_rank + tolerance
        )


def test_most_rated_movies(spark, data_dir):
    exact = dict(
        fetch_sql_rows(data_dir, "SELECT movie_id, rating_count FROM movie_figures")
    )
    tolerance = sum(exact.values()) / 10_000
    top_movies = sorted(queries.approx_most_rated_movies(spark, data_dir).collect())
    excluded_ids = exact.keys() - {row.movie_id for row in top_movies}

    assert [row.rank_no for row in top_movies] == list(
        range(1, min(50, len(exact)) + 1)
    )
    assert top_movies == sorted(
        top_movies, key=lambda row: (-row.count_estimate, row.movie_id)
    )
    for row in top_movies:
        assert abs(row.count_estimate - exact[row.movie_id]) <= tolerance
        assert all(
            exact[movie] <= exact[row.movie_id] + 2 * tolerance
            for movie in excluded_ids
        )


def test_most_rated_movies_returns_full_top_n_for_uniform_counts(spark):
    ratings_df = spark.range(2 * 49_153, numPartitions=1).selectExpr(
        "id AS movie_id", "4D AS rating"
    )
    with records_moved(spark) as metrics:
        top_movies = estimates.approx_most_rated_movies(ratings_df).collect()
    assert (
        metrics["read"] < 1.1 * ratings_df.count()
        and metrics["shuffled"] < 0.2 * ratings_df.count()
    )
    assert len({row.movie_id for row in top_movies}) == 50
    assert all(abs(row.count_estimate - 1) <= 9 for row in top_movies)


def test_audience_overlap(spark, data_dir):
    statement = """
        SELECT genre, list(DISTINCT user_id) FROM counted JOIN listed_genres USING (movie_id)
        WHERE user_id IS NOT NULL GROUP BY genre"""
    audiences = {
        genre: set(users) for genre, users in fetch_sql_rows(data_dir, statement)
    }
    estimated = collect_rows(queries.approx_audience_overlap(spark, data_dir))
    assert (
        len({row[:2] for row in estimated})
        == len(estimated)
        == math.comb(len(audiences), 2)
    )
    for a, b, union_size, intersection_size in estimated:
        tolerance = max(2, 0.08 * len(audiences[a] | audiences[b]))
        assert a < b and 0 <= intersection_size <= union_size
        assert abs(union_size - len(audiences[a] | audiences[b])) <= tolerance
        assert abs(intersection_size - len(audiences[a] & audiences[b])) <= tolerance


def test_sampled_means_are_accurate_and_deterministic(spark, medium_dir):
    statement = """
        SELECT occupation, count(*), avg(rating), stddev_samp(rating) FROM labelled
        GROUP BY occupation HAVING count(*) >= 300"""
    sampled = queries.sampled_occupation_stats(spark, medium_dir).collect()
    by_occupation = {row.occupation: row for row in sampled}
    for occupation, count, mean, stddev in fetch_sql_rows(medium_dir, statement):
        row = by_occupation[occupation]
        standard_error = stddev / math.sqrt(row.sample_count)
        assert abs(row.sample_count - count / 10) <= 1.5 * math.sqrt(count)
        assert abs(row.avg_estimate - mean) <= 5 * standard_error
        assert row.std_error == pytest.approx(standard_error, rel=0.4)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        assert_same_rows(queries.sampled_occupation_stats(spark, medium_dir), sampled)


def test_duplicate_ratings_are_sampled_independently(spark, tmp_path):
    folder = write_data_folder(tmp_path, {"ratings": [(1, 1, 4.0, 0, 1)] * 10_000})
    tables = read_tables(spark, folder, "ratings", "users", "occupations")
    sample_counts = [
        estimates.sampled_occupation_stats(*tables, seed=seed).first()[1]
        for seed in (0, 1)
    ]
    assert sample_counts[0] != sample_counts[1]
    assert all(abs(count - 1000) <= 150 for count in sample_counts)
