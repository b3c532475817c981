"""Tests for scan and shuffle behaviour, and for options that the SQL definitions don't cover."""

import json

import pytest

from reelstats.plans import (
    audience,
    backtests,
    core,
    quality,
    queries,
    report_layouts,
    steps,
)
from reelstats.plans.raters import rerating_transitions
from reelstats.sources.tables import read_tables
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_executed_plan,
    make_df,
    make_ratings_df,
    records_moved,
    collect_rows,
    settings,
    get_shuffle_partitionings,
    fetch_sql_rows,
)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.movie_stats, "movie_id:bigint,rating:double"),
        (queries.yearly_stats, "rating:double,ts:bigint"),
        (queries.audience_cube, "user_id:bigint,rating:double"),
        (queries.movie_age_stats, "line_no:bigint,user_id:bigint,age:int"),
    ],
)
def test_scans_prune_columns_and_push_down_filters(spark, small_dir, query, columns):
    plan = get_executed_plan(query(spark, small_dir))
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "PushedFilters: [IsNotNull(rating)" in plan


def test_top_movie_avoids_global_sort(spark, small_dir):
    plan = get_executed_plan(queries.top_movie(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("min_count", "expected"),
    [(1, [(3, "Rare", 5.0, 1)]), (2, [(1, "First line", 4.0, 2)]), (3, [])],
)
def test_top_movie_skips_unknown_ids_applies_min_count_and_breaks_ties(
    spark, min_count, expected
):
    orphan_ratings = [(1, 9, 5.0)] * 5
    ratings = make_ratings_df(
        spark, [(1, 1), (2, 1), (1, 2), (2, 2), (1, 3, 5.0), *orphan_ratings]
    )
    titles = [
        (1, 2, "Tied"),
        (2, 1, "First line"),
        (3, 1, "Second line"),
        (4, 3, "Rare"),
    ]
    movies = make_df(spark, titles, "line_no bigint, movie_id bigint, title string")
    assert collect_rows(core.top_movie(ratings, movies, min_count)) == expected


def test_fallback_message_includes_min_count(spark):
    ratings = make_ratings_df(spark, [(1, 1)] * 5)
    movies = make_df(spark, [(1, 1, "A", "")], "movies")
    footer = report_layouts.best_movie_lines(
        core.movie_stats(ratings, movies), min_count=6
    )
    assert collect_rows(footer) == [(0, "Không có phim nào có >= 6 lượt đánh giá.")]


def test_report_accepts_custom_header(spark):
    totals = make_df(
        spark, [(1969, 2.0, 1)], "rating_year int, rating_sum double, rating_count int"
    )
    report = report_layouts.yearly_report(totals, header="Years")
    assert collect_rows(report) == [("Years",), ("Year: 1969, Avg: 2.00, Count: 1",)]


def test_gender_maps_include_all_segments(spark, awkward_dir):
    entries = [
        (movie_id, gender, stats["avg_rating"], stats["rating_count"])
        for movie_id, segments in steps.movie_gender_maps(spark, awkward_dir).collect()
        for gender, stats in json.loads(segments).items()
    ]
    statement = """
        SELECT movie_id, gender, avg(rating), count(*) FROM labelled
        WHERE movie_id IS NOT NULL GROUP BY ALL"""
    assert_same_rows(entries, fetch_sql_rows(awkward_dir, statement))


@pytest.mark.parametrize("tasks", [1, 2, 5])
def test_constant_ratings_have_zero_variance_for_any_partition_count(spark, tasks):
    ratings = spark.range(98 * tasks, numPartitions=tasks).selectExpr(
        "id % 2 AS user_id", "1L AS movie_id", "4D - id % 2 AS rating", "0L AS ts"
    )
    users = make_df(spark, [(1, 0, "F", 30, 1, ""), (2, 1, "M", 30, 1, "")], "users")
    movies = make_df(spark, [(1, 1, "A", "")], "movies")
    occupations = make_df(spark, [], "occupations")
    gap = audience.movie_gender_gap(ratings, users, movies)
    assert collect_rows(gap.select("gap", "std_error", "t_value")) == [(1.0, 0.0, None)]

    constant_ratings = ratings.filter("rating = 4")
    new_lines = make_df(spark, [(1, 1, "1,1,3,0")], "rating_lines")
    assert quality.delivery_impact(constant_ratings, new_lines).first().z_score is None
    explained = backtests.rating_variance_explained(
        constant_ratings, movies, users, occupations
    )
    assert [row.explained_share for row in explained.collect()] == [None] * 6


def test_genre_means_shuffle_each_table_once(spark, small_dir):
    ratings, movies = read_tables(spark, small_dir, "ratings", "movies")
    with settings(spark, NO_BROADCAST_CONF):
        assert len(get_shuffle_partitionings(core.genre_means(ratings, movies))) == 3


def test_only_rerated_pairs_are_reshuffled(spark):
    ratings = spark.range(5100).selectExpr(
        "id % 5000 AS user_id", "1L AS movie_id", "id AS ts", "4D AS rating"
    )
    with records_moved(spark) as metrics:
        assert [
            row.transition_count for row in rerating_transitions(ratings).collect()
        ] == [100]
    assert metrics["shuffled"] < 1.2 * 5100
