"""Tests for shuffle volume and parallelism of the expensive analyses. All data is synthetic."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelstats.definitions import read_sql_definition
from reelstats.graph.communities import audience_communities
from reelstats.graph.dense_core import dense_rating_core
from reelstats.graph.packed import PackedLinks
from reelstats.graph.queries import also_liked_recommendations, lookalike_raters
from reelstats.graph.scores import leniency_adjusted_means, movie_walk_rank
from reelstats.graph.similarity import movie_pair_similarity
from reelstats.graph.solver import solve_for_movies, pack_solver_links
from reelstats.jobs.merges import RatingHistory
from reelstats.jobs.refresh import ANALYSES, VersionedStore, refresh, write_analyses
from reelstats.models import cold_start
from reelstats.models.factors import Factorizer
from reelstats.models.genres import infer_movie_genres
from reelstats.models.kernels import AlsSolver
from reelstats.models.queries import suspicious_rater_scores, taste_clusters
from reelstats.operators import parcels, spread
from reelstats.operators.matches import find_top_unseen_movies
from reelstats.operators.nearest import find_nearest_neighbours
from reelstats.plans.audience import movie_segment_stats
from reelstats.plans.audience_totals import AudienceTotals
from reelstats.plans.queries import top_movies_per_segment, user_rating_profiles
from reelstats.sources.tables import read_tables
from reelstats.streaming.queries import (
    stream_genre_daily_stats,
    stream_rating_sessions,
)
from tests.datasets import SAMPLE_RAW_FILES, write_raw_files
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    make_ratings_df,
    records_moved,
    collect_rows,
    settings,
    get_shuffle_partitionings,
    write_data_folder,
)


def test_pair_similarity_does_not_shuffle_a_row_per_pair(spark):
    ratings = spark.range(900).selectExpr(
        "id % 3 AS user_id", "id DIV 3 AS movie_id", "4D rating"
    )
    with records_moved(spark) as metrics:
        pairs = movie_pair_similarity(ratings, min_common=1)
        assert (
            pairs.filter("common_raters = 3 AND round(cosine, 9) = 1").count()
            == 300 * 299 / 2
        )
    assert metrics["shuffled"] < 5 * 900


def make_dense_ratings(spark, num_users=5, num_movies=400):
    """Build a ratings DataFrame in which every user rates every movie."""
    return spark.range(num_users * num_movies, numPartitions=1).selectExpr(
        f"id % {num_users} AS user_id",
        f"id DIV {num_users} AS movie_id",
        "4 + id % 3 / 2 AS rating",
    )


def test_factor_vectors_are_not_shuffled_per_rating(spark):
    ratings = make_dense_ratings(spark, 50, 40).withColumnRenamed("rating", "value")
    with records_moved(spark) as metrics:
        assert Factorizer(True, 0.05, passes=3).fit(ratings).users.count() == 50
    assert metrics["shuffled"] < 1.5 * 2000


def test_user_vectors_are_shuffled_once_per_band_of_blocks(spark):
    users = spark.range(200).selectExpr("id AS user_id", "array(1D) AS vector")
    movies = spark.range(900).selectExpr("id AS movie_id", "array(2D) AS vector")
    seen = users.selectExpr("user_id", "0L AS movie_id")
    with records_moved(spark) as metrics:
        recommendations = find_top_unseen_movies(
            users, movies, seen, 1, 1, min_block_size=1
        ).collect()
    assert sorted(map(tuple, recommendations)) == [
        (user, 1, 2.0, 1) for user in range(200)
    ]
    assert metrics["shuffled"] < 40 * 200


def test_query_vectors_are_not_shuffled_to_look_up_cell_sizes(spark):
    vectors = spark.createDataFrame(
        enumerate(np.eye(4).tolist()), "id long, vector array<double>"
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert not any(
            "~" in keys
            for keys in get_shuffle_partitionings(find_nearest_neighbours(vectors, 1))
        )


def test_small_groups_skip_preaggregation_and_yield_same_normal_equations():
    counts = np.array([1, 9, 2, 1])
    observations = np.random.default_rng(0).normal(size=(counts.sum(), 9))
    solver = AlsSolver(implicit=False, regularization=0.1, common=np.zeros((8, 8)))
    packed = solver.fold(counts, observations)
    equations = solver.unfold(packed, len(counts))
    assert len(packed) < equations.size / 2
    for equation, group in zip(
        equations, np.split(observations, counts.cumsum()[:-1]), strict=True
    ):
        vectors, values = group[:, :-1], group[:, -1]
        expected = [
            *(vectors.T @ vectors)[np.tril_indices(8)],
            *values @ vectors,
            len(group),
        ]
        assert np.allclose(equation, expected)


def test_high_degree_users_are_assigned_to_the_correct_community(spark):
    edges = [
        (user, user % 2 * 10 + n) for user in range(12) for n in range(3 + user // 8)
    ]
    members = audience_communities(
        make_ratings_df(spark, edges), min_gain=0.9, max_links=3
    ).collect()
    assignments = {
        (m.member_id % 2 if m.kind == "user" else m.member_id // 10, m[3])
        for m in members
    }
    assert len(members) == 20
    assert len(assignments) == len({community for _, community in assignments}) == 2


@pytest.fixture
def small_tasks(awkward_dir, monkeypatch):
    """Lower BYTES_PER_TASK so the edge-case ratings need ten tasks, above the session default."""
    size = os.path.getsize(f"{awkward_dir}/ratings.parquet")
    monkeypatch.setattr(spread, "BYTES_PER_TASK", size // 10)


@pytest.mark.usefixtures("small_tasks")
def test_user_profile_parallelism_scales_with_input_size(spark, awkward_dir):
    with records_moved(spark) as metrics:
        profiles = user_rating_profiles(spark, awkward_dir)
        assert_matches_sql(
            profiles, awkward_dir, read_sql_definition(user_rating_profiles)
        )
    assert metrics["widest"] >= 10


def test_leniency_iterations_do_not_shuffle_a_row_per_edge(spark):
    with records_moved(spark) as metrics:
        assert (
            leniency_adjusted_means(make_dense_ratings(spark, 20, 100)).count() == 100
        )
    assert metrics["shuffled"] < 2.5 * 2000


def test_user_totals_are_aggregated_across_blocks(spark):
    def sum_by_user(block):
        return np.bincount(block.user, block.value)[:, None]

    def sum_by_movie(block):
        return np.bincount(block.movie, block.whole(sum_by_user(block))[block.user, 0])

    movies = spark.range(50).selectExpr("id AS movie_id", "0 AS unused")
    with PackedLinks(
        make_dense_ratings(spark, 2, 50), block_links=20, max_links=5
    ) as blocks:
        sums = blocks.movie_sums(
            sum_by_movie, movies, blocks.busy_totals(sum_by_user, movies)
        )
        assert sorted(collect_rows(sums)) == [(movie, [100.0]) for movie in range(50)]


@pytest.mark.usefixtures("small_tasks")
def test_recommendations_are_counted_and_ranked_after_one_shuffle(spark, awkward_dir):
    recommendations = also_liked_recommendations(spark, awkward_dir)
    assert len(get_shuffle_partitionings(recommendations)) == 1
    assert_matches_sql(
        recommendations, awkward_dir, read_sql_definition(also_liked_recommendations)
    )


@pytest.fixture
def circles_dir(tmp_path, monkeypatch):
    """Write eight disjoint clusters (five users, ten movies, one genre), sized for ten tasks."""
    ratings = [
        (user, user // 5 * 10 + n, 4.0, 0, 1) for user in range(40) for n in range(10)
    ]
    movies = [(n, n, "", f"Genre {n // 10}") for n in range(80)]
    data_dir = write_data_folder(tmp_path, {"ratings": ratings, "movies": movies})
    size = os.path.getsize(f"{data_dir}/ratings.parquet")
    monkeypatch.setattr(spread, "BYTES_PER_TASK", size // 10)
    monkeypatch.setattr(spread, "_scanned_bytes", lambda _: size)
    return data_dir


def test_lookalike_signature_parallelism_scales_with_input_size(spark, circles_dir):
    with records_moved(spark) as metrics:
        pairs = sorted(collect_rows(lookalike_raters(spark, circles_dir)))
    assert pairs == [
        (a, b, 10, 1.0) for a in range(40) for b in range(a + 1, a // 5 * 5 + 5)
    ]
    assert metrics["widest"] >= 10


def test_taste_cluster_parallelism_scales_with_input_size(spark, circles_dir):
    with records_moved(spark) as metrics:
        assignments = {
            (user // 5, *rest)
            for user, *rest in taste_clusters(spark, circles_dir).collect()
        }
    assert (
        len(assignments)
        == len(
            {cluster for _, movie_count, cluster in assignments if movie_count == 10}
        )
        == 8
    )
    assert metrics["widest"] >= 10


def test_genre_inference_scales_parallelism_and_includes_high_degree_users(
    spark, circles_dir
):
    tables = read_tables(spark, circles_dir, "ratings", "movies")
    with records_moved(spark) as metrics:
        inferred = sorted(collect_rows(infer_movie_genres(*tables, max_links=9)))
    assert inferred == [(n, True, f"Genre {n // 10}") for n in range(80)]
    assert metrics["widest"] >= 10


@pytest.mark.parametrize("patience", [1, 12])
def test_k_core_pruning_cascades_across_blocks_and_high_degree_users(spark, patience):
    biclique = [(user, movie) for user in (0, 1) for movie in (0, 1)]
    chain = [(user, movie) for user in range(2, 7) for movie in (user - 1, user)]
    core = dense_rating_core(make_ratings_df(spark, biclique + chain), 2, 8, patience)
    expected = [
        ("movie", 0, 2, 2),
        ("movie", 1, 2, 3),
        ("user", 0, 2, 2),
        ("user", 1, 2, 2),
    ]
    assert sorted(collect_rows(core)) == expected


def test_random_walk_iterations_do_not_shuffle_a_row_per_edge(spark):
    with records_moved(spark) as metrics:
        scores = [
            row.score
            for row in movie_walk_rank(make_dense_ratings(spark, 20, 100)).collect()
        ]
    assert scores == pytest.approx([1.0] * 100)
    assert metrics["shuffled"] < 2.5 * 2000


@pytest.fixture
def in_bounded_batches(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a check that a stream splits an oversized two-file backlog into two micro-batches."""
    ratings = pq.read_table(f"{awkward_dir}/ratings.parquet")
    backlog = tmp_path / "ratings.parquet"
    backlog.mkdir()
    pq.write_table(ratings[:500], backlog / "a.parquet")
    pq.write_table(ratings[500:], backlog / "b.parquet")
    pq.write_table(
        pq.read_table(f"{awkward_dir}/movies.parquet"), tmp_path / "movies.parquet"
    )
    num_tasks = min(8, spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(
        spread, "BYTES_PER_TASK", os.path.getsize(backlog / "a.parquet") // num_tasks
    )

    def check(query):
        result = query(spark, str(tmp_path), str(tmp_path / "job"))
        assert_matches_sql(result, awkward_dir, read_sql_definition(query))
        assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) == 2

    return check


def test_session_stream_processes_backlog_in_bounded_batches(in_bounded_batches):
    in_bounded_batches(stream_rating_sessions)


def test_suspicious_rater_parallelism_scales_with_input_size(spark, circles_dir):
    with records_moved(spark) as metrics:
        scores = suspicious_rater_scores(spark, circles_dir).collect()
    assert [(row.rating_count, round(row.score, 6)) for row in scores] == [(10, 0)] * 40
    assert metrics["widest"] >= 10


def test_only_users_with_equal_attributes_share_a_canonical_id(spark):
    rows = [
        (1, "F", None),
        (2, None, "F"),
        (3, "F", ""),
        (4, "F", None),
        (5, None, None),
    ]
    users = make_df(spark, rows, "user_id bigint, gender string, age_band string")
    assert dict(collect_rows(cold_start._get_canonical_ids(users))) == {
        1: 1,
        2: 2,
        3: 3,
        4: 1,
        5: 5,
    }


def test_genre_daily_stream_processes_backlog_in_bounded_batches(in_bounded_batches):
    in_bounded_batches(stream_genre_daily_stats)


def test_solver_memory_is_bounded_for_a_block_of_single_rating_users(spark):
    num_users = 150_000
    solver = AlsSolver(implicit=False, regularization=2.0, common=np.zeros((8, 8)))

    def solve(block):
        tracemalloc.start()
        vectors = solver.users(block)["vector"]
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        num_correct = np.isclose(vectors.combine_chunks().flatten(), 0.1).sum()
        return pa.table({"peak": [peak_bytes], "right": [num_correct]})

    edges = spark.range(num_users).selectExpr("id AS user_id", "0L AS movie_id")
    movies = spark.range(1).selectExpr(
        "id AS movie_id", "array_repeat(1D, 8) AS vector"
    )
    with PackedLinks(edges) as blocks:
        ((peak_bytes, num_correct),) = collect_rows(
            blocks.apply(solve, "peak long, right long", movies)
        )
    assert num_correct == 8 * num_users
    assert peak_bytes < 200 * num_users


def test_movie_factor_update_avoids_a_second_python_worker(spark):
    movies = spark.range(4).selectExpr(
        "id AS movie_id", "array_repeat(1D, 8) AS vector"
    )
    with PackedLinks(make_dense_ratings(spark, 2, 4)) as blocks:
        plan = get_executed_plan(Factorizer(False, 0.1)._better_movies(blocks, movies))
    assert "EvalPython" not in plan


def test_solver_shuffle_size_does_not_grow_with_block_count(spark):
    cores = spark.sparkContext.defaultParallelism
    ratings = make_dense_ratings(spark, 8 * cores, 500)
    equations = spark.range(500).selectExpr(
        "id AS movie_id", f"{8 * cores} AS diagonal", "sin(id) AS target"
    )

    def measure_shuffle_bytes(users_per_block):
        with pack_solver_links(ratings, users_per_block * 500) as blocks, records_moved(
            spark
        ) as metrics:
            solutions = solve_for_movies(blocks, equations, 0.5, 0.0, 1e-9).orderBy(
                "movie_id"
            )
        targets = np.sin(np.arange(500))
        scores = [row.solution * row.diagonal for row in solutions.collect()]
        assert scores == pytest.approx(targets + targets.mean())
        return metrics["bytes"]

    assert measure_shuffle_bytes(1) < 1.2 * measure_shuffle_bytes(8)


def test_band_aggregates_blocks_with_different_movies_and_shared_users(spark):
    def sum_by_user(block):
        return np.bincount(block.user, block.movies["size"].to_numpy()[block.movie])[
            :, None
        ]

    def sum_by_movie(block):
        return np.bincount(block.movie, block.whole(sum_by_user(block))[block.user, 0])

    movies = spark.range(50).selectExpr("id AS movie_id", "id AS size")
    with PackedLinks(
        make_dense_ratings(spark, 3, 50), 4, 5, 1, band_blocks=16
    ) as blocks:
        sums = blocks.movie_sums(
            sum_by_movie, movies, blocks.busy_totals(sum_by_user, movies)
        )
        assert sorted(collect_rows(sums)) == [
            (movie, [3.0 * sum(range(50))]) for movie in range(50)
        ]


def make_ratings_with_shuffle_baseline(spark, num_ratings=100_000):
    """Return ratings of 300 movies by 1,000 users and the size in bytes of one full shuffle."""
    ratings = spark.range(num_ratings, numPartitions=1).selectExpr(
        "pmod(xxhash64(id), 1000) AS user_id",
        "pmod(xxhash64(id, 1), 300) AS movie_id",
        "pmod(xxhash64(id, 2), 10) / 2 AS rating",
        "id * 50 AS ts",
        "1 AS shard",
    )
    with records_moved(spark) as metrics:
        ratings.repartition("user_id").write.format("noop").mode("append").save()
    return ratings, metrics["bytes"]


def test_version_analyses_cost_less_than_one_full_ratings_shuffle(spark, tmp_path):
    ratings, baseline_bytes = make_ratings_with_shuffle_baseline(spark)
    users = [(n, n, "FM"[n % 2], n % 70, n % 9, "") for n in range(1000)]
    movies = [(n, n, "", "Farce") for n in range(300)]
    tables = {"ratings": collect_rows(ratings), "users": users, "movies": movies}
    store = VersionedStore(spark, str(tmp_path / "store"))
    store.seed(write_data_folder(tmp_path, tables))
    with settings(spark, NO_BROADCAST_CONF), records_moved(spark) as metrics:
        write_analyses(store, 1, str(tmp_path / "out"))
    gender_stats = spark.read.parquet(
        str(tmp_path / "out" / "version_1" / "movie_gender_stats")
    )
    assert collect_rows(gender_stats.selectExpr("sum(f_count + m_count)")) == [
        (100_000,)
    ]
    assert metrics["bytes"] < baseline_bytes


def test_large_batch_merge_costs_less_than_one_full_history_shuffle(spark, tmp_path):
    ratings, baseline_bytes = make_ratings_with_shuffle_baseline(spark)
    lines = ratings.filter("ts % 200 = 0").selectExpr(
        "shard",
        "concat_ws(',', user_id, movie_id, rating, ts + ts % 400) AS line",
        "ts AS line_no",
    )
    history = RatingHistory(spark, str(tmp_path))
    history.seed(ratings)
    with settings(spark, NO_BROADCAST_CONF), records_moved(spark) as metrics:
        history.merge(lines)
    inserted = history.read().filter("line_no IS NOT NULL").select("line_no")
    assert sorted(collect_rows(inserted)) == [(n,) for n in range(200, 5_000_000, 400)]
    assert metrics["bytes"] < baseline_bytes


def test_bucketed_anti_join_matches_spark_left_anti_join(spark, monkeypatch):
    monkeypatch.setattr(parcels, "HELD_ROWS", 500)
    edge_case_keys = [
        (1, -0.0),
        (2, 0.0),
        (3, -0.0),
        (None, 1.0),
        (4, None),
        (2**62 + 1, 1.0),
    ]
    left_keys = (
        edge_case_keys + [(7, 1.0), (8, 1.0)] * 900 + [(n, 2.0) for n in range(300)]
    )
    left_df = make_df(
        spark,
        [(n, *key) for n, key in enumerate(left_keys)],
        "n int, a bigint, b double",
    )
    right_keys = [
        (1, 0.0),
        (2, -0.0),
        (None, 1.0),
        (4, None),
        (2**62, 1.0),
        *[(7, 1.0), (9, 1.0)] * 900,
    ]
    right_df = make_df(
        spark, right_keys + [(n, 2.0) for n in range(0, 300, 2)], "a bigint, b double"
    )
    for left, right in (
        (left_df, right_df),
        (left_df, right_df.limit(0)),
        (left_df.limit(0), right_df),
    ):
        expected = left.join(right, ["a", "b"], "left_anti").select(left_df.columns)
        assert_same_rows(
            parcels.anti_join(left, right, ["a", "b"]), collect_rows(expected)
        )


def test_shared_totals_match_standalone_analyses_with_many_buckets(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(parcels, "STREAMED_ROWS", 200)
    names = ("ratings", "users", "movies", "occupations")
    tables = dict(zip(names, read_tables(spark, awkward_dir, *names), strict=True))
    totals = AudienceTotals(tables["ratings"], tables["users"])
    for analysis, *inputs in ANALYSES.values():
        expected = analysis(*(tables.get(name) for name in inputs))
        actual = analysis(*(tables.get(name, totals) for name in inputs))
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, collect_rows(expected))


def test_two_versions_share_history_scans(spark, tmp_path):
    ratings = [(n % 500, n % 7, 4.0, n, 1) for n in range(20_000)]
    store = VersionedStore(spark, f"{tmp_path}/store")
    input_dir = write_raw_files(tmp_path / "in")
    store.seed(write_data_folder(tmp_path, {"ratings": ratings}))
    store.merge(input_dir)
    with records_moved(spark) as metrics:
        assert refresh(spark, f"{tmp_path}/store", input_dir, f"{tmp_path}/out") == [
            1,
            2,
        ]
    # Three scans: hot user detection, the join and the yearly aggregation.
    assert metrics["read"] < 3.1 * len(ratings)


@pytest.mark.parametrize("seed", ["awkward_dir", "empty_dir"])
def test_batched_refresh_isolates_ratings_and_users_by_version(
    spark, tmp_path, monkeypatch, request, seed
):
    monkeypatch.setattr(parcels, "STREAMED_ROWS", 200)
    monkeypatch.setattr("reelstats.jobs.refresh.VERSIONS_PER_PASS", 2)
    store = VersionedStore(spark, f"{tmp_path}/store")
    store.seed(request.getfixturevalue(seed))
    store.merge(write_raw_files(tmp_path / "first"))
    # The rating files are redelivered unchanged, so versions 2 and 3 share a history commit.
    updated_dir = write_raw_files(
        tmp_path / "second", SAMPLE_RAW_FILES | {"users.txt": ["1,M,60,2,"]}
    )
    assert refresh(spark, f"{tmp_path}/store", updated_dir, f"{tmp_path}/out") == [
        1,
        2,
        3,
    ]
    for version in store.versions():
        tables = store.tables(version)
        for name, (analysis, *inputs) in ANALYSES.items():
            expected = analysis(*map(tables.get, inputs))
            actual = spark.read.parquet(f"{tmp_path}/out/version_{version}/{name}")
            assert actual.dtypes == expected.dtypes
            assert_same_rows(actual, collect_rows(expected))


def test_bucket_count_scales_with_streamed_table_without_a_scan(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(parcels, "STREAMED_ROWS", 200)
    (ratings,) = read_tables(spark, awkward_dir, "ratings")
    with records_moved(spark) as metrics:
        assert parcels.estimate_bucket_count(make_df(spark, [], "users"), ratings) > 2
    assert metrics["read"] == 0


@pytest.mark.parametrize(("flood", "scans"), [(0, 1), (10_000, 2)])
def test_only_a_hot_key_triggers_a_second_scan(
    spark, tmp_path, monkeypatch, flood, scans
):
    monkeypatch.setattr(parcels, "HELD_ROWS", 20_000)
    keys = spark.range(20_000, numPartitions=16).selectExpr(
        f"if(id < {flood}, 0, id) AS key"
    )
    keys.write.parquet(path := str(tmp_path / "keys"))
    facts, lookup = parcels.with_buckets(keys, spark.read.parquet(path), ["key"], 8)
    assert (
        max(size for _, size in facts.groupBy("bucket").count().collect()) < 20_000 / 6
    )
    with records_moved(spark) as metrics:
        lookup.write.format("noop").mode("append").save()
    assert metrics["read"] == scans * 20_000


def test_top_movies_join_parallelism_scales_with_input_size(
    spark, awkward_dir, monkeypatch
):
    num_tasks = spark.sparkContext.defaultParallelism + 9
    size = os.path.getsize(f"{awkward_dir}/ratings.parquet")
    monkeypatch.setattr(spread, "BYTES_PER_TASK", size // num_tasks)
    with settings(spark, NO_BROADCAST_CONF), records_moved(spark) as metrics:
        top_movies = top_movies_per_segment(spark, awkward_dir)
        assert (
            sum(
                "~" in keys and "user_id" in keys
                for keys in get_shuffle_partitionings(top_movies)
            )
            == 2
        )
        assert_matches_sql(
            top_movies, awkward_dir, read_sql_definition(top_movies_per_segment)
        )
    assert metrics["widest"] >= num_tasks


def compute_unknown_user_stats(spark, movie_id_expr):
    """Compute segment stats for 40,000 ratings in eight partitions, all from unknown users."""
    ratings = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS user_id", f"{movie_id_expr} AS movie_id", "sin(id) AS rating"
    )
    return movie_segment_stats(
        ratings, make_df(spark, [], "users"), make_df(spark, [], "occupations")
    )


def test_segment_aggregation_is_partitioned_by_movie(spark):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), records_moved(spark) as metrics:
        stats = compute_unknown_user_stats(spark, "id % 5000").collect()
    assert [(row.segment, row.rating_count) for row in stats] == [
        ("Unknown", 8)
    ] * 15_000
    # Each rating and group is shuffled once; eight tasks each emitting all groups would be 120,000.
    assert metrics["shuffled"] < 1.1 * (40_000 + 15_000)


def test_segment_aggregation_splits_a_hot_movie_across_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        stats = compute_unknown_user_stats(spark, "if(id % 2 = 0, 0, id % 100)")
        assert [row.rating_count for row in stats.collect() if row.movie_id == 0] == [
            20_000
        ] * 3
    assert "skewed" in get_executed_plan(stats)
