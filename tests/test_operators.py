"""Test the distributed operators against brute force, with settings that force many small blocks."""

import math
import random
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.operators.as_of import as_of_lookup
from reelstats.operators.lookups import (
    get_latest_per_key,
    lookup,
    lookup_or_default,
    salted_lookup,
)
from reelstats.operators.matches import find_top_unseen_movies
from reelstats.operators.nearest import find_nearest_neighbours
from reelstats.operators.ordering import (
    top_per_group,
    with_rank,
    with_running_aggregates,
)
from reelstats.operators.overlaps import overlaps
from reelstats.operators.unseen import find_first_unseen
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    records_moved,
    collect_rows,
    settings,
)

MEMBERSHIPS_SCHEMA = "group bigint, member bigint, weight double"


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so small test partitions are not merged into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_get_latest_per_key_keeps_entire_latest_row(spark):
    rows = [(9, 1, None), (2, 1, "old"), (3, 2, "only"), (4, None, "no key")]
    df = make_df(spark, rows, "line_no bigint, id bigint, name string")
    assert_same_rows(get_latest_per_key(df, "id"), [(1, 9, None), (2, 3, "only")])


@pytest.mark.parametrize("broadcast_up_to", ["10m", "-1"])
def test_lookup_returns_default_for_null_and_unmatched_keys(spark, broadcast_up_to):
    facts = make_df(spark, [(1,), (1,), (2,), (3,), (None,), (-(2**63),)], "id bigint")
    lookup_df = make_df(
        spark,
        [(1, "a"), (2, None), (None, "n"), (-(2**63), "z")],
        "id bigint, s string",
    )
    default_rows = [(2, "Unknown"), (3, "Unknown"), (None, "Unknown")]
    expected = [(1, "a"), (1, "a"), (-(2**63), "z"), *default_rows]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}):
        assert_same_rows(lookup_or_default(facts, lookup_df, "id"), expected)


@pytest.mark.parametrize(("hot_key", "matched"), [("7", 60_000), ("null", 30_000)])
def test_salting_spreads_hot_key_across_partitions_without_aqe(spark, hot_key, matched):
    ids = spark.range(60_000, numPartitions=64)
    facts = ids.selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS key")
    lookup_df = spark.range(60_000).selectExpr("int(id) AS key", "id AS value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined = salted_lookup(facts, lookup_df, "key", "left")
        partition_sizes = [
            row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert joined.filter("key = value").count() == matched
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) <= 60_000 / 4


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_applies_between_two_aggregations_on_join_key(spark, key_type):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        f"{key_type}(if(id % 3 = 0, 7, id % 1000)) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(2000).selectExpr(
        f"{key_type}(id % 1000) AS key", "id AS line_no"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        joined = lookup(facts, get_latest_per_key(lookup_df, "key"), "key", "left")
        result = joined.groupBy("key").agg(F.count("line_no"), F.max("payload"))
        assert sum(row[1] for row in result.collect()) == 60_000
    assert "skew=true" in get_executed_plan(result)


def test_group_limits_apply_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS parity", "id")
    result = top_per_group(df, ["parity"], [F.desc("id")], 2)
    assert_same_rows(result, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(result)


@pytest.mark.usefixtures("many_blocks")
@pytest.mark.parametrize("size", [0, 1, 3, 500])
def test_ranks_are_consecutive_across_partitions(spark, size):
    rows = [(key, key * 7 % 10) for key in range(size)]
    ranked = with_rank(
        make_df(spark, rows, "id bigint, score bigint"), [F.desc("score"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert_same_rows(
        ranked, [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    )


@pytest.mark.usefixtures("many_blocks")
@pytest.mark.parametrize("group", [[], ["series"]])
def test_running_aggregates_accumulate_across_partitions(spark, group):
    rng = random.Random(1)
    names = ["hot"] * 12 + ["a", "z", None]
    rows = [(rng.choice(names), step, rng.randint(-50, 50)) for step in range(400)]
    rows_by_series = defaultdict(list)
    for row in rows:
        rows_by_series[row[0] if group else None].append(row)
    expected = []
    for series_rows in rows_by_series.values():
        values = [row[2] for row in series_rows]
        running = zip(
            series_rows, accumulate(values), accumulate(values, max), strict=True
        )
        expected += [(*row, total, peak) for row, total, peak in running]

    aggregates = {"total": (F.sum, F.col("value")), "peak": (F.max, F.col("value"))}
    df = make_df(spark, rows, "series string, step bigint, value bigint")
    assert_same_rows(with_running_aggregates(df, ["step"], aggregates, group), expected)


def test_find_first_unseen_scans_past_long_runs_of_seen_movies(spark):
    rng = random.Random(2)
    rankings = {"long": rng.sample(range(100), 60), "short": [5, 3]}
    histories = {
        0: [],
        1: rankings["long"],
        2: rankings["long"][:58] * 2,
        3: rankings["long"][1:40] + [None, 999],
        **{user: rng.sample(range(100), 85) for user in range(4, 30)},
    }
    user_lists = [(user, name) for user in histories for name in (*rankings, "missing")]
    entries = [
        (name, movie, n) for name in rankings for n, movie in enumerate(rankings[name])
    ]
    seen = [(user, movie) for user, movies in histories.items() for movie in movies]
    expected = [
        (user, name, movie, rank)
        for user, name in user_lists
        for rank, movie in enumerate(
            [movie for movie in rankings.get(name, []) if movie not in histories[user]][
                :3
            ],
            start=1,
        )
    ]
    result = find_first_unseen(
        make_df(spark, user_lists, "user_id bigint, list string"),
        make_df(spark, entries, "list string, movie_id bigint, standing int"),
        make_df(spark, seen, "user_id bigint, movie_id bigint"),
        list_key=["list"],
        order=["standing"],
        count=3,
    )
    assert_same_rows(result.select("user_id", "list", "movie_id", "rank_no"), expected)


@pytest.mark.parametrize(
    ("min_shared", "tile_work"), [(1, 10**6), (2, 50), (5, 50), (5, 10**6)]
)
def test_overlaps_are_exact_with_skewed_groups_and_members(
    spark, min_shared, tile_work
):
    rng = random.Random(3)
    groups = {
        group: {0, *rng.sample(range(1, 30), rng.randint(0, 7))} for group in range(60)
    }
    groups |= {-1: set(range(32)), 2**63 - 1: set(range(0, 40, 2))}
    weights = defaultdict(dict)
    for group, members in groups.items():
        for member in members:
            weights[member][group] = rng.choice([-1.0, 0.0, 0.5, 4.0])
    expected = []
    for a, b in combinations(
        sorted(weights, key=lambda member: (len(weights[member]), member)), 2
    ):
        shared = weights[a].keys() & weights[b].keys()
        if len(shared) >= min_shared:
            dot_product = sum(weights[a][group] * weights[b][group] for group in shared)
            norms = [math.hypot(*weights[member].values()) for member in (a, b)]
            expected.append(
                (
                    a,
                    b,
                    len(shared),
                    dot_product,
                    len(weights[a]),
                    len(weights[b]),
                    *norms,
                )
            )

    rows = [
        (group, member, w) for member in weights for group, w in weights[member].items()
    ]
    result = overlaps(make_df(spark, rows, MEMBERSHIPS_SCHEMA), min_shared, tile_work)
    columns = "member_a member_b shared product size_a size_b norm_a norm_b".split()
    assert_same_rows(result.select(columns), expected)


def test_overlaps_avoid_pair_explosion_for_single_large_group(spark):
    large_group = spark.range(300_000).selectExpr(
        "0L AS group", "id AS member", "1D AS weight"
    )
    memberships = large_group.unionByName(
        make_df(spark, [(1, 5, 1.0), (1, 9, 1.0)], MEMBERSHIPS_SCHEMA)
    )
    result = overlaps(memberships, min_shared=2)
    assert collect_rows(result.select("member_a", "member_b", "shared")) == [(5, 9, 2)]


@pytest.mark.parametrize(
    ("size", "block_size"), [(1, 2048), (3, 2048), (2000, 2048), (600, 16)]
)
def test_nearest_neighbours_are_exact_with_duplicate_vectors(spark, size, block_size):
    points = np.random.default_rng(4).normal(size=(size, 8))
    points[: size // 3] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[-1] = 0
    cosines = points @ points.T - 9 * np.eye(size)
    top_cosines = -np.sort(-cosines)[:, : min(5, size - 1)]

    vectors = spark.createDataFrame(
        enumerate(points.tolist()), "id long, vector array<double>"
    )
    neighbours = find_nearest_neighbours(
        vectors, count=5, block_size=block_size
    ).collect()
    assert (
        len({(row.id, row.neighbour) for row in neighbours})
        == len(neighbours)
        == top_cosines.size
    )
    for row in neighbours:
        assert row.cosine == pytest.approx(cosines[row.id, row.neighbour])
        assert row.cosine == pytest.approx(top_cosines[row.id, row.rank_no - 1])


def test_overlaps_shuffle_only_top_pairs_per_member_for_identical_groups(spark):
    memberships = make_df(
        spark, [(n % 2, n // 2, 1.0) for n in range(2000)], MEMBERSHIPS_SCHEMA
    )
    with records_moved(spark) as metrics:
        result = overlaps(memberships, 2, tile_work=200_000, closest=3)
        pairs = set(collect_rows(result.select("member_a", "member_b")))
    assert pairs >= {(a, b) for a in range(3) for b in range(a + 1, 1000)}
    assert metrics["shuffled"] < 50 * 1000


@pytest.mark.parametrize("min_block_size", [3, 1000])
def test_top_unseen_movies_match_brute_force(spark, min_block_size):
    rng = np.random.default_rng(5)
    user_factors, movie_factors = rng.normal(size=(60, 4)), rng.normal(size=(400, 4))
    movie_factors *= rng.gamma(1, size=(400, 1))
    user_factors[0] = movie_factors[:50] = 0
    is_seen = rng.random((60, 400)) < np.linspace(0, 1, 60)[:, None] ** 0.1
    scores = np.where(is_seen, -np.inf, user_factors @ movie_factors.T)
    expected = [
        (user, movie, float(scores[user, movie]), rank_no)
        for user, top_movies in enumerate(
            np.argsort(-scores, kind="stable")[:, :5].tolist()
        )
        for rank_no, movie in enumerate(top_movies, start=1)
        if not is_seen[user, movie]
    ]
    factor_dfs = (
        spark.createDataFrame(
            enumerate(vectors.tolist()), f"{key} long, vector array<double>"
        )
        for key, vectors in (("user_id", user_factors), ("movie_id", movie_factors))
    )
    seen = make_df(
        spark, np.argwhere(is_seen).tolist(), "user_id bigint, movie_id bigint"
    )
    assert_same_rows(
        find_top_unseen_movies(*factor_dfs, seen, 4, 5, min_block_size), expected
    )


@pytest.mark.parametrize("max_short_history", [0, 2, 100])
def test_as_of_lookup_returns_version_valid_at_event_time(spark, max_short_history):
    versions = [(1, 1, 10, "a"), (4, 1, 20, None), (3, 1, 20, "b"), (5, 1, None, "c")]
    versions += [(2, 2, 5, "d")]
    expected = [(1, 9, None), (1, 10, "a"), (1, 19, "a"), (1, 19, "a"), (1, 20, None)]
    expected += [(1, None, None), (2, 99, "d"), (3, 99, None), (None, 99, None)]
    result = as_of_lookup(
        make_df(spark, [row[:2] for row in expected], "id bigint, ts bigint"),
        make_df(
            spark, versions, "line_no bigint, id bigint, valid_from bigint, name string"
        ),
        "id",
        max_short_history,
    )
    assert_same_rows(result, expected)
