"""Test the on-disk output of load, merge and mart jobs, including reruns and interruptions."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from reelstats.jobs import erasure, loads, marts
from reelstats.jobs.merges import (
    MovieCatalogue,
    MovieTotals,
    RatingHistory,
    UserHistory,
)
from reelstats.jobs.refresh import VersionedStore, read_analyses, refresh
from reelstats.plans import core
from reelstats.sources.tables import read_table
from tests.datasets import SAMPLE_RAW_FILES, write_raw_files
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    make_ratings_df,
    records_moved,
    collect_rows,
    write_data_folder,
)


def make_lines_df(spark, *lines, shard=None):
    """Build a DataFrame of numbered raw lines, using the rating schema if ``shard`` is set.

    Malformed lines in these tests are synthetic.
    """
    if shard is None:
        return make_df(spark, enumerate(lines, start=1), "movie_lines")
    return make_df(
        spark,
        [(n, shard, line) for n, line in enumerate(lines, start=1)],
        "rating_lines",
    )


@pytest.mark.parametrize(
    ("load", "source"),
    [(loads.load_ratings, "rating_lines"), (loads.load_movies, "movie_lines")],
)
def test_every_line_is_loaded_or_quarantined(
    spark, awkward_dir, tmp_path, load, source
):
    lines = read_table(spark, awkward_dir, source)
    loaded = lines.join(load(lines, str(tmp_path)).select("line_no"), "line_no")
    quarantined = spark.read.parquet(str(tmp_path / "quarantine" / source)).select(
        lines.columns
    )
    assert not quarantined.isEmpty()
    assert_same_rows(loaded.unionByName(quarantined), collect_rows(lines))


def test_rerun_overwrites_table_and_quarantine(spark, tmp_path):
    loads.load_movies(make_lines_df(spark, "1,Old,Farce", "broken"), str(tmp_path))
    loads.load_movies(make_lines_df(spark, "2,New,Heist|"), str(tmp_path))
    catalogue = spark.read.parquet(str(tmp_path / "movies.parquet"))
    assert collect_rows(catalogue) == [(1, 2, "New", "Heist|", ["Heist", ""], 2, True)]
    assert spark.read.parquet(str(tmp_path / "quarantine" / "movie_lines")).isEmpty()


def test_load_users_quarantines_malformed_lines_from_both_inputs(spark, tmp_path):
    user_lines = make_lines_df(spark, "1,F,30,7,00501", "1,M,old,7,00501")
    loaded = loads.load_users(
        user_lines, make_lines_df(spark, "7,Baker", "7,Cook, head"), str(tmp_path)
    )
    assert collect_rows(loaded) == [(1, 1, "F", 30, "25-34", 7, "Baker", "00501")]
    assert collect_rows(read_table(spark, str(tmp_path), "occupations")) == [
        (1, 7, "Baker")
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine"), recursiveFileLookup=True),
        [
            ("user_lines", 2, "1,M,old,7,00501", 5, "bad_number", "age"),
            ("occupation_lines", 2, "7,Cook, head", 3, "too_many_fields", None),
        ],
    )


def test_catalogue_upserts_batches_and_skips_replayed_batch(spark, tmp_path):
    store = MovieCatalogue(spark, str(tmp_path))
    store.seed(
        make_df(
            spark, [(1, 1, "A", None), (2, 2, "B", "x"), (3, 3, "C", "x")], "movies"
        )
    )
    first_batch = make_lines_df(spark, "1,A,", "2,B,y", "4,D,x", "broken")
    assert store.merge(first_batch)
    assert store.merge(make_lines_df(spark, "2,B,z"))
    store.seed(make_df(spark, [(1, 9, "too late", "x")], "movies"))
    assert not store.merge(first_batch.repartition(3))

    assert_same_rows(
        store.read(),
        [
            (1, "A", "", "unchanged"),
            (2, "B", "z", "updated"),
            (3, "C", "x", "kept"),
            (4, "D", "x", "inserted"),
        ],
    )
    quarantined = spark.read.parquet(str(tmp_path / "quarantine" / store.applied()[-1]))
    assert collect_rows(quarantined.select("line_no", "line")) == [(4, "broken")]


def test_user_history_adds_version_only_on_change(spark, tmp_path):
    store = UserHistory(spark, str(tmp_path))
    store.seed(
        make_df(spark, [(1, 1, None, 30, 7, None), (2, 2, "M", None, 7, "1")], "users")
    )
    store.merge(make_lines_df(spark, "1,,30,7,", "2,M,40,7,1"))
    store.merge(make_lines_df(spark, "1,,30,7,", "2,M,41,7,1"))
    assert_same_rows(
        store.read().select("user_id", "version_no", "age", "is_current"),
        [(1, 1, 30, True), (2, 1, None, False), (2, 2, 40, False), (2, 3, 41, True)],
    )


def test_rating_history_deduplicates_across_batches(spark, tmp_path):
    store = RatingHistory(spark, str(tmp_path))
    store.seed(
        make_ratings_df(spark, [(1, 1, 4.0, 10), (2, 1, 0.0, 10), (3, 1, 4.0, None)])
    )
    store.merge(
        make_lines_df(spark, "1,1,4,010", "2,1,-0,10", "3,1,4,10", "3,1,4,10", shard=2)
    )
    store.merge(make_lines_df(spark, "3,1,4.0,10", "4,1,4.0,10", shard=1))
    assert_same_rows(
        store.read().select("user_id", "line_no"),
        [(1, None), (2, None), (3, None), (3, 3), (3, 4), (4, 2)],
    )


def test_movie_totals_do_not_rescan_batch_for_each_shard(spark, tmp_path):
    # Every thousandth line is deliberately malformed; all of them fall in the first shard.
    line_expr = "if(id % 1000 = 0, 'faulty', concat_ws(',', id, id % 2, 4, 0)) AS line"
    lines = spark.range(10_000).selectExpr(
        "id AS line_no", "int(id % 5) AS shard", line_expr
    )
    store = MovieTotals(spark, str(tmp_path))
    store.seed(make_ratings_df(spark, [(1, 1, 4.0)]))
    with records_moved(spark) as metrics:
        assert store.merge(lines)
    assert metrics["read"] < 3.1 * 10_000
    assert_same_rows(store.read(), [(0, 0, 4990, 4990, 4.0), (1, 1, 5000, 5001, 4.0)])
    quarantines = [
        pq.read_table(tmp_path / "quarantine" / name) for name in store.applied()
    ]
    assert [table["shard"].to_pylist() for table in quarantines] == [[]] * 4 + [
        [0] * 10
    ]


def test_enriched_ratings_are_partitioned_by_year_and_fully_overwritten(
    spark, tmp_path
):
    lookups = [
        make_df(spark, [], table) for table in ("movies", "users", "occupations")
    ]
    for timestamps in ([0, 10**9], [0, None]):
        ratings = make_ratings_df(spark, [(1, 1, 4.0, ts) for ts in timestamps])
        enriched = marts.write_enriched_ratings(ratings, *lookups, str(tmp_path))

    assert_same_rows(enriched.select("rating_year"), [(1970,), (None,)])
    plan = get_executed_plan(enriched.filter("rating_year = 1970"))
    assert "PartitionFilters: [isnotnull(rating_year" in plan


def test_stores_support_current_and_point_in_time_analysis(spark, tmp_path):
    movies = MovieCatalogue(spark, f"{tmp_path}/m")
    users = UserHistory(spark, f"{tmp_path}/u")
    movies.seed(make_df(spark, [(1, 1, "Seeded", "")], "movies"))
    users.seed(make_df(spark, [], "users"))

    def run_analysis(as_of=None):
        tables = (
            make_ratings_df(spark, [(7, 1)]),
            users.stored(as_of),
            movies.stored(as_of),
        )
        return collect_rows(
            core.movie_gender_stats(*tables).select("title", "f_count", "m_count")
        )

    results = []
    for title, gender in (("First", "F"), ("Second", "M")):
        movies.merge(make_lines_df(spark, f"1,{title},"))
        users.merge(make_lines_df(spark, f"7,{gender},30,1,"))
        results.append(run_analysis())
    assert results == [[("First", 1, 0)], [("Second", 0, 1)]]
    assert [run_analysis(as_of) for as_of in range(3)] == [[("Seeded", 0, 0)], *results]


@pytest.mark.parametrize("writes_before_stop", [2, 4])
def test_interrupted_erasure_completes_on_retry(
    spark, tmp_path, monkeypatch, writes_before_stop
):
    store = erasure.ErasableStore(spark, str(tmp_path))
    users = [(n, user, "F", 30, 1, "") for n, user in enumerate([1, 2, 2, None])]
    ratings = [
        (1, 1, 4.0),
        (2, 1, 1e300),
        (2, 2, 3.0),
        (2, 3, None),
        (9, 1, 2.0),
        (None, 1, 3.0),
    ]
    store.seed(make_df(spark, users, "users"), make_ratings_df(spark, ratings))
    user_snapshot = make_lines_df(spark, "1,broken")
    write_table = erasure.write_table
    write_counter = count()

    def write_or_interrupt(*args):
        if next(write_counter) == writes_before_stop:
            raise InterruptedError
        return write_table(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "write_table", write_or_interrupt)
        store.erase_departed(user_snapshot)
    assert (store.read("users").count(), store.read("ratings").count()) in [
        (4, 6),
        (2, 3),
    ]

    store.erase_departed(user_snapshot)
    assert store.erase_departed(user_snapshot) == 0
    assert_same_rows(store.movie_figures(), [(1, 1, 3, 3.0), (2, 1, 0, None)])
    rows_per_file = (
        pq.read_table(path).to_pylist() for path in tmp_path.rglob("*.parquet")
    )
    assert {row.get("user_id") for rows in rows_per_file for row in rows} == {
        1,
        9,
        None,
    }


def test_refresh_publishes_batch_atomically(spark, tmp_path, monkeypatch):
    seed_tables = {"ratings": [(1, 1, 1.0, 0, 1)], "movies": [(1, 1, "Old", "Farce")]}
    data_dir = write_data_folder(tmp_path, seed_tables)
    batch_dir = write_raw_files(tmp_path / "in")
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "out")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UserHistory, "_changes", interrupt)
        refresh(spark, store_dir, batch_dir, output_dir, data_dir)
    store = VersionedStore(spark, store_dir)
    assert list(store.versions()) == [1] and store.tables(1)["ratings"].count() == 1
    with pytest.raises(FileExistsError, match="finish it first"):
        store.merge(
            write_raw_files(tmp_path / "other", SAMPLE_RAW_FILES | {"movies.txt": []})
        )

    for _ in range(2):
        assert refresh(spark, store_dir, batch_dir, output_dir, data_dir) == [1, 2]
    analyses = read_analyses(spark, output_dir, [1, 2]).filter(
        "label IN ('Farce', 'all')"
    )
    assert_same_rows(
        analyses.filter("nvl(movie_id, 1) = 1").select(
            "version_no", "label", "rating_count"
        ),
        [(1, "Farce", 1), (1, "all", 1), (2, "all", 6)],
    )
