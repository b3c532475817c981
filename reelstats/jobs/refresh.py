"""Merge complete deliveries as numbered versions, and run the analyses on any version.

Each of the four tables is a separate store. A version is a marker file that references one commit
per table and is written only after all four merges succeed. Readers therefore never see a partially
merged delivery, and published versions are immutable.
"""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.attributes import AGE_BANDS, GENDERS
from reelstats.jobs.merges import (
    MovieCatalogue,
    OccupationList,
    RatingHistory,
    UserHistory,
    compute_delivery_id,
)
from reelstats.plans import core
from reelstats.plans.audience_totals import AudienceTotals
from reelstats.runtime import files
from reelstats.runtime.scratch import COMPACT_WRITE_OPTIONS, frees_scratch, materialize
from reelstats.runtime.session import run_concurrently
from reelstats.sources.delivery import FORMATS, require_files
from reelstats.sources.outputs import write_table
from reelstats.sources.tables import read_table
from reelstats.sources.text import read_lines

# The six analyses and their input tables. "shared" is the version's `AudienceTotals`.
ANALYSES = {
    "movie_stats": (core.movie_stats, "ratings", "movies", "shared"),
    "genre_stats": (core.genre_stats, "ratings", "movies", "shared"),
    "movie_gender_stats": (
        core.movie_gender_stats,
        "ratings",
        "users",
        "movies",
        "shared",
    ),
    "movie_age_stats": (core.movie_age_stats, "ratings", "users", "movies", "shared"),
    "occupation_stats": (
        core.occupation_stats,
        "ratings",
        "users",
        "occupations",
        "shared",
    ),
    "yearly_stats": (core.yearly_stats, "ratings", "shared"),
}
# Maximum number of versions that share scans of the ratings. Their totals are in one scratch
# table that each version reads, so a long backlog is processed in batches.
VERSIONS_PER_PASS = 4

log = logging.getLogger(__name__)


class VersionedStore:
    """Stores ratings, movies, users and occupations, versioned from 1. Single writer only."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._published = files.join_path(folder, "versions")
        self._begun = files.join_path(folder, "begun")
        self._stores = {
            store_cls.line_format.table: store_cls(
                spark, files.join_path(folder, store_cls.line_format.table)
            )
            for store_cls in (
                RatingHistory,
                MovieCatalogue,
                UserHistory,
                OccupationList,
            )
        }

    def versions(self) -> dict[int, list[int]]:
        """Return the per-table commit numbers of each published version, oldest first."""
        names = files.list_names(self.spark, self._published)
        markers = sorted([int(number) for number in name.split("-")] for name in names)
        return {version: commits for version, *commits in markers}

    def tables(self, version: int) -> dict[str, DataFrame]:
        """Return the four tables as of ``version``, with the data folder schemas."""
        commits = zip(self._stores.items(), self.versions()[version], strict=True)
        return {table: store.stored(as_of=commit) for (table, store), commit in commits}

    def totals(self, versions: Sequence[int]) -> dict[int, AudienceTotals]:
        """Compute the totals for each of ``versions``, which must be ordered oldest first.

        Ratings are append-only, so the latest version's ratings also cover the older versions.
        """
        published = self.versions()
        history = self._stores["ratings"].table
        commits = [
            published[version][list(self._stores).index("ratings")]
            for version in versions
        ]
        version_indexes = (
            F.when(F.col("commit") <= commit, i) for i, commit in enumerate(commits)
        )
        totals = AudienceTotals(
            history.read_with_commits(before=commits[-1] + 1),
            *(self.tables(version)["users"] for version in versions),
            since=F.coalesce(*version_indexes),
        )
        return {version: totals.of_version(i) for i, version in enumerate(versions)}

    def seed(self, data_dir: str) -> None:
        """Write a data folder's tables as version 1. No-op if that version already exists."""

        def seed_table(table: str) -> None:
            self._stores[table].seed(read_table(self.spark, data_dir, table))

        if not self.versions():
            run_concurrently(self.spark, seed_table, self._stores)
            self._publish(1)

    @frees_scratch
    def merge(self, delivery_dir: str) -> int:
        """Merge a delivery's five files as the next version, and return the latest version.

        An already merged delivery creates no new version. An interrupted merge must be completed
        before another starts, or the next version would contain a partial delivery.
        """
        if not (version := max(self.versions(), default=0)):
            raise FileNotFoundError("the store must be seeded from a data folder first")
        require_files(self.spark, delivery_dir, FORMATS)

        def read_input(table: str) -> tuple[str, DataFrame, str]:
            paths = self._stores[table].line_format.paths(delivery_dir)
            lines = read_lines(self.spark, paths, options=COMPACT_WRITE_OPTIONS)
            return table, lines, compute_delivery_id(lines)

        inputs = run_concurrently(self.spark, read_input, self._stores)
        digest = hashlib.sha256(
            " ".join(input_id for *_, input_id in inputs).encode()
        ).hexdigest()
        started_merges = dict(
            name.split("-") for name in files.list_names(self.spark, self._begun)
        )
        if int(started_merges.get(digest, version + 1)) <= version:
            return version
        if digest not in started_merges and str(version + 1) in started_merges.values():
            raise FileExistsError("another delivery is partly merged; finish it first")
        files.touch(self.spark, files.join_path(self._begun, f"{digest}-{version + 1}"))
        run_concurrently(
            self.spark, lambda item: self._stores[item[0]].merge(*item[1:]), inputs
        )
        self._publish(version + 1)
        return version + 1

    def _publish(self, version: int) -> None:
        commits = (store.table.next_number() - 1 for store in self._stores.values())
        marker = "-".join(map(str, (version, *commits)))
        files.touch(self.spark, files.join_path(self._published, marker))
        log.info("published version %d", version)


def refresh(
    spark: SparkSession,
    store_dir: str,
    delivery_dir: str,
    output_dir: str,
    data_dir: str | None = None,
) -> list[int]:
    """Merge a delivery, backfill any missing analyses, and return all version numbers.

    A new store is seeded from the tables in ``data_dir``. The analyses of version n are written as
    tables in ``<output_dir>/version_<n>``.
    """
    store = VersionedStore(spark, store_dir)
    if data_dir:
        store.seed(data_dir)
    store.merge(delivery_dir)

    @frees_scratch
    def process_batch(versions: Sequence[int]) -> None:
        for version, shared in store.totals(versions).items():
            write_analyses(store, version, output_dir, shared)

    pending = [
        v
        for v in store.versions()
        if not files.exists(spark, _get_marker_path(output_dir, v))
    ]
    for start in range(0, len(pending), VERSIONS_PER_PASS):
        process_batch(pending[start : start + VERSIONS_PER_PASS])
    return list(store.versions())


@frees_scratch
def write_analyses(
    store: VersionedStore,
    version: int,
    output_dir: str,
    shared: core.SharedTotals = None,
) -> None:
    """Write the six analyses for a version, unless its completion marker already exists.

    ``shared`` optionally supplies the version's precomputed `VersionedStore.totals`.
    """
    version_dir = files.join_path(output_dir, f"version_{version}")
    if files.exists(store.spark, marker_path := _get_marker_path(output_dir, version)):
        return
    tables = store.tables(version)
    # Materialize the catalogue so the four analyses that read it don't each merge its commits.
    tables["movies"] = materialize(
        tables["movies"], "catalogue", options=COMPACT_WRITE_OPTIONS
    )
    tables["shared"] = shared or store.totals([version])[version]

    def write_analysis(name: str) -> None:
        analysis, *inputs = ANALYSES[name]
        write_table(analysis(*(tables[table] for table in inputs)), version_dir, name)

    run_concurrently(store.spark, write_analysis, ANALYSES)
    files.touch(store.spark, marker_path)


def read_analyses(
    spark: SparkSession, output_dir: str, versions: list[int]
) -> DataFrame:
    """Union the written analyses in long format, one row per group or pivot cell with ratings."""
    null_movie_id = F.lit(None).cast("bigint")
    cells = {
        "movie_stats": [_build_cell_struct(F.col("movie_id"), F.lit("all"))],
        "genre_stats": [_build_cell_struct(null_movie_id, F.col("genre"))],
        "movie_gender_stats": _build_movie_cells(GENDERS),
        "movie_age_stats": _build_movie_cells(AGE_BANDS),
        "occupation_stats": [_build_cell_struct(null_movie_id, F.col("occupation"))],
        "yearly_stats": [
            _build_cell_struct(null_movie_id, F.col("rating_year").cast("string"))
        ],
    }
    tables = (
        spark.read.parquet(
            files.join_path(output_dir, f"version_{version}", name)
        ).select(
            F.lit(version).alias("version_no"),
            F.lit(name).alias("analysis"),
            F.inline(F.array(cell_structs)),
        )
        for version in versions
        for name, cell_structs in cells.items()
    )
    return reduce(DataFrame.union, tables).filter("rating_count > 0")


def _get_marker_path(output_dir: str, version: int) -> str:
    return files.join_path(output_dir, f"version_{version}", "_FINISHED")


def _build_movie_cells(prefix_by_label: Mapping[str, str]) -> list[Column]:
    return [
        _build_cell_struct(
            F.col("movie_id"), F.lit(label), f"{prefix}_avg", f"{prefix}_count"
        )
        for label, prefix in prefix_by_label.items()
    ]


def _build_cell_struct(
    movie_id: Column,
    label: Column,
    avg_col: str = "avg_rating",
    count_col: str = "rating_count",
) -> Column:
    metrics = F.col(avg_col).alias("avg_rating"), F.col(count_col).alias("rating_count")
    return F.struct(movie_id.alias("movie_id"), label.alias("label"), *metrics)
