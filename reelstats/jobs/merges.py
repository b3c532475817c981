"""Incrementally merge deliveries into stored tables.

A store is seeded once and then gets one commit per delivery. The commit is labelled with a checksum
of the delivery's lines, so the rows and the delivery id are committed atomically: a merge that is
rerun, or restarted after a failure, applies its delivery exactly once.
"""

import logging
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.operators.dimensions import get_current_movies, get_current_users
from reelstats.operators.lookups import (
    is_broadcastable,
    get_latest_per_key,
    salted_lookup,
)
from reelstats.operators.parcels import anti_join
from reelstats.operators.totals import aggregate, filter_valid_ratings, totals_by
from reelstats.plans.core import movie_totals
from reelstats.runtime import files
from reelstats.runtime.scratch import COMPACT_WRITE_OPTIONS, frees_scratch, materialize
from reelstats.sources.commits import CommitTable
from reelstats.sources.delivery import MOVIES, OCCUPATIONS, RATINGS, USERS, LineFormat
from reelstats.sources.outputs import write_quarantine
from reelstats.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def compute_delivery_id(lines: DataFrame) -> str:
    """Return a content-based delivery id made of the line count and a checksum of all lines."""
    return lines.agg(_content_checksum(lines)).first()[0]


def _content_checksum(lines: DataFrame) -> Column:
    checksum = F.bit_xor(F.xxhash64(*sorted(lines.columns)))
    return F.concat_ws("_", F.count("*"), F.hex(checksum))


class Store(ABC):
    """A table in ``<folder>/table`` that deliveries are merged into.

    A delivery's malformed lines go to ``<folder>/quarantine/<delivery id>``.
    """

    line_format: ClassVar[LineFormat]
    schema: ClassVar[str]
    # Merge key columns for upserts; empty for append-only tables.
    key: ClassVar[tuple[str, ...]] = ()
    writer_options: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        path = files.join_path(folder, "table")
        self.table = CommitTable(
            spark, path, self.schema, self.key, options=self.writer_options
        )

    def seed(self, seed_df: DataFrame) -> None:
        """Initialize the table from existing data. No-op if the table already exists."""
        if self.table.next_number() == 0:
            self.table.commit(0, self._initial(seed_df))

    @frees_scratch
    def merge(self, lines: DataFrame, precomputed_id: str | None = None) -> bool:
        """Merge a delivery unless it was already applied, and return whether it was new.

        Pass the result of `compute_delivery_id` as ``precomputed_id`` to avoid recomputing it.
        """
        delivery_id = precomputed_id or compute_delivery_id(lines)
        if any(self.table.history(lambda commit: commit.label == delivery_id)):
            log.info("delivery %s is already in %s", delivery_id, self.folder)
            return False
        self._apply(
            delivery_id,
            self.line_format.accepted(lines),
            self.line_format.rejected(lines),
        )
        return True

    def applied(self) -> list[str]:
        """Return the ids of the deliveries merged so far, newest first."""
        return [commit.label for commit in self.table.history() if commit.label]

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.table.read()

    def stored(self, as_of: int | None = None) -> DataFrame:
        """Return a snapshot with the data folder schema that the analyses expect.

        ``as_of`` selects a snapshot by commit number: 0 for the seed, incremented per delivery.
        """
        snapshot = self._as_stored(
            self.table.read(before=None if as_of is None else as_of + 1)
        )
        return snapshot.to(StructType.fromDDL(SCHEMAS[self.line_format.table]))

    def _apply(
        self, delivery_id: str, incoming: DataFrame, rejected: DataFrame
    ) -> None:
        write_quarantine(rejected, self.folder, delivery_id)
        changes = self._changes(self.table.read(), incoming)
        self.table.commit(self.table.next_number(), changes, label=delivery_id)
        log.info("merged delivery %s into %s", delivery_id, self.folder)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Use the merge key, if any, as ``line_no``, since keys are unique by default."""
        return df.withColumn("line_no", F.col(self.key[0])) if self.key else df

    @abstractmethod
    def _initial(self, seed_df: DataFrame) -> DataFrame:
        """Return the rows for the initial commit."""

    @abstractmethod
    def _changes(self, current: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the rows to insert or update from a delivery's well-formed lines."""


class MovieCatalogue(Store):
    """One row per movie. Deliveries upsert movies but never delete them.

    ``outcome`` records the result of the movie's latest upsert: ``inserted``, ``updated`` or
    ``unchanged``. It is ``kept`` for a seeded movie that has not appeared in any delivery.
    """

    line_format = MOVIES
    schema = "movie_id bigint, title string, genres string, outcome string"
    key = ("movie_id",)

    def _initial(self, seed_df: DataFrame) -> DataFrame:
        movies = get_current_movies(seed_df, "title", "genres").fillna("")
        return movies.withColumn("outcome", F.lit("kept"))

    def _changes(self, current: DataFrame, incoming: DataFrame) -> DataFrame:
        payload = F.struct("title", "genres")
        outcome = (
            F.when(F.isnull("before"), "inserted")
            .when(F.col("before") == payload, "unchanged")
            .otherwise("updated")
        )
        return (
            get_current_movies(incoming, "title", "genres")
            .join(
                current.select("movie_id", payload.alias("before")), "movie_id", "left"
            )
            .withColumn("outcome", outcome)
        )


class OccupationList(Store):
    """Lookup table with one name per occupation id. Deliveries upsert occupations."""

    line_format = OCCUPATIONS
    schema = "occupation_id bigint, occupation string"
    key = ("occupation_id",)

    def _initial(self, seed_df: DataFrame) -> DataFrame:
        return get_latest_per_key(seed_df, "occupation_id")

    def _changes(self, current: DataFrame, incoming: DataFrame) -> DataFrame:
        return get_latest_per_key(incoming, "occupation_id")


class UserHistory(Store):
    """SCD Type 2 user dimension. Keeps every version so that older reports can be reproduced."""

    line_format = USERS
    schema = (
        "user_id bigint, version_no int, gender string, age int, occupation_id bigint,"
        " zip_code string"
    )
    attributes = ("gender", "age", "occupation_id", "zip_code")

    def read(self) -> DataFrame:
        """Return all versions, with ``is_current`` flagging each user's latest."""
        versions = self.table.read()
        latest_versions = aggregate(versions, "user_id", newest=F.max("version_no"))
        joined = versions.join(latest_versions, "user_id")
        return joined.selectExpr(*versions.columns, "version_no = newest AS is_current")

    def _as_stored(self, df: DataFrame) -> DataFrame:
        latest_users = get_latest_per_key(df, "user_id", order="version_no")
        return latest_users.withColumn("line_no", F.col("user_id"))

    def _initial(self, seed_df: DataFrame) -> DataFrame:
        return (
            get_current_users(seed_df, *self.attributes)
            .fillna("")
            .withColumn("version_no", F.lit(1))
        )

    def _changes(self, current: DataFrame, incoming: DataFrame) -> DataFrame:
        payload = F.struct(*self.attributes)
        versions = current.select("user_id", "version_no", payload.alias("before"))
        return (
            get_current_users(incoming, *self.attributes)
            .join(
                get_latest_per_key(versions, "user_id", order="version_no"),
                "user_id",
                "left",
            )
            .filter(~payload.eqNullSafe(F.col("before")))
            .withColumn("version_no", F.zeroifnull("version_no") + 1)
        )


class RatingHistory(Store):
    """Append-only history of all ratings. Incoming ratings that are already stored are skipped.

    Appended rows keep their ``line_no``; it is null for seeded rows.
    """

    line_format = RATINGS
    schema = "line_no bigint, shard int, user_id bigint, movie_id bigint, rating double, ts bigint"
    writer_options = COMPACT_WRITE_OPTIONS

    def _initial(self, seed_df: DataFrame) -> DataFrame:
        return seed_df.withColumn("line_no", F.lit(None))

    def _changes(self, current: DataFrame, incoming: DataFrame) -> DataFrame:
        # Ratings arrive roughly in time order, which anti_join's batches keep if ts comes first.
        join_keys = ["ts", "user_id", "movie_id", "rating"]
        incoming = materialize(incoming, "delivered", options=COMPACT_WRITE_OPTIONS)
        if not is_broadcastable(incoming):
            return anti_join(incoming, current, join_keys)
        # The history is much larger than a small delivery. Semi-joining it to the incoming keys
        # first lets Spark broadcast them and avoid shuffling the history.
        incoming_keys = incoming.select(join_keys).distinct()
        duplicates = salted_lookup(
            current.select(join_keys), incoming_keys, join_keys, "left_semi"
        ).distinct()
        return salted_lookup(
            incoming, materialize(duplicates, "sent-again"), join_keys, "left_anti"
        )


class MovieTotals(Store):
    """Per-movie totals, updated incrementally without rescanning the rating history."""

    line_format = RATINGS
    schema = (
        "movie_id bigint, stored_count bigint, added_count bigint, rating_sum double"
    )
    key = ("movie_id",)

    @frees_scratch
    def merge(self, lines: DataFrame, precomputed_id: str | None = None) -> bool:
        """Merge each rating file as a separate delivery, so that redelivered files are skipped.

        The lines are scanned three times regardless of the file count: for the file ids, the totals
        and the rejected lines. Each commit then reads only its own partition of the last two. Ids
        are always computed per file, so ``precomputed_id`` is ignored.
        """
        applied_ids = set(self.applied())
        checksums = aggregate(
            lines, "shard", delivery=_content_checksum(lines)
        ).collect()
        pending = {
            shard: delivery_id
            for shard, delivery_id in sorted(checksums)
            if delivery_id not in applied_ids
        }
        log.info(
            "%d of %d files are new to %s", len(pending), len(checksums), self.folder
        )
        if not pending:
            return False
        lines = lines.filter(F.col("shard").isin(list(pending)))
        deltas = totals_by(
            filter_valid_ratings(RATINGS.accepted(lines), "movie_id"),
            "shard",
            "movie_id",
        )
        deltas = materialize(deltas, "added", partition_by="shard")
        rejected = RATINGS.rejected(lines)
        rejected = materialize(rejected, "rejected", partition_by="shard").select(
            rejected.columns
        )
        for shard, delivery_id in pending.items():
            shard_filter = F.col("shard") == shard
            self._apply(
                delivery_id, deltas.filter(shard_filter), rejected.filter(shard_filter)
            )
        return True

    def read(self) -> DataFrame:
        """Return each movie's seeded, added and total rating counts, and its mean rating."""
        return self.table.read().selectExpr(
            "movie_id",
            "stored_count",
            "added_count",
            "stored_count + added_count AS rating_count",
            "rating_sum / (stored_count + added_count) AS avg_rating",
        )

    def stored(self, as_of: int | None = None) -> DataFrame:
        """Return current or ``as_of`` totals in the schema the movie and genre reports expect."""
        totals = self.table.read(before=None if as_of is None else as_of + 1)
        rating_count = (F.col("stored_count") + F.col("added_count")).alias(
            "rating_count"
        )
        return totals.select("movie_id", "rating_sum", rating_count)

    def _initial(self, seed_df: DataFrame) -> DataFrame:
        return movie_totals(seed_df).selectExpr(
            "movie_id", "rating_count AS stored_count", "0 AS added_count", "rating_sum"
        )

    def _changes(self, current: DataFrame, incoming: DataFrame) -> DataFrame:
        """Add ``incoming``, which is already aggregated per movie, to the current totals."""
        deltas = incoming.drop("shard").toDF("movie_id", "new_sum", "new_count")
        return (
            deltas.join(current, "movie_id", "left")
            .fillna(0)
            .selectExpr(
                "movie_id",
                "stored_count",
                "added_count + new_count AS added_count",
                "rating_sum + new_sum AS rating_sum",
            )
        )
